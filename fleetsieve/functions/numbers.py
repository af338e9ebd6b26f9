"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    lit,
    radians,
    shiftrightunsigned,
    sin,
    sqrt,
    when,
    xxhash64,
)

EARTH_RADIUS_M = 6_371_000


def is_finite(value: Column) -> Column:
    """Return true for a finite number, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def seeded_uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Hash the key, salt and seed to a uniform value in [0, 1), stable across task retries."""
    hash_bits = xxhash64(lit(f"{salt}/{seed}"), key)
    return shiftrightunsigned(hash_bits, 11) / float(2**53)


def haversine_distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between `latitude`/`longitude` structs in degrees."""

    def haversine(name: str) -> Column:
        return F.pow(sin(radians(end[name] - start[name]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
