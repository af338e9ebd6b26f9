"""Deduplication with a retention period (TTL).

The first occurrence of a key starts a *period*. Copies that arrive before the period expires are
duplicates and do not extend it; the next copy starts a new period. For example, of copies at 0, 200
and 400 seconds, only the second is a duplicate. Neither `dropDuplicates` nor a session window has
these semantics.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from fleetsieve.functions.clock import floor_to_multiple
from fleetsieve.functions.rules import is_usable
from fleetsieve.operators.ordering import (
    Ordering,
    Running,
    previous,
    running_count,
    running_last,
)
from fleetsieve.operators.retention_walk import walk_bitmaps, walk_sightings
from fleetsieve.operators.skew import KeySample
from fleetsieve.policy import DEFAULT_POLICY, Policy
from fleetsieve.schemas import ARRIVAL_ORDER, DEDUP_KEY
from fleetsieve.workspace import stage

DEDUP_STATE_SCHEMA = "vehicle_id string, event_id string, since_ms bigint"

# Sentinel ID that sorts a dedup state row before all envelopes in the same millisecond.
_STATE_ENVELOPE_ID = -(2**63)
# The fixed size of Spark's bitmaps.
_BITMAP_BITS = 32_768


def build_occurrences(
    envelopes: DataFrame,
    keys: Sequence[str] = DEDUP_KEY,
    dedup_state: DataFrame | None = None,
) -> DataFrame:
    """Return the key and arrival order of each usable envelope and each open period in `dedup_state`."""
    occurrences = envelopes.filter(is_usable()).select(*keys, *ARRIVAL_ORDER)
    if dedup_state is None:
        return occurrences
    return occurrences.union(
        dedup_state.select(*keys, "since_ms", lit(_STATE_ENVELOPE_ID))
    )


def find_period_starts(
    occurrences: DataFrame,
    sample: KeySample,
    retention_ms: int,
    columns: Sequence[str],
    rare_only: bool = False,
) -> DataFrame:
    """Return the occurrences that start a dedup period.

    Only key and arrival columns are shuffled, and only once. To avoid skew, a hot key's rows are
    never sent to a single partition: they are aggregated map-side into bitmaps with one bit per
    millisecond. Period starts are computed from the bitmaps and joined back to their occurrences.

    Args:
        sample: Provides the key columns and identifies hot keys.
        columns: Output columns, chosen from the keys, `arrival_ms` and `envelope_id`.
        rare_only: Return period starts for hot keys and duplicates for all other keys. This gives
            `flag_duplicates` the same information in far fewer rows.
    """
    keys, is_hot = sample.keys, sample.is_hot()
    walk_fn = partial(walk_sightings, starts=not rare_only)
    non_hot_result = _walk(
        occurrences.filter(~is_hot), walk_fn, keys, [retention_ms], columns
    )
    if not sample.hot_groups():
        return non_hot_result

    hot_occurrences = occurrences.filter(is_hot)
    join_keys = [*keys, "arrival_ms"]
    hot_starts = _walk(
        _build_arrival_bitmaps(hot_occurrences, keys),
        walk_bitmaps,
        keys,
        [retention_ms],
        join_keys,
    )
    # Staging gives Spark size statistics for the starts. If small, they are joined before aggregating.
    first_occurrences = (
        hot_occurrences.groupBy(*join_keys)
        .agg(F.min("envelope_id").alias("envelope_id"))
        .join(stage(hot_starts, "hot-starts"), join_keys, "left_semi")
    )
    return non_hot_result.union(first_occurrences.select(*columns))


def find_period_starts_by_retention(
    occurrences: DataFrame, sample: KeySample, retentions_ms: Sequence[int]
) -> DataFrame:
    """Return one row per period for each `retention_ms`; `first_of_key` marks a key's first period."""
    keys = sample.keys
    is_hot = sample.is_hot()
    columns = ("retention_ms", "first_of_key")
    starts = _walk(
        occurrences.filter(~is_hot), walk_sightings, keys, retentions_ms, columns
    )
    if not sample.hot_groups():
        return starts
    bitmaps = _build_arrival_bitmaps(occurrences.filter(is_hot), keys)
    return starts.union(_walk(bitmaps, walk_bitmaps, keys, retentions_ms, columns))


def build_dedup_periods(
    envelopes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per period: its key, its first envelope's arrival and ID, and `expiry_ms`."""
    sample = KeySample.draw(envelopes, DEDUP_KEY)
    starts = find_period_starts(
        build_occurrences(envelopes),
        sample,
        policy.retention_ms,
        (*DEDUP_KEY, *ARRIVAL_ORDER),
    )
    return starts.withColumn("expiry_ms", col("arrival_ms") + policy.retention_ms)


def flag_duplicates(
    envelopes: DataFrame,
    flag_overrides: DataFrame,
    sample: KeySample,
    ordering: Ordering,
    **columns: Running,
) -> DataFrame:
    """Compute the running `columns` and add `is_duplicate` in the same scan.

    The flag defaults to true for hot keys and false for other keys, and is null for dead letters.
    Each override becomes a marker row that sorts just before its envelope and inverts the default.
    Unlike a join, this needs no shuffle or sort beyond those of the scan.

    Args:
        flag_overrides: Output of `find_period_starts` with `rare_only=True` and the same sample.
            Must include the ordering's columns.
        ordering: Any ordering by arrival.
        columns: Must ignore unusable rows, because marker rows also appear unusable.
    """
    default_flags = {
        "_is_envelope": lit(True),
        "is_duplicate": when(is_usable(), sample.is_hot()),
    }
    markers = flag_overrides.selectExpr(
        "*", "false AS _is_envelope", "envelope_id AS _rare_id"
    )
    scanned = ordering.then_by("_is_envelope").scan(
        envelopes.withColumns(default_flags).unionByName(
            markers, allowMissingColumns=True
        ),
        totals_from=envelopes,
        _rare_id=previous(col("_rare_id")).within_slice(),
        **columns,
    )
    return (
        scanned.filter("_is_envelope")
        .withColumn("is_duplicate", expr("is_duplicate != (_rare_id <=> envelope_id)"))
        .drop("_is_envelope", "_rare_id")
    )


def get_duplicate_records(
    envelopes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the full duplicate rows, each linked to the envelope that started its period.

    Adds `first_envelope_id`, `delay_ms`, `copy_no` (1-based) and `same_event_time`.
    """
    usable = envelopes.filter(is_usable())
    sample = KeySample.draw(envelopes, DEDUP_KEY, ARRIVAL_ORDER)
    key_ordering = Ordering.from_sample(sample)
    columns = (*DEDUP_KEY, *ARRIVAL_ORDER)
    flag_overrides = find_period_starts(
        build_occurrences(usable), sample, policy.retention_ms, columns, rare_only=True
    )
    if sample.hot_groups():
        flag_overrides = stage(flag_overrides, "rare-sightings")
    occurrence_no = running_count(is_usable())
    numbered = flag_duplicates(
        usable, flag_overrides, sample, key_ordering, sighting_no=occurrence_no
    )
    period_start = struct(*ARRIVAL_ORDER, "event_time", "sighting_no")
    with_period_start = key_ordering.scan(
        numbered, start=running_last(when(~col("is_duplicate"), period_start))
    )
    return with_period_start.filter("is_duplicate").select(
        *envelopes.columns,
        col("start.envelope_id").alias("first_envelope_id"),
        (col("arrival_ms") - col("start.arrival_ms")).alias("delay_ms"),
        (col("sighting_no") - col("start.sighting_no")).alias("copy_no"),
        (col("event_time") == col("start.event_time")).alias("same_event_time"),
    )


def get_first_arrivals(envelopes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest row per key, with no expiry. Duplicates are combined before the shuffle."""
    value_cols = [
        name for name in envelopes.columns if name not in (*keys, *ARRIVAL_ORDER)
    ]
    earliest = min_by(struct(*ARRIVAL_ORDER, *value_cols), struct(*ARRIVAL_ORDER))
    return (
        envelopes.groupBy(*keys).agg(earliest.alias("first")).select(*keys, "first.*")
    )


def _build_arrival_bitmaps(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode each key's arrivals as `bitmap` rows, one bit per millisecond from `arrival_ms`."""
    return occurrences.groupBy(
        floor_to_multiple("arrival_ms", _BITMAP_BITS).alias("arrival_ms"), *keys
    ).agg(bitmap_construct_agg(pmod("arrival_ms", lit(_BITMAP_BITS))).alias("bitmap"))


def _walk(
    df: DataFrame,
    walk_fn: Callable,
    keys: Sequence[str],
    retentions_ms: Sequence[int],
    columns: Sequence[str],
) -> DataFrame:
    """Apply a `retention_walk` function to each key's rows in arrival order."""
    order_cols = [name for name in ARRIVAL_ORDER if name in df.columns]
    column_types = dict(df.dtypes, retention_ms="bigint", first_of_key="boolean")
    return (
        df.withColumn("key_hash", xxhash64(*keys))
        .repartition("key_hash")
        .sortWithinPartitions("key_hash", *keys, *order_cols)
        .mapInArrow(
            partial(walk_fn, keys=keys, retentions=retentions_ms, columns=columns),
            ", ".join(f"{name} {column_types[name]}" for name in columns),
        )
    )
