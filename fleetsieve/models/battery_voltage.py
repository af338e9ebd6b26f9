"""Fit a fleet-wide battery voltage model and flag vehicles whose sensors deviate from it."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, expr

from fleetsieve.operators.payloads import extract_readings
from fleetsieve.session import create_literal_df
from fleetsieve.workspace import stage

PREDICTORS = ("soc_percent", "temperature_c", "charging")
# Only readings within these operating ranges are considered valid.
_VALID_READING_FILTER = (
    "soc_percent BETWEEN 10 AND 100 AND voltage BETWEEN 350 AND 420 "
    "AND temperature_c BETWEEN 15 AND 45 AND charging IS NOT NULL"
)


def flag_sensors(
    stored_events: DataFrame, coefficients_path: str, tolerance_v: float = 3.0
) -> DataFrame:
    """Return each vehicle's mean measured and predicted voltage, and write the model coefficients.

    A vehicle is flagged as `suspect` if the two means differ by more than `tolerance_v`.
    """
    battery = extract_readings(
        stored_events, "BATTERY", (*PREDICTORS, "voltage")
    ).filter(_VALID_READING_FILTER)
    numeric_columns = [col(name).cast("double") for name in (*PREDICTORS, "voltage")]
    readings = stage(battery.select("vehicle_id", *numeric_columns), "battery")

    model = fit_voltage(readings)
    records = [{"term": term, "coefficient": value} for term, value in model.items()]
    coefficients = create_literal_df(
        readings.sparkSession, records, "term string, coefficient double"
    )
    coefficients.write.parquet(coefficients_path)

    predicted = model["intercept"] + sum(model[name] * col(name) for name in PREDICTORS)
    return (
        readings.groupBy("vehicle_id")
        .agg(
            count("*").alias("readings"),
            avg("voltage").alias("mean_voltage"),
            avg(predicted).alias("mean_predicted"),
        )
        .withColumn("suspect", expr("abs(mean_voltage - mean_predicted)") > tolerance_v)
    )


def fit_voltage(readings: DataFrame) -> dict[str, float]:
    """Fit ordinary least squares from means and covariances computed in a single pass.

    Returns the minimum-norm solution if predictors are constant or collinear.
    """
    columns = (*PREDICTORS, "voltage")
    stats = readings.agg(
        array(*[avg(name) for name in columns]),
        array(*[covar_pop(*pair) for pair in product(PREDICTORS, columns)]),
    ).first()
    means, covariances = (
        np.array([value or 0.0 for value in values]) for values in stats
    )
    normal_equations = covariances.reshape(len(PREDICTORS), len(columns))
    slopes = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-12
    )[0]
    intercept = means[-1] - slopes @ means[:-1]
    return {"intercept": float(intercept), **dict(zip(PREDICTORS, slopes.tolist()))}
