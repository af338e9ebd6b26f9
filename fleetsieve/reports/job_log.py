"""Parse job logs from previous runs and reconcile them with the target table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, regexp_replace, split

from fleetsieve.functions.render import ID_PREFIX_LENGTH, id_prefix
from fleetsieve.operators.projection import compute_once
from fleetsieve.policy import OK

_COUNT_PATTERN = r"(\d{1,18})"
_VEHICLE_PATTERN = r"vehicle=([^\r\n]*)"
_AUDIT_PATTERN = rf"\[(OK|LATE|DUP)\] ([^ ]{{0,{ID_PREFIX_LENGTH}}}) {_VEHICLE_PATTERN} time=(-?\d{{1,18}})"
_STATS_PATTERN = rf"\[(STATS)\] {_VEHICLE_PATTERN} processed={_COUNT_PATTERN} duplicates={_COUNT_PATTERN} late={_COUNT_PATTERN}"
_LINE_PATTERN = rf"(?s)\A(?:(?:\d++> )?(?:{_AUDIT_PATTERN}|{_STATS_PATTERN})\z|.*)"
# Kind, ID prefix, time and the three counts have no spaces. The vehicle ID may, so it comes last.
_FIELDS_REPLACEMENT = "$1$5 $2 $4 $7 $8 $9 $3$6"


def parse_lines(job_log: DataFrame) -> DataFrame:
    """Replace `log_line` with `kind` and typed fields. Unknown or truncated lines are `OTHER`."""
    fields = split(
        regexp_replace("log_line", _LINE_PATTERN, _FIELDS_REPLACEMENT), " ", 7
    )
    return (
        compute_once(job_log, fields=fields)
        .selectExpr(
            "*",
            "if(fields[0] != '', fields[0], 'OTHER') AS kind",
            "if(fields[2] != '', fields[1], null) AS id_prefix",
            "if(fields[0] != '', fields[6], null) AS vehicle_id",
            "bigint(nullif(fields[2], '')) AS event_time",
            "bigint(nullif(fields[3], '')) AS processed",
            "bigint(nullif(fields[4], '')) AS duplicates",
            "bigint(nullif(fields[5], '')) AS late",
        )
        .drop("log_line", "fields")
    )


def find_lost_writes(job_log: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return events that were logged as accepted but are missing from the target table."""
    join_keys = ["id_prefix", "vehicle_id", "event_time"]
    stored_keys = (
        stored_events.withColumn("id_prefix", id_prefix()).select(*join_keys).distinct()
    )
    return (
        parse_lines(job_log)
        .filter(col("kind") == OK)
        .groupBy(*join_keys)
        .agg(
            count_distinct("line_id").alias("times_printed"),
            F.min("logged_ms").alias("first_logged_ms"),
            F.max("logged_ms").alias("last_logged_ms"),
        )
        .join(stored_keys, join_keys, "left_anti")
    )
