"""Metrics export for the job-level counters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.session import create_literal_df
from fleetsieve.sinks.versioned import VersionedTable

METRIC_GROUP = "telemetry"


class MetricsExport:
    """A table of (`metric`, `total`) rows, with one version per export to preserve history."""

    _SCHEMA = "metric string, total bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = VersionedTable(spark, path, self._SCHEMA)

    def write(self, counters: Mapping[str, int], batch_id: int | None = None) -> None:
        """Export the outcome counters and their sum, `events_received`."""
        totals = {**counters, "events_received": sum(counters.values())}
        records = [{"metric": name, "total": total} for name, total in totals.items()]
        self._table.publish(
            create_literal_df(self._spark, records, self._SCHEMA), batch_id
        )

    def latest(self) -> DataFrame:
        return self._table.latest()

    def totals(self) -> dict[str, int]:
        return dict(self.latest().collect())


def format_prometheus_metrics(
    metric_type: str, values: Mapping[str, int | None]
) -> str:
    """Render `counter` or `gauge` metrics in the Prometheus text format, skipping None values."""
    lines = []
    for metric, value in values.items():
        if value is not None:
            name = f"{METRIC_GROUP}_{metric}"
            lines += [f"# TYPE {name} {metric_type}\n", f"{name} {value}\n"]
    return "".join(lines)
