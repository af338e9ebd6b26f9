"""Audit log with one UTF-8 line per classified, non-DLQ event, partitioned by status."""

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.functions.render import audit_line
from fleetsieve.functions.rules import has_status
from fleetsieve.policy import DLQ
from fleetsieve.sinks.versioned import VersionedTable


class AuditLog:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark,
            path,
            "audit_line string, status string",
            "text",
            partition_by=["status"],
        )

    def write(self, classified: DataFrame, batch_id: int) -> None:
        lines = classified.filter(~has_status(DLQ)).select(
            audit_line().alias("line"), "status"
        )
        self._table.publish(lines, batch_id)

    def read(self) -> DataFrame:
        return self._table.read_all().select("status", "audit_line")
