"""Index for looking up a small set of event IDs in a large table without a full scan."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetsieve.filesystem import Folder
from fleetsieve.operators.bloom import (
    FILTER_SCHEMA,
    block_for_key,
    build_filter,
    probe_filter,
)
from fleetsieve.session import create_literal_df, run_concurrently

BUCKET_IDS = 1 << 17

_IDS_SCHEMA = "event_id string"


class _Segment(NamedTuple):
    """An index segment holding `size` IDs from table versions `first` through `last`."""

    first: int
    last: int
    size: int
    buckets: int

    @property
    def name(self) -> str:
        return "-".join(map(str, self))

    def bucket_of_id(self) -> Column:
        return block_for_key("event_id", self.size) % self.buckets


class IdIndex:
    """A hash-bucketed index of the IDs in a table's older versions, with Bloom filters.

    A lookup reads the filter for each bucket that an incoming ID hashes to, then reads IDs only
    from buckets with a possible match. Lookups are exact regardless of an ID's age.

    Segments are compacted until each is more than twice the size of the next, which keeps their
    number low. Each segment is published atomically, and the caller must scan any unindexed
    versions, so a failure between the table write and the index write never causes a missed ID.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Folder(spark, path)

    def last_version(self) -> int:
        """Return the last indexed table version, or -1 if there is none."""
        return max((segment.last for segment in self._segments()), default=-1)

    def extend(self, ids: DataFrame, last_version: int) -> None:
        """Index the `event_id`s of all unindexed versions up to and including `last_version`."""
        segments, merged_segments = self._segments(), []
        first_version = self.last_version() + 1
        id_count = ids.count()
        while segments and segments[-1].size <= 2 * id_count:
            merged_segments.append(segment := segments.pop())
            first_version = segment.first
            id_count = id_count + segment.size
            ids = ids.union(
                self._read([f"{segment.name}/ids"], _IDS_SCHEMA).select("event_id")
            )

        segment = _Segment(
            first_version, last_version, id_count, id_count // BUCKET_IDS + 1
        )
        blocks = build_filter(ids, "event_id")
        tables = {
            "ids": ids.withColumn("bucket", segment.bucket_of_id()),
            "filter": blocks.withColumn("bucket", col("block") % segment.buckets),
        }
        with self._root.draft() as staging:
            for name, df in tables.items():
                df.hint("rebalance", "bucket").write.parquet(
                    (staging / name).path, None, "bucket"
                )
            staging.move_to(self._root / segment.name).remember()
        for old_segment in merged_segments:
            (self._root / old_segment.name).remove_if_remembered()

    def possible_matches(self, offered: DataFrame) -> DataFrame:
        """Return candidate indexed `event_id`s, including every match for the IDs in `offered`.

        `offered` must be small enough to collect one bucket number per row to the driver.
        """
        ids = offered.select("event_id").distinct()
        lookups = [partial(self._look_up, ids, s) for s in self._segments() if s.size]
        results = run_concurrently(self._spark, *lookups) if lookups else []
        return reduce(
            lambda acc, df: acc.union(df), results, self._read([], _IDS_SCHEMA)
        )

    def _look_up(self, ids: DataFrame, segment: _Segment) -> DataFrame:
        def get_bucket_paths(df: DataFrame, table: str) -> list[str]:
            buckets = df.select(segment.bucket_of_id()).distinct().collect()
            return [f"{segment.name}/{table}/bucket={bucket}" for (bucket,) in buckets]

        blocks = self._read(get_bucket_paths(ids, "filter"), FILTER_SCHEMA)
        candidates = probe_filter(ids, "event_id", blocks, "maybe").filter("maybe")
        return self._read(get_bucket_paths(candidates, "ids"), _IDS_SCHEMA)

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._root.path}/{f}" for f in folders)
        )

    def _segments(self) -> list[_Segment]:
        """List the active segments in version order, skipping those superseded by compaction."""
        names = (name for name in self._root.names() if name[0].isdigit())
        all_segments = [_Segment(*map(int, name.split("-"))) for name in names]
        active_segments = []
        for segment in sorted(
            all_segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if not active_segments or segment.first > active_segments[-1].last:
                active_segments.append(segment)
        return active_segments
