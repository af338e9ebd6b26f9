"""Replay a recorded log as the input of a streaming job."""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fleetsieve.filesystem import Folder
from fleetsieve.operators.skew import KeySample, shuffle_width
from fleetsieve.sources.streams import scoped_state_partitions
from fleetsieve.workspace import get_scratch_dir

# Approximate row limit per shuffle partition for each time slice, and thus each micro-batch.
MAX_ROWS_PER_PARTITION = 5_000_000
# Above this many slices, rebalance the log so tasks don't each write a small file per slice.
MAX_UNSHUFFLED_STRETCHES = 8


class Replay:
    """Replays a log into a directory as consecutive time slices ("stretches").

    The files of a recorded log are unordered, but a stateful job must see earlier rows first.
    Iterating splits the log in a single pass and publishes one complete slice at a time under the
    glob `path`, so a job can be run, stopped or restarted between any two slices. Use it as a
    context manager, which deletes the temporary copy on exit.

    Args:
        min_stretches: Minimum number of roughly equal-sized slices. Large logs get more.
        also_cut_at: Additional timestamps at which a slice must end.

    Attributes:
        cuts: Inclusive end timestamp of every slice except the last.
    """

    def __init__(
        self,
        log_df: DataFrame,
        time_column: str = "arrival_ms",
        min_stretches: int = 2,
        also_cut_at: Sequence[int] = (),
    ) -> None:
        self._log = log_df
        self._time_column = time_column
        self._folder = get_scratch_dir(log_df.sparkSession, "replay")
        self.path = f"{self._folder.path}/stretch-*"

        sample = KeySample.draw(log_df, (), [time_column])
        timestamps = sorted(ts for _, ts in sample.rows) or [0]
        max_rows = MAX_ROWS_PER_PARTITION * shuffle_width(log_df.sparkSession)
        num_slices = max(min_stretches, ceil(sample.table_rows / max_rows))
        quantiles = [
            timestamps[len(timestamps) * i // num_slices] for i in range(1, num_slices)
        ]
        self.cuts = sorted([*quantiles, *also_cut_at])
        self._log_rows = sample.table_rows

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def __iter__(self) -> Iterator[int]:
        """Publish each time slice, then yield its index."""
        staging_dir = self._folder / "hidden"
        self._split_into(staging_dir)
        for index in range(len(self.cuts) + 1):
            slice_dir = staging_dir / f"stretch={index}"
            if not slice_dir.exists():
                self._log.limit(0).write.parquet(slice_dir.path)
            slice_dir.move_to(self._folder / f"stretch-{index}")
            yield index

    def stream(self) -> DataFrame:
        """Read the published slices as a streaming DataFrame."""
        return self._log.sparkSession.readStream.schema(self._log.schema).parquet(
            self.path
        )

    def play(self, start_job: Callable[[DataFrame], StreamingQuery]) -> None:
        """After publishing each slice, start the job and wait for it to process the new data."""
        for _ in self:
            with scoped_state_partitions(self._log.sparkSession, self._log_rows):
                query = start_job(self.stream())
            query.awaitTermination()

    def _split_into(self, output_dir: Folder) -> None:
        conditions = [
            *(f"{self._time_column} <= {boundary}L" for boundary in self.cuts),
            "true",
        ]
        cases = " ".join(
            f"WHEN {cond} THEN {index}" for index, cond in enumerate(conditions)
        )
        df = self._log.withColumn("stretch", expr(f"CASE {cases} END"))
        if len(self.cuts) >= MAX_UNSHUFFLED_STRETCHES:
            df = df.hint("rebalance", "stretch")
        df.write.partitionBy("stretch").parquet(output_dir.path)
