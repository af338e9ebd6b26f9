"""Versioned tables stored as numbered folders, each published atomically."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from fleetsieve.filesystem import Folder, OwnFolder
from fleetsieve.session import create_literal_df

VERSION = "version"
SUPERSEDED = "_superseded"

_REPLACEABLE = "_replaceable"


class VersionedTable:
    """A table stored under `<root>/version=<n>/`, readable by any engine as a partitioned table.

    Each version is written to a staging folder, renamed into place, and immutable from then on.
    Streaming jobs use the batch ID as the version, which makes batch retries idempotent. Read all
    versions for a log, or the latest for a snapshot. Only one writer may be active at a time, and
    the file system must rename folders atomically, as Spark's checkpoints also require.

    Args:
        schema: Allows the table to be read before its first version exists. Inferred by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, root)
        self._declared_schema = schema
        self._written_schema = None
        self._file_format = file_format
        self._partition_by = list(partition_by)

    def versions(self) -> list[int]:
        prefix = f"{VERSION}="
        names = (name for name in self._root.names() if name.startswith(prefix))
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def has(self, version: int) -> bool:
        return self._folder(version).exists()

    def publish(
        self,
        rows: DataFrame,
        version: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> OwnFolder | None:
        """Write `rows` as a version, by default the next one. Do nothing if it already exists.

        Args:
            check: Validation callback that receives the staged rows and raises to abort publishing.

        Returns:
            The new version's folder, or None if the version already existed.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        elif self.has(version):
            return None
        with self._root.draft() as staging:
            rows.write.save(
                staging.path, self._file_format, "append", self._partition_by or None
            )
            self._written_schema = self._declared_schema or rows.schema
            if check:
                check(self._load(staging))
            return staging.move_to(self._folder(version))

    def publish_snapshot(self, rows: DataFrame, version: int | None = None) -> None:
        """Publish a snapshot that supersedes all earlier versions.

        Of the versions written by this run, including across restarts, only the last two are
        retained. A retried batch uses the earlier one as its starting state.
        """
        if folder := self.publish(rows, version):
            folder.remember()
        for old_version in self.versions()[-4:-2]:
            self._folder(old_version).remove_if_remembered()

    def replace(
        self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table's visible contents with `rows`.

        Versions written by earlier `replace` calls are archived for rollback in the `SUPERSEDED`
        folder, which readers skip.
        """
        (self._root / _REPLACEABLE / str(max(self.versions(), default=-1) + 1)).create()
        self.publish(rows, check=check)
        replaceable = (self._root / _REPLACEABLE).names()
        for old_version in self.versions()[:-1]:
            if str(old_version) in replaceable:
                (self._root / SUPERSEDED).create()
                self._folder(old_version).rename(
                    self._root / SUPERSEDED / f"{VERSION}-{old_version}"
                )

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert `changes` into the latest snapshot by `keys` and publish the result."""
        values = struct(*[name for name in changes.columns if name not in keys])
        merged = (
            changes.withColumn("_is_new", lit(True))
            .unionByName(self.latest().withColumn("_is_new", lit(False)))
            .groupBy(*keys)
            .agg(max_by(values, "_is_new").alias("_values"))
        )
        self.publish_snapshot(merged.select(*keys, "_values.*"), version)

    def read(self, version: int) -> DataFrame:
        """Read a single version. Version -1 is the empty state before the first batch."""
        if version >= 0:
            return self._load(self._folder(version))
        if self._declared_schema is None:
            raise FileNotFoundError(f"{self._root.path} has no version yet")
        return create_literal_df(self._spark, [], self._declared_schema)

    def latest(self) -> DataFrame:
        return self.read(max(self.versions(), default=-1))

    def read_all(self) -> DataFrame:
        return (
            self._load(self._root).drop(VERSION) if self.versions() else self.read(-1)
        )

    def read_some(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions without listing the files of any other version."""
        return self._load(*map(self._folder, versions)) if versions else self.read(-1)

    def size(self, version: int) -> int:
        """Return the size of a version in bytes."""
        return self._folder(version).size()

    def _folder(self, version: int) -> Folder:
        return self._root / f"{VERSION}={version}"

    def _load(self, *folders: Folder) -> DataFrame:
        schema = self._declared_schema or self._written_schema
        return self._spark.read.load(
            [folder.path for folder in folders], self._file_format, schema
        )
