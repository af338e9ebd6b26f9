"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import SparkSession

# Folders this process created and will supersede later: path -> (folder, modification time).
_folder_cache: dict[str, tuple["OwnFolder", int]] = {}


class Folder:
    """A path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def local_path(self) -> str | None:
        """Return the local OS path, or None on a remote file system."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def location(self) -> str:
        """Return a local path or full URI, for libraries unaware of Spark's default file system."""
        return self.local_path() or self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch as one string, "{path,path}", since a long-running job leaves many entries.
        entries = self._fs.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        prefix = f"{self._fs.makeQualified(self._path).toString()}/"
        return f",{listing[1:-1]}".split(f",{prefix}")[1:]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def claim(self, kind: str, owner: str) -> bool:
        """Create an ownership marker for `kind`. Return False if another owner already has one."""
        prefix = f"_{kind}_"
        if any(
            name.startswith(prefix) and name != prefix + owner for name in self.names()
        ):
            return False
        (self / (prefix + owner)).create()
        return True

    def rename(self, target: "Folder") -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove_if_remembered(self) -> None:
        """Delete the folder only if unmodified since this process called `OwnFolder.remember`."""
        owned_folder, mtime = _folder_cache.pop(self.path, (None, None))
        if (
            owned_folder
            and owned_folder.exists()
            and owned_folder._last_changed() == mtime
        ):
            owned_folder.remove()

    @contextmanager
    def draft(self) -> Iterator["OwnFolder"]:
        """Yield a hidden staging folder to write and move into place. It is deleted on failure."""
        folder = self.create_own(f"_drafts/{uuid.uuid4().hex}")
        try:
            yield folder
        except Exception:
            folder.remove()
            raise

    def create_own(self, name: str) -> "OwnFolder":
        """Create a new subfolder that this process may later move or delete."""
        folder = OwnFolder(self._spark, f"{self.path}/{name}")
        if folder.exists():
            raise FileExistsError(folder.path)
        folder.create()
        return folder

    def _last_changed(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)


class OwnFolder(Folder):
    """A folder created by this process. The library only deletes these and their contents."""

    def move_to(self, target: Folder) -> "OwnFolder":
        self.rename(target)
        return OwnFolder(self._spark, target.path)

    def remember(self) -> None:
        """Register the folder so that a job restarted within this process can delete it."""
        _folder_cache[self.path] = self, self._last_changed()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
