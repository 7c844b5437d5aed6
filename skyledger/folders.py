"""Directory and small-file access via the Hadoop FileSystem API, so any Spark path works."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_DRAFT_MARKER_TEMPLATE = "_{}.draft"

# Paths of drafts that this process started but failed to finish. Only these may be deleted.
_abandoned: set[str] = set()


class Folder:
    """A directory on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of `names(pattern)` without fetching the others."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._to_path(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(
            self._files.create(self._to_path(self._root, name), False)
        ) as stream:
            stream.write(content)

    def publish(self, name: str, destination: str) -> bool:
        """Rename an entry to `destination` unless that already exists. Return True on success."""
        target = self._to_path(destination)
        self._files.mkdirs(target.getParent())
        source = self._to_path(self._root, name)
        return not self._files.exists(target) and self._files.rename(source, target)

    @contextmanager
    def draft(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named subdirectory that is deleted if the block fails.

        A sibling marker file flags it as in progress while the block runs. If the process is
        interrupted or killed, both are left in place, since tasks may still be writing.
        """
        child = self._new_child(prefix)
        self.write_text(_DRAFT_MARKER_TEMPLATE.format(child.name), "")
        try:
            yield child
        except BaseException as exc:
            _abandoned.add(child.path)
            if isinstance(exc, Exception):
                self.discard_draft(child.name)
            raise
        self._files.delete(
            self._to_path(self._root, _DRAFT_MARKER_TEMPLATE.format(child.name)), False
        )

    def unfinished_drafts(self) -> list[str]:
        """Return the names of the drafts that still have a marker file."""
        prefix, suffix = _DRAFT_MARKER_TEMPLATE.split("{}")
        markers = self.names(_DRAFT_MARKER_TEMPLATE.format("*"))
        return [marker.removeprefix(prefix).removesuffix(suffix) for marker in markers]

    def discard_draft(self, name: str) -> bool:
        """Delete a draft and its marker if this process abandoned it. Return True if deleted."""
        if f"{self.path}/{name}" not in _abandoned:
            return False
        for entry in (name, _DRAFT_MARKER_TEMPLATE.format(name)):
            self._files.delete(self._to_path(self._root, entry), True)
        _abandoned.remove(f"{self.path}/{name}")
        return True

    @contextmanager
    def transient(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named subdirectory that is deleted when the block exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            self._files.delete(child._root, True)

    def temporary(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        child.create()
        self._files.deleteOnExit(child._root)
        return child

    def _new_child(self, prefix: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{prefix}{uuid.uuid4().hex}")

    def _glob(self, pattern: str):
        return self._files.globStatus(self._to_path(self._root, pattern)) or []
