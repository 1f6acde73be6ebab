"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SEALED_MARKER = "_SEALED"

_CONTENT_MARKER = "_CONTENT"


class StoragePath:
    """A file or directory path on a Hadoop-compatible file system."""

    def __init__(
        self, spark: SparkSession, path: str, filesystem: JavaObject | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = filesystem or self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}", self._system)

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self.path}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob, relative to this directory."""
        jvm = self.spark._jvm
        matches = self._system.globStatus((self / pattern)._path)
        if not matches:
            return []
        # Fetch all paths as a single string to avoid one JVM round trip per path.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(
            "/".join(path.split("/")[-pattern.count("/") - 1 :])
            for path in joined_paths.split("\n")
        )

    def children(self, pattern: str) -> list[str]:
        """Return the sorted child names matching a glob. ``a*/b`` returns the ``a*`` directories containing ``b``."""
        return sorted({path.partition("/")[0] for path in self.find(pattern)})

    def size(self) -> int:
        """Return the total size in bytes of the files under this path, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str = "") -> None:
        self.create_file(text.encode())

    def create_file(self, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_file = StoragePath(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def content(self) -> str | None:
        """Return the content label recorded by :meth:`claim`, or ``None`` if there is none."""
        marker = self / _CONTENT_MARKER
        return marker.read_text() if marker.exists() else None

    def claim(self, content_label: str) -> None:
        """Reserve this directory for ``content_label``, so that a mistyped path cannot overwrite unrelated data."""
        existing_label = self.content()
        if existing_label == content_label:
            return
        if existing_label is not None:
            raise ValueError(f"{self.path} holds {existing_label}, not {content_label}")
        if self.exists() and (
            self._system.getFileStatus(self._path).isFile() or self.children("[^_.]*")
        ):
            raise ValueError(
                f"{self.path} is already in use for something other than {content_label}"
            )
        (self / _CONTENT_MARKER).create_text(content_label)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")


class StagingDir(StoragePath):
    """A uniquely named staging directory under ``parent``. This is the only path type that supports deletion."""

    def __init__(self, parent: StoragePath) -> None:
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def seal(self) -> None:
        """Write a completion marker for use in crash recovery."""
        (self / SEALED_MARKER).create_text()

    def is_sealed(self) -> bool:
        return (self / SEALED_MARKER).exists()

    def discard(self) -> None:
        """Delete the directory, removing the completion marker first so that a partial delete never looks complete."""
        self._system.delete((self / SEALED_MARKER)._path, False)
        self._system.delete(self._path, True)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet file or directory tree as a stream, picking up new files as they arrive."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(path)
    )
