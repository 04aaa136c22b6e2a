"""File discovery and lightweight metadata operations on any Hadoop-compatible file system."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lower

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def is_csv() -> Column:
    """Check whether ``path`` ends in ``.csv``, ignoring case."""
    return lower("path").endswith(".csv")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively as (path, modificationTime, length) rows, without opening them."""
    return spark.read.load(
        escape_glob(root), "binaryFile", recursiveFileLookup=True
    ).drop("content")


def stream_files(
    spark: SparkSession, root: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Return a streaming version of :func:`list_files` that emits each file once.

    By default Spark launches one task per file just to list a batch, which is slower than reading it.
    Unless already configured, listing parallelism is set to one task per core, with a minimum of 8.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, max(spark.sparkContext.defaultParallelism, 8)
        )
    # By default Spark skips newly copied files whose modification time is more than a week old.
    options = {"maxFileAge": "36500d", "maxFilesPerTrigger": files_per_batch}
    files_df = spark.readStream.load(
        escape_glob(root),
        "binaryFile",
        _FILE_SCHEMA,
        recursiveFileLookup=True,
        **options,
    )
    return files_df.drop("content")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed with Spark's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def _matching(self, pattern: str):
        return (
            self._files.globStatus(
                self._path_class(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path_class(self.uri))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob pattern, or an empty list if the directory is missing."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        return [
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in self._matching(pattern)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path_class(self.uri)).getLength()

    def is_empty(self) -> bool:
        """Check whether the directory is missing or empty, without a full listing."""
        hadoop_path = self._path_class(self.uri)
        return not (
            self._files.exists(hadoop_path)
            and self._files.listStatusIterator(hadoop_path).hasNext()
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, if any."""
        matches = self._matching(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self, name: str, max_bytes: int = 2**31 - 1) -> bytes:
        """Read up to ``max_bytes`` from the start of a file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file. Unchanged content is not rewritten, to avoid disrupting concurrent readers."""
        if self._files.exists(self._child(name)) and self.read_bytes(name) == content:
            return
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, staged: str, name: str) -> None:
        """Rename a staged subdirectory to its final name, failing if the destination already exists."""
        if self._files.exists(self._child(name)) or not self._files.rename(
            self._child(staged), self._child(name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another job.")
