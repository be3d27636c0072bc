"""File utilities that use the same Hadoop FileSystem and credentials as Spark."""

import re
import uuid
from collections.abc import Iterator
from math import isqrt

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the percent-encoded ``uri`` of every input file, including empty ones, parallelized within the JVM."""
    spark = df.sparkSession
    iterator_utils = getattr(
        spark._jvm, "org.apache.commons.collections4.IteratorUtils"
    )
    uris = spark.sparkContext._jsc.parallelize(
        iterator_utils.toList(iterator_utils.getIterator(df._jdf.inputFiles()))
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris.rdd(), string_encoder).toDF(), spark
    ).toDF("uri")


def sample_file_names(df: DataFrame) -> list[str]:
    """Return the percent-encoded names of about sqrt(n) of the n input files. Only the sample leaves the JVM."""
    uris = df._jdf.inputFiles()
    num_files = len(uris)
    return [
        uris[index].rpartition("/")[2]
        for index in range(0, num_files, isqrt(num_files) or 1)
    ]


class Folder:
    """A directory on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(location)
        self.path: str = self._root.toString()

    def uri(self) -> str:
        """Return the directory's percent-encoded URI in the form that Arrow expects."""
        return self._root.toUri().toASCIIString().replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._root)]
            if self.exists()
            else []
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the size of each data file, skipping marker and checksum files."""
        statuses = self._fs.listStatusIterator(self._root)
        while statuses.hasNext():
            status = statuses.next()
            if not status.getPath().getName().startswith(("_", ".")):
                yield status.getLen()

    def total_bytes(self) -> int:
        """Return the total size of this path, which may also be a file or a glob, or 0 if nothing matches."""
        matches = self._fs.globStatus(self._root) or []
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._child(name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass names that they created in this run."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
