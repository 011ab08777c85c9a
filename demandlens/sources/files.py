"""Helpers for directories and small text files on any file system that Spark supports."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on a Hadoop file system, such as HDFS, an object store or a shared mount."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self.resolve()
        return fs.exists(path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        fs, path = (self / pattern).resolve()
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(name.split("/")[-depth:]) for name in matches)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self.resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_tail(self, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of the file, or the whole file if it is shorter."""
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            stream.seek(max(fs.getFileStatus(path).getLen() - num_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a new text file atomically, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        fs, path = temp_file.resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.publish_as(self)

    def publish_as(self, target: "Location") -> None:
        """Rename a fully written file to its final path, which must not already exist."""
        fs, path = self.resolve()
        _, target_path = target.resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(target.path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self.resolve()
        return fs.makeQualified(path).toString()

    def resolve(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def get_input_files(df: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded paths of a DataFrame's input files."""
    return sorted(map(unquote, df.inputFiles()))


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
