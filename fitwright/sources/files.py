"""File utilities for any Hadoop-compatible file system."""

from fnmatch import fnmatchcase
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession

# Entries created by Spark writers: part files, partition directories, markers and checksums.
_SPARK_OUTPUT_PATTERNS = (
    "part-*",
    "*=*",
    "_SUCCESS",
    "_temporary",
    ".*.crc",
    ".spark-staging-*",
)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def files_digest(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of a file or of all files under a directory."""
    fs, root = _get_fs_and_path(spark, path)
    file_iterator = fs.listFiles(root, True)
    entries = []
    while file_iterator.hasNext():
        status = file_iterator.next()
        entries.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return sha256(repr(sorted(entries)).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, file_path = _get_fs_and_path(spark, path)
    stream = fs.open(file_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises FileExistsError if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".draft-{uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another writer has made {path}")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if overwriting the directory would delete anything but Spark output."""
    for entry in find_paths(spark, f"{path}/*"):
        if not any(
            fnmatchcase(entry.rpartition("/")[2], pattern)
            for pattern in _SPARK_OUTPUT_PATTERNS
        ):
            raise FileExistsError(f"overwriting {path} would destroy {entry}")


def _get_fs_and_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop FileSystem and Path objects for a path or URI."""
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
