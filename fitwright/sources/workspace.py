"""Directories on shared storage for checkpoints and job results."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fitwright.sources.csv_files import write_csv
from fitwright.sources.files import check_replaceable, find_paths

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_checkpoint_dir_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="fitwright-", ignore_cleanup_errors=True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss.

    Preserves partitioning and row order. For large tables, `materialize` is faster.
    """
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Checkpoint as Parquet, so later scans benefit from column pruning and predicate pushdown.

    Data is written under `scratch-<application id>`, which can be deleted after the session ends.
    """
    spark = df.sparkSession
    scratch_dir = (
        f"{get_checkpoint_dir(spark)}/scratch-{spark.sparkContext.applicationId}"
    )
    return ResultFolder(spark, scratch_dir).write(uuid4().hex, df, partition_by)


@dataclass(frozen=True)
class ResultFolder:
    """A job's output directory, with one subdirectory per result.

    Writing a result overwrites only the subdirectory of the same name.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(
        cls, spark: SparkSession, path: str | None, job_name: str
    ) -> "ResultFolder":
        """Open the output directory at `path`, defaulting to a unique path on shared storage."""
        if path is None:
            path = f"{get_checkpoint_dir(spark)}/{job_name}-{uuid4().hex}"
        return cls(spark, str(path).rstrip("/"))

    def path(self, name: str) -> str:
        """Return the path of the named result."""
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> "ResultFolder":
        """Return a subdirectory for related results, such as model artifacts."""
        return ResultFolder(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        check_replaceable(self.spark, self.path(name))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` and return the full table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_column).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a result as a directory of CSV files."""
        write_csv(df, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the named result is complete, based on its _SUCCESS marker."""
        return bool(find_paths(self.spark, self.path(f"{name}/_SUCCESS")))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table saved by `write`."""
        return self.spark.read.parquet(self.path(name))
