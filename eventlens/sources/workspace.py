"""Intermediate results, stored in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import is_local
from eventlens.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        files.TempFolder(spark, tempfile.gettempdir(), "eventlens").path
    )
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique output root under the shared directory."""
    return files.join(
        get_shared_dir(spark), "eventlens", f"{prefix}-{uuid.uuid4().hex}"
    )


class ScratchTable:
    """A DataFrame materialized as Parquet in the shared directory and read back as `rows`.

    This truncates the lineage and gives Spark accurate size statistics for downstream joins.
    As a context manager, it returns `rows` and drops the table on exit.
    """

    def __init__(self, frame: DataFrame, prefix: str):
        spark = frame.sparkSession
        self._folder = files.TempFolder(spark, get_shared_dir(spark), prefix)
        path = files.join(self._folder.path, "rows")
        frame.write.parquet(path, compression="zstd")
        self.rows = spark.read.schema(frame.schema).parquet(path)

    def size(self) -> int:
        """Return the size on disk in bytes."""
        return files.get_file_count_and_size(self.rows.sparkSession, self._folder.path)[
            1
        ]

    def drop(self) -> None:
        """Delete the table's files. `rows` must not be read afterwards."""
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.drop()


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a scratch table that lasts for the session, and read it back."""
    return ScratchTable(frame, prefix).rows


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block completes.

    Otherwise they remain until garbage collection, so consecutive large shuffles accumulate on disk.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the `with` block. Lost cache blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
