"""File-based output tables, each stored in a named folder under a caller-supplied root.

Writes replace only `<root>/<name>` or its partitions, never the root or its other contents.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from eventlens.session import is_conf_set
from eventlens.sources import files

# These options let all strings round-trip unchanged. In CSV, a null is written as an empty field
# and an empty string as "".
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
}

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 64


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers, one per partition, so tasks avoid sorting and spilling rows.

    A task that writes more than `MAX_OPEN_FILES` partitions falls back to sorting its remaining rows.
    """
    if is_conf_set(spark, MAX_OPEN_FILES_KEY):
        yield
        return
    spark.conf.set(MAX_OPEN_FILES_KEY, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(MAX_OPEN_FILES_KEY)


@dataclass(frozen=True)
class Table:
    """A file-based table, optionally partitioned by one date or integer column.

    Without `rebalance`, rows are not shuffled before writing: each task writes one file per
    partition it has rows for. This suits rows read directly from a log's own files.
    """

    spark: SparkSession
    root: str
    name: str
    schema: StructType
    partition_by: str | None = None
    file_format: str = "parquet"
    rebalance: bool = True

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name):
            raise ValueError(f"a table name is one word, not {self.name!r}")
        if self.file_format not in FORMAT_OPTIONS:
            raise ValueError(f"unknown format {self.file_format!r}")

    @property
    def path(self) -> str:
        """The path of the table's folder."""
        return files.join(self.root, self.name)

    def partition_path(self, value: object) -> str:
        """Return the path of the partition with the given value."""
        return files.join(self.path, f"{self.partition_by}={value}")

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*null_columns).limit(0)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        if not files.exists(self.spark, self.path):
            return self.empty()
        reader = self.spark.read.schema(self.schema).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        if self.file_format == "csv":
            # Spark reads any field equal to nullValue as null, even if quoted, so use a unique sentinel.
            reader = reader.option("nullValue", uuid.uuid4().hex)
        return reader.load(self.path, self.file_format).select(*self.schema.names)

    def partitions(self) -> list[str]:
        """Return the values of the existing partitions as strings."""
        prefix = f"{self.partition_by}="
        names = files.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._save(df, "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._save(df, "append")

    def replace_partitions(self, df: DataFrame, covered: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in `df` and leave the others unchanged.

        Partitions in `covered` that have no rows in `df` are truncated. Finding them evaluates `df`
        a second time, so pass a materialized DataFrame when using `covered`.
        """
        stale_partitions = {str(value) for value in covered}
        if stale_partitions:
            stale_partitions &= set(self.partitions())
        self._save(df, "overwrite", partitionOverwriteMode="dynamic")
        if stale_partitions:
            stale_partitions -= {
                str(value) for value in partition_values(df, self.partition_by)
            }
        for value in sorted(stale_partitions):
            folder = self.partition_path(value)
            self._format(self.empty().drop(self.partition_by)).save(
                folder, mode="overwrite"
            )

    def _format(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        df = df.select(*self.schema.names)
        if self.partition_by and self.rebalance:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", self.partition_by)
        with nullcontext() if self.rebalance else writing_unsorted(df.sparkSession):
            self._format(df).save(
                self.path, mode=mode, partitionBy=self.partition_by, **options
            )


class StagedWrite:
    """A table overwrite that is staged first, so a failed computation leaves the table unchanged."""

    def __init__(self, table: Table, df: DataFrame) -> None:
        self.table = table
        self._folder = files.TempFolder(table.spark, table.root, "_staged")
        self._staged = replace(table, root=self._folder.path, name="staged")
        self._staged.overwrite(df)

    def commit(self) -> None:
        """Replace the table's contents with the staged data."""
        if files.exists(self.table.spark, self.table.path):
            self.table.overwrite(self._staged.read())
        else:
            files.rename(self.table.spark, self._staged.path, self.table.path)
        self._folder.remove()


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a partition column: one per partition, not per row."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def union_for_write(
    unchanged_df: DataFrame, updated_df: DataFrame, partition_by: str
) -> DataFrame:
    """Union both inputs for writing to a table without `rebalance`, shuffling only `updated_df`."""
    return unchanged_df.unionByName(
        updated_df.hint("rebalance", partition_by), allowMissingColumns=True
    )


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    *,
    partition_by: str | None = None,
    file_format: str = "parquet",
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite `<root>/<name>` with `df` and return a DataFrame that reads the written table."""
    table = Table(
        df.sparkSession, root, name, df.schema, partition_by, file_format, rebalance
    )
    table.overwrite(df)
    return table.read()
