"""Compact the small files that frequent loads leave in the settled shards of an event table.

    <table>/_compaction/<pass>/merged/      compacted files, staged until they are validated
    <table>/_compaction/<pass>/_PLAN        manifest of files to replace, written after validation
    <table>/_compaction/<pass>/replaced/    the original files, once moved out of their shards

A pass replaces only the files it read, so concurrently added files are preserved. Nothing is
deleted: replaced files are hidden from readers, and their retention is up to the table owner.
"""

import math
import uuid
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from eventlens.session import clone_session
from eventlens.sources import files
from eventlens.sources.sinks import writing_unsorted

TARGET_FILE_BYTES = 64 << 20

# A shard can receive late-arriving rows for this many days after its date.
LATE_ARRIVAL_DAYS = 3

STAGING_DIR = "_compaction"
ROW_HASH_COLUMN = "_compaction_hash"

# File sizes per shard, keyed by path relative to the table root.
ShardFiles = dict[date, dict[str, int]]


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the source files."""


def is_settled(shard: date, run_date: date) -> bool:
    """Return whether the shard's late-arrival window has closed."""
    return shard < run_date - timedelta(days=LATE_ARRIVAL_DAYS)


def list_shard_files(spark: SparkSession, table: str) -> ShardFiles:
    """List the data files of a table partitioned by `shard_date`, grouped by shard."""
    by_shard = defaultdict(dict)
    for path, size in files.list_data_files(spark, table).items():
        by_shard[
            date.fromisoformat(path.partition("/")[0].removeprefix("shard_date="))
        ][path] = size
    return dict(by_shard)


def _with_row_hash(rows: DataFrame) -> DataFrame:
    """Add a hash of all columns, including the partition column."""
    return rows.withColumn(
        ROW_HASH_COLUMN, xxhash64(to_json(struct(*sorted(rows.columns))))
    )


def _checksum_aggregates() -> list[Column]:
    return [
        count("*").alias("rows"),
        F.sum(col(ROW_HASH_COLUMN).cast("decimal(28)")).alias("content"),
    ]


def _checksums(rows: DataFrame) -> dict:
    return _with_row_hash(rows).agg(*_checksum_aggregates()).first().asDict()


def _checksums_match(
    compacted_df: DataFrame, source_df: DataFrame, observation: Observation
) -> bool:
    """Compare the compacted files' checksums with the source checksums observed during the write.

    Spark reports no observed metrics for empty input and double-counts retried map tasks, so
    fall back to rereading the source files unless the observed metrics match.
    """
    actual = _checksums(compacted_df)
    return (actual["rows"] > 0 and actual == observation.get) or actual == _checksums(
        source_df
    )


def _lookup_by_shard(values: dict[date, int]) -> Column:
    lookup = create_map(*(lit(value) for entry in values.items() for value in entry))
    return lookup[col("shard_date")]


def _merge(
    spark: SparkSession, table: str, work: str, due: ShardFiles, file_bytes: int
) -> None:
    # Clone the session: an Observation makes it unserializable, which breaks applying fitted models.
    spark = clone_session(spark)
    observation = Observation()
    paths = [path for sizes in due.values() for path in sizes]
    reader = spark.read.options(basePath=table, mergeSchema=True)
    source_df = reader.parquet(*(files.join(table, path) for path in paths))
    file_counts = {
        shard: max(1, sum(sizes.values()) // file_bytes) for shard, sizes in due.items()
    }
    offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    partition_id = _lookup_by_shard(offsets) + pmod(
        position_hash, _lookup_by_shard(file_counts)
    )

    merged_path = files.join(work, "merged")
    observed_df = (
        _with_row_hash(source_df)
        .observe(observation, *_checksum_aggregates())
        .drop(ROW_HASH_COLUMN)
    )
    # Use one task per output file, so `file_bytes` bounds each task's input.
    repartitioned_df = observed_df.repartitionById(
        sum(file_counts.values()), partition_id.cast("int")
    )
    with writing_unsorted(spark):
        repartitioned_df.write.parquet(merged_path, partitionBy="shard_date")
    if not _checksums_match(
        spark.read.schema(source_df.schema).parquet(merged_path), source_df, observation
    ):
        raise CompactionError(
            f"{merged_path} does not hold the rows that were read from {table}"
        )
    files.write_json(spark, files.join(work, "_PLAN"), {"replaces": paths})


def _commit_compaction(spark: SparkSession, table: str, work: str) -> None:
    """Run or resume the file swap of a pass. No-op if it has no plan or is already committed."""
    done_marker = files.join(work, "_DONE")
    if files.exists(spark, done_marker) or not (
        plan := files.read_json(spark, files.join(work, "_PLAN"))
    ):
        return
    for path in plan["replaces"]:
        if files.exists(spark, files.join(table, path)):
            files.rename(
                spark, files.join(table, path), files.join(work, "replaced", path)
            )
    files.move_data_files(spark, files.join(work, "merged"), table)
    files.write_text(spark, done_marker)


def compact_event_shards(
    spark: SparkSession, table: str, run_date: date, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each settled shard to at most ceil(size / `file_bytes`) files, preserving all rows.

    Returns one row per shard with `settled`, `files_before`, `files_after` and `bytes`. Unsettled
    shards are neither read nor written. Any commit interrupted in a previous run is finished first.
    """
    for pass_id in files.list_names(spark, files.join(table, STAGING_DIR)):
        _commit_compaction(spark, table, files.join(table, STAGING_DIR, pass_id))

    before = after = list_shard_files(spark, table)
    # Compaction reduces a shard's total size, so the shard may need a second pass.
    while pending_shards := {
        shard: sizes
        for shard, sizes in after.items()
        if is_settled(shard, run_date)
        and len(sizes) > math.ceil(sum(sizes.values()) / file_bytes)
    }:
        work_dir = files.join(table, STAGING_DIR, uuid.uuid4().hex)
        _merge(spark, table, work_dir, pending_shards, file_bytes)
        _commit_compaction(spark, table, work_dir)
        after = list_shard_files(spark, table)

    summary_rows = [
        (
            day,
            is_settled(day, run_date),
            len(before.get(day, ())),
            len(sizes),
            sum(sizes.values()),
        )
        for day, sizes in after.items()
    ]
    summary_schema = "shard_date date, settled boolean, files_before long, files_after long, bytes long"
    return spark.createDataFrame(summary_rows, summary_schema)
