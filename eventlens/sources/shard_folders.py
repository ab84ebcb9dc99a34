"""The warehouse export layout: one folder per daily table, with the date only in the folder name.

<root>/events_20240308/
<root>/events_intraday_20240309/
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, substring_index
from pyspark.sql.types import StructType

from eventlens.functions.labels import parse_shard_key
from eventlens.sources import files, schema
from eventlens.sources.sinks import Table

SHARD_PREFIX = "events_"
INTRADAY_PREFIX = "events_intraday_"

# Suffix range that includes all final shards and excludes intraday shards.
FINAL_SUFFIX_RANGE = ("00000000", "99999999")

# Glob for the same folders, which also matches folders created later.
FINAL_SHARD_GLOB = SHARD_PREFIX + "[0-9]" * 8

FOLDER_SCHEMA = StructType(
    [field for field in schema.EVENTS if field.name != "shard_date"]
)


def write_shard_folders(
    events: DataFrame, root: str, prefix: str = SHARD_PREFIX
) -> None:
    """Write each shard to its own folder, overwriting any existing folder of the same name.

    Spark names partition folders `column=value`, so the log is partitioned in one pass and each
    partition is then renamed. The input is read once, regardless of the number of shards.
    """
    spark = events.sparkSession
    staging_dir = files.TempFolder(spark, root, "_pieces").path
    staging_table = Table(
        spark, staging_dir, "shards", schema.EVENTS, partition_by="shard_date"
    )
    staging_table.overwrite(events)
    for day in staging_table.partitions():
        source_path = files.join(staging_table.path, f"shard_date={day}")
        target_path = files.join(root, f"{prefix}{date.fromisoformat(day):%Y%m%d}")
        if files.exists(spark, target_path):
            spark.read.schema(FOLDER_SCHEMA).parquet(source_path).write.parquet(
                target_path, mode="overwrite"
            )
        else:
            files.rename(spark, source_path, target_path)


def list_shard_folders(
    spark: SparkSession, root: str, suffix_range: tuple[str, str] | None = None
) -> list[str]:
    """List the `events_*` folder paths, optionally within an inclusive lexicographic suffix range."""
    suffixes = [
        n.removeprefix(SHARD_PREFIX)
        for n in files.list_names(spark, root)
        if n.startswith(SHARD_PREFIX)
    ]
    if suffix_range:
        suffixes = [
            suffix
            for suffix in suffixes
            if suffix_range[0] <= suffix <= suffix_range[1]
        ]
    return [files.join(root, SHARD_PREFIX + suffix) for suffix in suffixes]


def with_shard_columns(df: DataFrame) -> DataFrame:
    """Add each row's folder `suffix` and its `shard_date`, which is null unless the suffix is a date."""
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    with_suffix_df = df.withColumn("suffix", substr(folder, lit(len(SHARD_PREFIX) + 1)))
    return with_suffix_df.withColumn("shard_date", parse_shard_key(col("suffix")))


def read_shard_folders(
    spark: SparkSession, root: str, suffix_range: tuple[str, str] | None = None
) -> DataFrame:
    """Read the `events_*` folders as one event table. Folders outside `suffix_range` are not scanned."""
    raw_df = spark.read.schema(FOLDER_SCHEMA).parquet(
        *list_shard_folders(spark, root, suffix_range)
    )
    return with_shard_columns(raw_df).select(*schema.EVENTS.names, "suffix")
