"""Batch and streaming readers for the input tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from eventlens.functions.dates import as_utc, utc_literal
from eventlens.sources import files, schema
from eventlens.sources.shard_folders import (
    FINAL_SHARD_GLOB,
    FINAL_SUFFIX_RANGE,
    FOLDER_SCHEMA,
    list_shard_folders,
    with_shard_columns,
)
from eventlens.sources.shard_versions import (
    ShardedLog,
    ShardStateStore,
    in_shards,
    list_shard_versions,
)

EVENTS_TABLE = "app_events"
INTRADAY_EVENTS_TABLE = "intraday_events"
EXPORT_LINES_TABLE = "export_lines"

# By default a file stream ignores files over a week older than the newest, such as restored files.
UNLIMITED_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from `path`."""
    reader = spark.readStream.schema(table_schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so wrap a single file name in a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return reader.parquet(path).select(*table_schema.names)


def _with_valid_shard_date(df: DataFrame) -> DataFrame:
    return with_shard_columns(df).filter(isnotnull("shard_date"))


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each table as `<name>.parquet`, either a single file or a folder.

    A large event log should be partitioned by `shard_date`, so that a reporting window scans only
    its own shards. The log may also be stored as daily tables named `events_yyyyMMdd`.
    """

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        """Return the path of the named table."""
        return files.join(self.path, f"{name}.parquet")

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        df = self.spark.read.schema(table_schema).parquet(self.table_path(name))
        return df.select(*table_schema.names)

    def _daily_folders(self) -> list[str]:
        """List the log's daily folders, or return an empty list if it is stored as one table."""
        if files.exists(self.spark, self.table_path(EVENTS_TABLE)):
            return []
        return list_shard_folders(self.spark, self.path, FINAL_SUFFIX_RANGE)

    def events(self) -> DataFrame:
        """Read all final daily shards of the event log as one table."""
        if folders := self._daily_folders():
            raw_df = self.spark.read.schema(FOLDER_SCHEMA).parquet(*folders)
            return _with_valid_shard_date(raw_df).select(*schema.EVENTS.names)
        return self._read(EVENTS_TABLE, schema.EVENTS)

    def _partition_folders(self, name: str) -> list[str]:
        path = self.table_path(name)
        names = files.list_names(self.spark, path)
        return [
            files.join(path, name) for name in names if name.startswith("shard_date=")
        ]

    def _sharded(
        self, folders: list[str], read_fn: Callable[[], DataFrame]
    ) -> ShardedLog:
        # List versions before reading, so a file that arrives in between is detected on the next run.
        versions = list_shard_versions(self.spark, folders) if folders else None
        return ShardedLog(read_fn(), versions)

    def shard_folders(self) -> list[str]:
        """List the event log's shard folders, or return an empty list if it is not stored by shard."""
        return self._daily_folders() or self._partition_folders(EVENTS_TABLE)

    def log(self) -> ShardedLog:
        """Return the event log with its shard versions."""
        return self._sharded(self.shard_folders(), self.events)

    def intraday_log(self) -> ShardedLog:
        """Return the provisional intraday shards with their versions."""
        return self._sharded(
            self._partition_folders(INTRADAY_EVENTS_TABLE), self.intraday_events
        )

    def event_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the event log from existing and new files."""
        if not self._daily_folders():
            path = self.table_path(EVENTS_TABLE)
            return read_stream(self.spark, path, schema.EVENTS, files_per_batch)
        pattern = files.join(self.path, FINAL_SHARD_GLOB)
        raw_df = read_stream(self.spark, pattern, FOLDER_SCHEMA, files_per_batch)
        return _with_valid_shard_date(raw_df).select(*schema.EVENTS.names)

    def intraday_events(self) -> DataFrame:
        """Read the provisional shards for the most recent days."""
        return self._read(INTRADAY_EVENTS_TABLE, schema.EVENTS)

    def export_lines(self) -> DataFrame:
        """Read the raw JSON lines awaiting ingestion."""
        return self._read(EXPORT_LINES_TABLE, schema.EXPORT_LINES)

    def export_line_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the export lines from existing and new files."""
        path = self.table_path(EXPORT_LINES_TABLE)
        return read_stream(self.spark, path, schema.EXPORT_LINES, files_per_batch)

    def content_rules(self) -> DataFrame:
        """Read the manually maintained, ordered rule sets that label content."""
        return self._read("content_rules", schema.CONTENT_RULES)

    def store_styles(self) -> DataFrame:
        """Read the chart colour of each store."""
        return self._read("store_styles", schema.STORE_STYLES)

    def report_requests(self) -> DataFrame:
        """Read the scheduled and manual report requests."""
        return self._read("report_requests", schema.REPORT_REQUESTS)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log from a data directory."""
    return DataFolder(spark, data_dir).events()


def filter_by_load_time(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows with `loaded_at` in [`start`, `end`), in UTC. None leaves that side unbounded."""
    if start:
        events = events.filter(col("loaded_at") >= utc_literal(start))
    if end:
        events = events.filter(col("loaded_at") < utc_literal(end))
    return events


def read_incremental_load(
    log: ShardedLog, state_store: ShardStateStore, start: datetime, end: datetime
) -> DataFrame:
    """Like `filter_by_load_time`, but skip shards that cannot contain matching rows.

    The state store caches each shard's version with its min and max `loaded_at`, so these
    statistics are recomputed only for shards that have changed since the last call.
    """
    if log.listing is None:
        return filter_by_load_time(log.rows, start, end)
    shard_stats = {
        s: stats
        for s, stats in state_store.read().items()
        if stats["version"] == log.listing.get(s)
    }
    changed_df = log.rows.filter(
        in_shards(log.listing.keys() - shard_stats) & isnotnull("loaded_at")
    )
    load_times_df = changed_df.groupBy("shard_date").agg(
        F.min("loaded_at"), F.max("loaded_at")
    )
    for shard, *time_range in load_times_df.collect():
        shard_stats[shard] = {
            "version": log.listing[shard],
            "span": [ts.isoformat() for ts in time_range],
        }
    state_store.write(shard_stats)
    time_ranges = {
        shard: map(datetime.fromisoformat, stats["span"])
        for shard, stats in shard_stats.items()
    }
    matching_shards = [
        s
        for s, (min_ts, max_ts) in time_ranges.items()
        if min_ts < as_utc(end) and max_ts >= as_utc(start)
    ]
    return filter_by_load_time(log.rows.filter(in_shards(matching_shards)), start, end)
