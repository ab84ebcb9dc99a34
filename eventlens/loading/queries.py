"""Named queries for the loading jobs. Each writes to a new output root and reports on its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventlens.functions.events import count_events_named
from eventlens.functions.labels import parse_shard_key
from eventlens.functions.numbers import zero_if_null
from eventlens.functions.params import content, param_count
from eventlens.loading import dedupe, deliveries, ingest, intraday, reconciliation
from eventlens.presets import WINDOW
from eventlens.sources.shard_folders import (
    INTRADAY_PREFIX,
    read_shard_folders,
    write_shard_folders,
)
from eventlens.sources.tables import DataFolder, read_events
from eventlens.sources.window import ShardWindow
from eventlens.sources.workspace import new_scratch_dir
from eventlens.vocabulary import SESSION_START, TIMESTAMP_COL, USER_COL


def scan_event_shards(
    spark: SparkSession, data_dir: str, window: ShardWindow = WINDOW
) -> DataFrame:
    """Write each final and intraday shard to its own folder and return counts per folder."""
    data = DataFolder(spark, data_dir)
    root = new_scratch_dir(spark, "shards")
    write_shard_folders(data.events(), root)
    write_shard_folders(data.intraday_events(), root, INTRADAY_PREFIX)
    by_folder = read_shard_folders(spark, root).groupBy("suffix")
    return by_folder.agg(
        parse_shard_key(col("suffix")).alias("shard_date"),
        col("suffix").between(*window.shard_keys).alias("in_window"),
        count("*").alias("events"),
        count_events_named(SESSION_START).alias("sessions"),
        zero_if_null(F.sum(param_count())).alias("params"),
    )


def ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON exports and return the ingested events."""
    root = new_scratch_dir(spark, "ingest")
    ingest.ingest_export_lines(DataFolder(spark, data_dir).export_lines(), root)
    ingested_df = ingest.ingested_table(spark, root).read()
    return ingested_df.select(
        "line_id",
        "shard_date",
        "event_date",
        TIMESTAMP_COL,
        "event_name",
        USER_COL,
        "platform",
        param_count().alias("param_count"),
        content().alias("content"),
    )


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that fail validation, each with its rejection reason."""
    lines = DataFolder(spark, data_dir).export_lines()
    return ingest.quarantine_export_lines(lines, new_scratch_dir(spark, "ingest"))


def upsert_delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected deliveries into a copy of the log and summarize the result."""
    data = DataFolder(spark, data_dir)
    root = new_scratch_dir(spark, "deliveries")
    merged_df = deliveries.upsert_delivered_events(
        data.log(), data.export_lines(), root
    )
    return deliveries.summarize_deliveries(merged_df)


def merge_intraday_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace provisional shards with their final versions and summarize the current table."""
    data = DataFolder(spark, data_dir)
    root = new_scratch_dir(spark, "current")
    return intraday.merge_intraday_events(data.log(), data.intraday_log(), root)


def reconcile_intraday_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows confirmed, withdrawn and added by each provisional shard's final version."""
    data = DataFolder(spark, data_dir)
    root = new_scratch_dir(spark, "reconciliation")
    return reconciliation.reconcile_intraday_shards(
        data.events(), data.intraday_events(), root
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the log and count the duplicates removed."""
    return dedupe.dedupe_events(
        read_events(spark, data_dir), new_scratch_dir(spark, "clean")
    )
