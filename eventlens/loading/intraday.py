"""Maintain the current event table, where each final daily shard replaces its provisional version.

Only new or changed shards are written. A per-shard summary table is maintained alongside it.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from eventlens.functions.events import count_events_named
from eventlens.sources import schema
from eventlens.sources.shard_versions import ShardedLog, ShardStateStore, in_shards
from eventlens.sources.sinks import Table
from eventlens.sources.updates import TableUpdater
from eventlens.vocabulary import PURCHASE, SESSION_START, USER_COL

CURRENT_TABLE = "current_events"
CURRENT_SCHEMA = StructType([*schema.EVENTS, StructField("status", StringType())])

SUMMARY_TABLE = "current_shards"
SUMMARY_SCHEMA = schema.build_struct_type(
    shard_date=DateType(),
    status=StringType(),
    **dict.fromkeys(
        ["events", "sessions", "orders", "users", "replaced_rows"], LongType()
    ),
)

STATUS_PROVISIONAL = "provisional"
STATUS_FINAL = "final"


def current_table(spark: SparkSession, root: str) -> Table:
    """Return the current event table. Shards are written in full, so each has a single `status`."""
    return Table(spark, root, CURRENT_TABLE, CURRENT_SCHEMA, partition_by="shard_date")


def _summary_updates(spark: SparkSession, root: str) -> TableUpdater:
    return TableUpdater(Table(spark, root, SUMMARY_TABLE, SUMMARY_SCHEMA))


def _shard_state(spark: SparkSession, root: str, status: str) -> ShardStateStore:
    return ShardStateStore(spark, root, f"{CURRENT_TABLE}_{status}")


def _store(events: DataFrame, root: str, shards: set[date], status: str) -> None:
    if not shards:
        return
    spark = events.sparkSession
    shard_filter = in_shards(shards)
    table = current_table(spark, root)
    summary_updater = _summary_updates(spark, root)
    table.replace_partitions(
        events.filter(shard_filter).withColumn("status", lit(status)), shards
    )

    old_summary = summary_updater.table.read()
    replaced_rows = when(col("status") != status, col("events")).otherwise(
        col("replaced_rows")
    )
    new_summary = (
        table.read()
        .filter(shard_filter)
        .groupBy("shard_date", "status")
        .agg(
            count("*").alias("events"),
            count_events_named(SESSION_START).alias("sessions"),
            count_events_named(PURCHASE).alias("orders"),
            count_distinct(USER_COL).alias("users"),
        )
        .join(
            old_summary.select("shard_date", replaced_rows.alias("replaced_rows")),
            "shard_date",
            "left",
        )
        .fillna({"replaced_rows": 0})
    )
    summary_updater.apply(
        uuid.uuid4().hex,
        old_summary.filter(~shard_filter).unionByName(new_summary).repartition(1),
    )


def write_provisional_shards(intraday: ShardedLog, root: str) -> None:
    """Write or refresh the provisional shards for dates that have no final shard yet."""
    spark = intraday.rows.sparkSession
    versions = intraday.versions()
    with _shard_state(spark, root, STATUS_PROVISIONAL).catching_up(
        versions
    ) as pending_shards:
        finalized = _shard_state(spark, root, STATUS_FINAL).read()
        _store(
            intraday.rows,
            root,
            pending_shards.intersection(versions).difference(finalized),
            STATUS_PROVISIONAL,
        )


def write_final_shards(log: ShardedLog, root: str) -> None:
    """Overwrite each date's partition with its final shard. Shards removed from the log are kept."""
    versions = log.versions()
    with _shard_state(log.rows.sparkSession, root, STATUS_FINAL).catching_up(
        versions
    ) as pending_shards:
        _store(log.rows, root, pending_shards.intersection(versions), STATUS_FINAL)


def merge_intraday_events(
    log: ShardedLog, intraday: ShardedLog, root: str
) -> DataFrame:
    """Update the current event table and return its per-shard summary."""
    write_provisional_shards(intraday, root)
    write_final_shards(log, root)
    return _summary_updates(log.rows.sparkSession, root).table.read()
