"""Upsert late and corrected deliveries into a stored copy of the event log.

Deliveries are first loaded into a staging table, and each merged shard is always rebuilt from the
log and that table. Writes never depend on the files they overwrite, so they are idempotent.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct

from eventlens.functions.events import revenue
from eventlens.loading.ingest import ingest_export_lines, ingested_table
from eventlens.operators.joins import join_null_safe
from eventlens.operators.prefilter import bloom_might_contain, split
from eventlens.sources import schema
from eventlens.sources.shard_versions import (
    ShardedLog,
    ShardStateStore,
    in_shards,
    list_shard_versions,
)
from eventlens.sources.sinks import Table, union_for_write
from eventlens.vocabulary import TIMESTAMP_COL, USER_COL

MERGED_TABLE = "merged_events"

# The upsert key: rows that match on these columns are versions of the same event.
EVENT_KEY = ("shard_date", TIMESTAMP_COL, "event_name", USER_COL)


def merged_table(spark: SparkSession, root: str) -> Table:
    """Return the merged event table. Rows that came from a delivery have a `line_id`."""
    return Table(
        spark,
        root,
        MERGED_TABLE,
        schema.DELIVERED_EVENTS,
        "shard_date",
        rebalance=False,
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the delivery with the highest `line_id` for each event key."""
    value_columns = [column for column in deliveries.columns if column not in EVENT_KEY]
    latest_df = deliveries.groupBy(*EVENT_KEY).agg(
        max_by(struct(*value_columns), "line_id").alias("row")
    )
    return latest_df.select(*EVENT_KEY, "row.*")


def may_be_replaced(deliveries: DataFrame) -> Column:
    """Return a Bloom filter predicate matching all delivered keys, with few false positives."""
    return bloom_might_contain(deliveries.select(*EVENT_KEY), *map(col, EVENT_KEY))


def upsert_deliveries(
    events: DataFrame, deliveries: DataFrame, *, keep_replaced: bool = False
) -> DataFrame:
    """Upsert the latest delivery for each event key, replacing all other versions of that event.

    With `keep_replaced`, the superseded events are retained and flagged with `is_replaced`.
    """
    latest_df = get_latest_deliveries(deliveries)
    delivered_keys = latest_df.select(*EVENT_KEY, lit(True).alias("is_replaced"))
    retained_df = join_null_safe(
        events, delivered_keys, EVENT_KEY, "left" if keep_replaced else "anti"
    )
    return retained_df.unionByName(latest_df, allowMissingColumns=True)


def upsert_delivered_events(
    log: ShardedLog, lines: DataFrame, root: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Upsert the valid export lines into the stored copy of the log and return the merged table.

    Only shards that have new deliveries or have changed in the log are rewritten, and within them
    only candidate rows for replacement are shuffled. Invalid lines are quarantined.
    """
    spark = lines.sparkSession
    ingest_export_lines(lines, root, loaded_at)
    staging = ingested_table(spark, root)
    target = merged_table(spark, root)
    log_versions = log.versions()
    delivery_versions = list_shard_versions(
        spark, list(map(staging.partition_path, staging.partitions()))
    )
    versions = {
        day: f"{log_versions.get(day)} {delivery_versions.get(day)}"
        for day in {*log_versions, *delivery_versions}
    }

    with ShardStateStore(spark, root, MERGED_TABLE).catching_up(
        versions
    ) as pending_shards:
        if pending_shards:
            events, deliveries = (
                df.filter(in_shards(pending_shards))
                for df in (log.rows, staging.read())
            )
            candidates_df, unchanged_df = split(events, may_be_replaced(deliveries))
            merged_df = union_for_write(
                unchanged_df, upsert_deliveries(candidates_df, deliveries), "shard_date"
            )
            target.replace_partitions(merged_df, covered=pending_shards)
    return target.read()


def summarize_deliveries(merged_df: DataFrame) -> DataFrame:
    """Aggregate total events, events from export lines and revenue per shard and platform."""
    return merged_df.groupBy("shard_date", "platform").agg(
        count("*").alias("events"),
        count("line_id").alias("delivered"),
        revenue().alias("revenue"),
    )
