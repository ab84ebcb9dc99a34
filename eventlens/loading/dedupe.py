"""Deduplicate events that were delivered more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from eventlens.operators.prefilter import bloom_might_contain, split
from eventlens.operators.ranking import first_row_per_key
from eventlens.sources import schema
from eventlens.sources.sinks import union_for_write, write_table
from eventlens.vocabulary import TIMESTAMP_COL, USER_COL

CLEAN_TABLE = "clean_events"

# Events have no unique id, so rows that match on all device-recorded columns are duplicates.
FINGERPRINT_COLUMNS = (
    TIMESTAMP_COL,
    "event_name",
    USER_COL,
    "platform",
    "event_params",
)


def event_fingerprint() -> Column:
    """Return the SHA-256 of the device-recorded columns, normalizing -0.0 to 0.0."""
    serialized = to_json(struct(*FINGERPRINT_COLUMNS), {"ignoreNullFields": "true"})
    serialized = replace(
        serialized, lit('"double_value":-0.0}'), lit('"double_value":0.0}')
    )
    return unhex(sha2(serialized, 256))


def may_have_duplicates(events: DataFrame) -> Column:
    """Return a Bloom filter predicate matching all duplicated events, with few false positives.

    Building the filter shuffles only one hash per event rather than the full row.
    """
    row_hash = xxhash64(*FINGERPRINT_COLUMNS)
    duplicate_hashes = (
        events.groupBy(row_hash.alias("hashed")).count().filter(col("count") > 1)
    )
    return bloom_might_contain(duplicate_hashes.select("hashed"), row_hash)


def without_copies(events: DataFrame, first_by: str = "loaded_at") -> DataFrame:
    """Deduplicate events, keeping the first row ordered by `first_by`, then load time and shard."""
    order_by = dict.fromkeys([first_by, "loaded_at", "shard_date", "event_date"])
    return first_row_per_key(events, FINGERPRINT_COLUMNS, list(order_by)).select(
        *schema.EVENTS.names
    )


def dedupe_events(events: DataFrame, root: str) -> DataFrame:
    """Write the deduplicated event table and return row counts per shard and event name.

    Only candidate duplicates are shuffled and compared; all other rows are written as read.
    """
    candidates_df, unique_df = split(
        events.select(*schema.EVENTS.names), may_have_duplicates(events)
    )
    deduped_df = union_for_write(unique_df, without_copies(candidates_df), "shard_date")
    clean_df = write_table(
        deduped_df, root, CLEAN_TABLE, partition_by="shard_date", rebalance=False
    )
    group_keys = ["shard_date", "event_name"]
    flagged_df = events.select(*group_keys, lit(False).alias("kept"))
    flagged_df = flagged_df.unionByName(
        clean_df.select(*group_keys, lit(True).alias("kept"))
    )
    counts = flagged_df.groupBy(*group_keys).agg(
        count_if(~col("kept")).alias("rows_in"), count_if("kept").alias("rows_kept")
    )
    return counts.withColumn("rows_removed", col("rows_in") - col("rows_kept"))
