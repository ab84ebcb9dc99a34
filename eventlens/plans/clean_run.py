"""End-to-end pipeline: build a clean log from raw inputs, reconcile it, and publish reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from eventlens.functions.dates import REPORT_ZONE
from eventlens.functions.events import purchase_measures, sum_columns
from eventlens.functions.numbers import zero_if_null
from eventlens.loading.dedupe import (
    event_fingerprint,
    may_have_duplicates,
    without_copies,
)
from eventlens.loading.deliveries import EVENT_KEY, may_be_replaced, upsert_deliveries
from eventlens.loading.ingest import ingest_export_lines, ingested_table
from eventlens.loading.intraday import STATUS_FINAL, STATUS_PROVISIONAL
from eventlens.operators.prefilter import split
from eventlens.plans.publish import publish_report_set
from eventlens.sources.shard_versions import in_shards
from eventlens.sources.sinks import partition_values, union_for_write, write_table
from eventlens.sources.tables import DataFolder
from eventlens.sources.window import ShardWindow
from eventlens.sources.workspace import ScratchTable

CLEAN_LOG_TABLE = "clean_log"
LEDGER_TABLE = "ledger"


class LedgerError(RuntimeError):
    """Raised when the stored log's row counts do not reconcile with the inputs."""


def _drop_replaced_and_duplicates(
    merged: DataFrame, maybe_duplicate: Column
) -> DataFrame:
    """Drop replaced rows and deduplicate the rest, keeping the row in the earliest shard."""
    candidates, unique_rows = split(
        merged.filter(isnull("is_replaced")).drop("is_replaced"), maybe_duplicate
    )
    # Deduplication starts with a sort; rebalance so it does not have to hold a whole file split.
    deduplicated = without_copies(
        candidates.hint("rebalance", *EVENT_KEY), first_by="shard_date"
    )
    return deduplicated.unionByName(unique_rows.drop("line_id"))


def _count_input_rows(events: DataFrame) -> DataFrame:
    return events.groupBy("shard_date").agg(count("*").alias("rows_in"))


def _count_row_changes(input_counts: DataFrame, merged: DataFrame) -> DataFrame:
    """Count `rows_in`, `replaced`, `delivered` and `copies` per shard, without reading the clean log.

    `merged` must contain the deliveries selected by the upsert and, at a minimum, every base row
    that is replaced or has a duplicate.
    """
    event_counts = merged.groupBy(event_fingerprint().alias("event"), "shard_date").agg(
        count_if(isnull("line_id")).alias("contested"),
        count("is_replaced").alias("replaced"),
        count("line_id").alias("delivered"),
    )
    remaining = col("contested") - col("replaced") + col("delivered")
    earliest_shard = F.min(when(remaining > 0, col("shard_date"))).over(
        Window.partitionBy("event")
    )
    change_counts = event_counts.withColumn(
        "copies", remaining - earliest_shard.eqNullSafe(col("shard_date")).cast("long")
    )
    all_counts = input_counts.unionByName(change_counts, allowMissingColumns=True)
    return all_counts.groupBy("shard_date").agg(
        *sum_columns("rows_in", "replaced", "delivered", "copies")
    )


def _build_ledger(
    row_changes: DataFrame, log: DataFrame, final_shards: list[date]
) -> DataFrame:
    stored_totals = log.groupBy("shard_date").agg(
        count("*").alias("events"), *purchase_measures()
    )
    joined = row_changes.join(stored_totals, "shard_date", "full")
    status = (
        when(in_shards(final_shards), STATUS_FINAL)
        .otherwise(STATUS_PROVISIONAL)
        .alias("status")
    )
    return joined.select(
        "shard_date", status, *(zero_if_null(c).alias(c) for c in joined.columns[1:])
    )


def publish_from_deliveries(
    data: DataFolder,
    root: str,
    window: ShardWindow | None = None,
    *,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Write the clean log and reconciliation ledger, publish the report set, and return the ledger.

    The base log consists of the final shards, plus provisional shards for days with no final one.
    Valid export lines are upserted and invalid ones quarantined. Deduplication keeps the row in the
    earliest shard. Nothing is published unless every shard of the stored log has exactly
    `rows_in - replaced + delivered - copies` events. The run is idempotent.

    Only rows that may be replaced or duplicated are shuffled; the rest are written as read.
    Deliveries are upserted into those rows once, and the result feeds both the log and the ledger.
    """
    ingest_export_lines(data.export_lines(), root)
    events = data.events()
    deliveries = ingested_table(data.spark, root).read()
    final_counts = _count_input_rows(events).toArrow()
    final_shards = final_counts["shard_date"].to_pylist()
    provisional = data.intraday_events().filter(~in_shards(final_shards))
    base_events = events.unionByName(provisional)
    input_counts = data.spark.createDataFrame(final_counts).unionByName(
        _count_input_rows(provisional)
    )

    maybe_duplicate = may_have_duplicates(
        base_events.unionByName(deliveries.drop("line_id"))
    )
    candidates, unaffected = split(
        base_events, maybe_duplicate | may_be_replaced(deliveries)
    )
    merged = upsert_deliveries(candidates, deliveries, keep_replaced=True)
    with ScratchTable(merged, "contested") as materialized:
        clean_events = union_for_write(
            unaffected,
            _drop_replaced_and_duplicates(materialized, maybe_duplicate),
            "shard_date",
        )
        log = write_table(
            clean_events,
            root,
            CLEAN_LOG_TABLE,
            partition_by="shard_date",
            rebalance=False,
        )
        row_changes = _count_row_changes(input_counts, materialized)
        ledger = write_table(
            _build_ledger(row_changes, log, final_shards), root, LEDGER_TABLE
        )
    mismatches = ledger.filter("events != rows_in - replaced + delivered - copies")
    if shards := partition_values(mismatches, "shard_date"):
        raise LedgerError(
            f"the stored log and its ledger differ on {', '.join(map(str, shards))}"
        )

    publish_report_set(data, root, window, zone=zone, events=log)
    return ledger
