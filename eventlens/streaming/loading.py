"""Streaming ingestion and deduplication of events."""

from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from eventlens.loading.dedupe import FINGERPRINT_COLUMNS, event_fingerprint
from eventlens.loading.ingest import ingest_export_lines
from eventlens.operators.prefilter import bloom_might_contain, split
from eventlens.sources import files, schema
from eventlens.sources.sinks import Table, union_for_write
from eventlens.sources.updates import BYTES_PER_FILE, TableUpdater
from eventlens.sources.workspace import ScratchTable
from eventlens.streaming.runner import checkpoint_path, force_batch_evaluation, start
from eventlens.streaming.state import (
    with_adaptive_execution,
    large_state_conf,
    half_partition_size_conf,
)

UNIQUE_EVENTS_TABLE = "unique_events"
FINGERPRINTS_TABLE = "event_fingerprints"


def stream_ingest_export_lines(
    lines: DataFrame, root: str, *, once: bool = False
) -> StreamingQuery:
    """Ingest each micro-batch of export lines. Stored lines are skipped, so replays are idempotent."""
    writer = lines.writeStream.foreachBatch(
        lambda batch, _: ingest_export_lines(batch, root)
    )
    return start(writer, root, "ingest", once)


def unique_events_table(spark: SparkSession, root: str) -> Table:
    """Return the output table of deduplicated events."""
    return Table(
        spark, root, UNIQUE_EVENTS_TABLE, schema.EVENTS, partition_by="shard_date"
    )


def _bucket() -> Column:
    return F.hash(*FINGERPRINT_COLUMNS)


def _deduplicate_batch(batch: DataFrame, all_new: bool) -> DataFrame:
    """Return one event per new fingerprint, given a batch of event rows and new fingerprint rows.

    If a hash bucket has as many new fingerprints as events, all its events are new and distinct, so
    only the other buckets need matching by fingerprint. With `all_new`, the batch contains only
    events, none seen in an earlier batch, so only events that share a bucket can be duplicates.
    """
    is_event = isnull("fingerprint")
    surplus = count("*") - 1 if all_new else F.sum(when(is_event, 1).otherwise(-1))
    buckets_df = batch.groupBy("bucket").agg(surplus.alias("surplus"))
    # With no fingerprint rows, the same input size would give each task twice as many buckets.
    with half_partition_size_conf(batch.sparkSession) if all_new else nullcontext():
        maybe_duplicate = bloom_might_contain(
            buckets_df.filter(col("surplus") > 0).select("bucket"), col("bucket")
        )

    candidates_df, remaining_df = split(batch, maybe_duplicate)
    unique_df = remaining_df.filter(is_event).select(*schema.EVENTS.names)
    # Avoid a join: Spark would push its join key null check below the split, fingerprinting every event.
    by_fingerprint_df = candidates_df.groupBy(
        coalesce("fingerprint", event_fingerprint())
    ).agg(
        first(when(is_event, struct(*unique_df.columns)), ignorenulls=True).alias(
            "event"
        ),
        bool_or(~is_event | all_new).alias("is_new"),
    )
    matched_df = by_fingerprint_df.filter(col("is_new") & isnotnull("event")).select(
        "event.*"
    )
    return union_for_write(unique_df, matched_df, "shard_date")


def stream_dedupe_events(
    events: DataFrame, root: str, *, once: bool = False
) -> StreamingQuery:
    """Append each event's first occurrence to `unique_events`, dropping duplicates however late.

    The state holds a 32-byte fingerprint per event, and only fingerprints are shuffled to the state
    store. Each batch is appended exactly once, with write parallelism scaled to its size. A new
    stream's initial backlog is written directly by the tasks that read it.

    Spark ties a checkpoint to its query plan, so a stream started with the legacy plan, which
    shuffles whole events to the state store, keeps using that plan.
    """
    use_legacy_plan = files.exists(
        events.sparkSession, checkpoint_path(root, UNIQUE_EVENTS_TABLE)
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        table = unique_events_table(batch.sparkSession, root)
        updater = TableUpdater(replace(table, rebalance=use_legacy_plan))
        if str(batch_id) in updater.journal:
            force_batch_evaluation(batch)
        elif use_legacy_plan:
            updater.append(str(batch_id), batch)
        else:
            # The first batch starts from empty state, so all its fingerprints are new.
            all_new = batch_id == 0
            input_df = batch.filter(isnull("fingerprint")) if all_new else batch
            scratch_table = ScratchTable(input_df, "arrivals")
            with scratch_table as materialized_df:
                num_writers = 1 + scratch_table.size() // BYTES_PER_FILE
                unique_df = _deduplicate_batch(materialized_df, all_new)
                is_backlog = all_new and num_writers > 1
                updater.append(
                    str(batch_id),
                    unique_df if is_backlog else unique_df.coalesce(num_writers),
                )

    fingerprinted_df = events.withColumn("fingerprint", event_fingerprint())
    if use_legacy_plan:
        query_name = UNIQUE_EVENTS_TABLE
        stream_df = fingerprinted_df.dropDuplicates(["fingerprint"])
    else:
        bucket = _bucket().alias("bucket")
        incoming_df = events.select(*schema.EVENTS.names, bucket)
        new_fingerprints_df = fingerprinted_df.select(
            "fingerprint", bucket
        ).dropDuplicates(["fingerprint"])
        query_name = FINGERPRINTS_TABLE
        stream_df = incoming_df.unionByName(
            new_fingerprints_df, allowMissingColumns=True
        )
    with large_state_conf(events.sparkSession):
        return start(
            stream_df.writeStream.foreachBatch(with_adaptive_execution(append_batch)),
            root,
            query_name,
            once,
        )
