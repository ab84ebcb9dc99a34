"""Backfill many report requests with a single scan of the event log."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, collect_list, count, when
from pyspark.sql.types import DateType, LongType

from eventlens.functions.dates import REPORT_ZONE
from eventlens.functions.events import count_events_named, all_not_null, sum_columns
from eventlens.functions.labels import period_label, shard_key
from eventlens.functions.numbers import zero_if_null
from eventlens.operators.joins import join_date_ranges
from eventlens.operators.ranking import skip_leading_days
from eventlens.reports.activity import build_activity
from eventlens.reports.sessions import (
    WARM_UP_DAYS,
    aggregate_sessions,
    sessions_per_day,
)
from eventlens.sources import files
from eventlens.sources.schema import build_struct_type
from eventlens.sources.sinks import Table
from eventlens.sources.updates import StepJournal
from eventlens.sources.window import ShardWindow, request_windows
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import SESSION_START, USER_COL

BACKFILL_TABLE = "daily_sessions_by_request"
BACKFILL_SCHEMA = build_struct_type(
    request_id=LongType(), date=DateType(), new_users=LongType(), sessions=LongType()
)

REQUESTS_PER_BATCH = 200


def resolve_report_windows(
    events: DataFrame, requests: DataFrame, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return each request's shard range, period label, and shard, event and session counts."""
    shard_counts = events.groupBy("shard_date").agg(
        count("*").alias("events"), count_events_named(SESSION_START).alias("sessions")
    )
    request_shards = join_date_ranges(
        request_windows(requests, zone), shard_counts, "shard_date", "left"
    )
    return request_shards.groupBy(
        "request_id",
        shard_key("start").alias("start_key"),
        shard_key("end").alias("end_key"),
        period_label("start", "end").alias("period"),
    ).agg(
        count("shard_date").alias("shards"),
        zero_if_null(F.sum("events")).alias("events"),
        zero_if_null(F.sum("sessions")).alias("sessions"),
    )


def build_first_seen_summary(activity: DataFrame) -> DataFrame:
    """Pre-aggregate activity so the daily sessions report can be derived for any window.

    A user is new in a shard unless the window includes another shard where they appear on an
    earlier day. Only the nearest such shard on each side matters, so users are grouped by those
    two, `seen_below` and `seen_above`. Output size is bounded by the date range, not the user count.
    """
    shard = col("shard_date")
    user_window = Window.partitionBy(USER_COL, "day").orderBy("date", shard)
    earlier_shards = collect_list(when(all_not_null(USER_COL), shard)).over(user_window)
    nearest_shards = {
        "seen_below": array_max(F.filter("earlier", lambda other: other < shard)),
        "seen_above": array_min(F.filter("earlier", lambda other: other > shard)),
    }
    session_counts = aggregate_sessions(activity, ["shard_date"]).withColumn(
        "earlier", earlier_shards
    )
    return sessions_per_day(
        session_counts.withColumns(nearest_shards), ["shard_date", *nearest_shards]
    )


def daily_sessions_by_request(
    first_seen_summary: DataFrame, windows: DataFrame
) -> DataFrame:
    """Build the daily sessions report for each request, determining new users per window."""
    seen_in_window = (col("seen_below") >= col("start")) | (
        col("seen_above") <= col("end")
    )
    daily_counts = (
        join_date_ranges(windows, first_seen_summary, "shard_date")
        .filter(~seen_in_window.eqNullSafe(True))
        .groupBy("request_id", "date")
        .agg(*sum_columns("new_users", "sessions"))
    )
    return skip_leading_days(daily_counts, WARM_UP_DAYS, ["request_id"])


def _iter_request_id_batches(
    requests: DataFrame, batch_size: int
) -> Iterator[list[int]]:
    remaining = request_ids = requests.select("request_id")
    while batch := [
        row.request_id for row in remaining.orderBy("request_id").take(batch_size)
    ]:
        yield batch
        remaining = request_ids.filter(col("request_id") > batch[-1])


def backfill_daily_sessions(
    events: DataFrame,
    requests: DataFrame,
    root: str,
    *,
    run_id: str | None = None,
    zone: str = REPORT_ZONE,
    requests_per_pass: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Write each request's report to its own partition, overwriting any previous version.

    The log is scanned once, then requests are processed in batches ordered by ID. A run restarted
    with the same `run_id` skips completed batches. Without a `run_id`, all batches are reprocessed
    idempotently.
    """
    spark = events.sparkSession
    table = Table(
        spark, root, BACKFILL_TABLE, BACKFILL_SCHEMA, partition_by="request_id"
    )
    journal = StepJournal(spark, files.join(root, "_updates", BACKFILL_TABLE))
    windows = request_windows(requests, zone)
    overall_window = ShardWindow(*windows.agg(F.min("start"), F.max("end")).first())
    if overall_window.start is None:
        return table.read()

    first_seen_summary = materialize(
        build_first_seen_summary(build_activity(events, overall_window, zone=zone)),
        "sightings",
    )
    for batch_ids in _iter_request_id_batches(requests, requests_per_pass):
        step_id = f"{run_id}-{batch_ids[0]}-{batch_ids[-1]}-{len(batch_ids)}"
        if run_id and step_id in journal:
            continue
        batch_windows = windows.filter(
            col("request_id").between(batch_ids[0], batch_ids[-1])
        )
        table.replace_partitions(
            daily_sessions_by_request(first_seen_summary, batch_windows),
            covered=batch_ids,
        )
        if run_id:
            journal.record(step_id)
    return table.read()
