"""Streaming reports. Each keeps the additive aggregates of its batch report as state."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, sequence, try_multiply
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.dates import (
    DAY,
    MINUTE,
    REPORT_ZONE,
    epoch_micros,
    event_day,
    local_date,
)
from eventlens.functions.events import (
    has_event_name,
    order_amount,
    all_not_null,
    purchase_measures,
    sum_columns,
)
from eventlens.functions.numbers import floor_div, sum_if
from eventlens.reports import marketing, operations, purchases, search
from eventlens.reports.activity import build_activity
from eventlens.sources import files
from eventlens.streaming.runner import start_report_stream, start
from eventlens.vocabulary import PURCHASE, SESSION_START, TIMESTAMP_COL

SHARD_KEYS = ("shard_date",)
LATE_EVENTS_TABLE = "late_purchase_events"


def stream_daily_purchases(
    events: DataFrame, root: str, *, once: bool = False, zone: str = REPORT_ZONE
) -> StreamingQuery:
    """Maintain orders, conversion and revenue per local day in `live_daily_purchases`."""
    totals = purchases.compute_daily_totals(build_activity(events, zone=zone))
    return start_report_stream(
        totals, root, "live_daily_purchases", once, purchases.trading_days
    )


def stream_home_marketing(
    events: DataFrame, root: str, *, once: bool = False
) -> StreamingQuery:
    """Maintain home-page clicks per shard and category in `live_home_marketing`."""
    counts = marketing.count_by_category(build_activity(events), SHARD_KEYS)
    finalize = partial(marketing.clicks_per_session, by=SHARD_KEYS)
    return start_report_stream(counts, root, "live_home_marketing", once, finalize)


def stream_operation_rates(
    events: DataFrame, root: str, *, once: bool = False
) -> StreamingQuery:
    """Keep each shard's shopping actions per session, by platform, in `live_operation_rates`."""
    counts = operations.count_actions(build_activity(events), SHARD_KEYS)
    finalize = partial(operations.actions_per_session, by=SHARD_KEYS)
    return start_report_stream(counts, root, "live_operation_rates", once, finalize)


def stream_search_sources(
    events: DataFrame, root: str, *, once: bool = False
) -> StreamingQuery:
    """Maintain search counts per shard, platform and input method in `live_search_sources`."""
    counts = search.count_searches(build_activity(events), SHARD_KEYS)
    finalize = partial(search.with_keyboard_remainder, by=SHARD_KEYS)
    return start_report_stream(counts, root, "live_search_sources", once, finalize)


def stream_recent_activity(
    events: DataFrame,
    root: str,
    *,
    once: bool = False,
    step: int = 5 * MINUTE,
    steps: int = 12,
) -> StreamingQuery:
    """Maintain sessions, orders and revenue per sliding window in `live_recent_activity`.

    By default, windows are one hour long and slide every five minutes. The state counts each event
    once, in a bucket of length `step`; only the bucket totals are exploded into overlapping windows.
    """
    filtered_df = events.filter(
        has_event_name(SESSION_START, PURCHASE) & all_not_null(TIMESTAMP_COL)
    )
    totals = filtered_df.groupBy(floor_div(col(TIMESTAMP_COL), step).alias("step")).agg(
        *purchase_measures()
    )

    def aggregate_windows(step_totals: DataFrame) -> DataFrame:
        window_start_steps = explode(sequence(col("step") - (steps - 1), "step"))
        windows = step_totals.withColumn("step", window_start_steps)
        window_start = try_multiply("step", lit(step)).alias("window_start")
        return windows.groupBy(window_start).agg(
            *sum_columns("sessions", "orders", "revenue")
        )

    return start_report_stream(
        totals, root, "live_recent_activity", once, aggregate_windows
    )


def _is_late(allowance: int, zone: str) -> Column:
    return local_date(epoch_micros(col("loaded_at")) - allowance, zone) > event_day(
        zone
    )


def stream_purchases_with_cutoff(
    events: DataFrame,
    root: str,
    *,
    once: bool = False,
    allowance: int = DAY,
    zone: str = REPORT_ZONE,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep daily figures that close `allowance` after the day ends, in `closed_daily_purchases`.

    Rows loaded after that are only counted as late and appended to `late_purchase_events`. A row's
    own load time decides, not a watermark, so the outcome does not depend on the batching.
    """
    filtered_df = events.filter(
        has_event_name(SESSION_START, PURCHASE) & all_not_null(TIMESTAMP_COL)
    )
    filtered_df = filtered_df.withColumn("late", _is_late(allowance, zone))
    is_late = col("late")
    totals = filtered_df.groupBy(event_day(zone).alias("date")).agg(
        count_if(~is_late & has_event_name(SESSION_START)).alias("sessions"),
        count_if(~is_late & has_event_name(PURCHASE)).alias("orders"),
        sum_if(~is_late, order_amount()).alias("revenue"),
        count_if(is_late & has_event_name(SESSION_START)).alias("late_sessions"),
        count_if(is_late & has_event_name(PURCHASE)).alias("late_orders"),
    )
    late_writer = filtered_df.filter(is_late).drop("late").writeStream.format("parquet")
    return (
        start_report_stream(totals, root, "closed_daily_purchases", once),
        start(
            late_writer.option("path", files.join(root, LATE_EVENTS_TABLE)),
            root,
            LATE_EVENTS_TABLE,
            once,
        ),
    )
