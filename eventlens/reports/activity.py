"""The flattened view of the event log that all reports read.

Rows are weighted: `events` is the number of events a row represents and `revenue` is their total
revenue. Reports sum these measures instead of counting rows, so they return the same results on
the raw log, on a pre-aggregated copy shared across a run, and on a stream.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from eventlens.functions.dates import REPORT_ZONE, event_day
from eventlens.functions.events import has_event_name, all_not_null, sum_columns
from eventlens.functions.params import amount, content
from eventlens.operators.projection import with_column_no_pushdown
from eventlens.sources.window import ShardWindow
from eventlens.vocabulary import (
    CONTENT_EVENTS,
    PURCHASE,
    REPORTED_ACTIONS,
    SESSION_START,
    TIMESTAMP_COL,
    USER_COL,
)

ADDITIVE_MEASURES = ("events", "revenue")


def build_activity(
    events: DataFrame,
    window: ShardWindow | None = None,
    *,
    zone: str = REPORT_ZONE,
    strict: bool = False,
) -> DataFrame:
    """Flatten the events in the window (all shards if omitted), with `in_window` set to true.

    The purchase report divides by sessions from all shards, so session starts outside the window
    are included too. They come from a separate scan that never reads event parameters and that
    Spark prunes from any plan filtering on `in_window`.

    With `strict`, a report fails if an event has duplicates of a parameter key it looks up.
    """
    in_window = window.covers() if window else lit(True)
    common_cols = [
        "shard_date",
        event_day(zone).alias("date"),
        "event_name",
        lit(1).alias("events"),
    ]
    window_events = events.filter(in_window).select(
        *common_cols,
        lit(True).alias("in_window"),
        "platform",
        USER_COL,
        all_not_null(TIMESTAMP_COL).alias("has_time"),
        all_not_null("event_date").alias("has_event_date"),
        when(in_window & has_event_name(*CONTENT_EVENTS), content(strict=strict)).alias(
            "content"
        ),
        when(in_window & has_event_name(PURCHASE), amount(strict=strict)).alias(
            "revenue"
        ),
    )
    if not window:
        return window_events
    out_of_window_sessions = events.filter(~in_window & has_event_name(SESSION_START))
    out_of_window_sessions = out_of_window_sessions.select(
        *common_cols, lit(False).alias("in_window")
    )
    return window_events.unionByName(out_of_window_sessions, allowMissingColumns=True)


def filter_window_events(activity: DataFrame, *event_names: str) -> DataFrame:
    """Return in-window rows with the given event names, for reports that read `content` downstream."""
    filtered = activity.filter(col("in_window") & has_event_name(*event_names))
    return with_column_no_pushdown(filtered, "content", col("content"))


def preaggregate_activity(activity: DataFrame) -> DataFrame:
    """Aggregate activity to the grain the standard reports need, dropping rows they do not read."""
    report_events = activity.filter(
        has_event_name(SESSION_START, *REPORTED_ACTIONS, *CONTENT_EVENTS)
    )
    report_events = report_events.withColumn(
        USER_COL, when(has_event_name(SESSION_START), col(USER_COL))
    ).drop("shard_date")
    group_cols = [
        column for column in report_events.columns if column not in ADDITIVE_MEASURES
    ]
    return report_events.groupBy(*group_cols).agg(*sum_columns(*ADDITIVE_MEASURES))
