"""Home-page placement clicks relative to total sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from eventlens.functions.content import marketing_category
from eventlens.functions.events import has_event_name, all_not_null, sum_columns
from eventlens.functions.numbers import round_metric
from eventlens.operators.baselines import (
    group_baseline,
    group_total,
    percent_of_baseline,
)
from eventlens.reports.activity import filter_window_events
from eventlens.vocabulary import HOME_CLICKS, SESSION_START


def is_home_click() -> Column:
    """Return a predicate for home-page clicks with a non-null platform, timestamp and content."""
    return (
        has_event_name(*HOME_CLICKS)
        & col("has_time")
        & all_not_null("platform", "content")
    )


def home_clicks(activity: DataFrame) -> DataFrame:
    """Return in-window home-page clicks with their `category`."""
    clicks = filter_window_events(activity, *HOME_CLICKS).filter(is_home_click())
    return clicks.withColumn("category", marketing_category(col("content")))


def count_by_category(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `events` per `category`, treating session starts as a separate category."""
    events = filter_window_events(activity, SESSION_START, *HOME_CLICKS)
    events = events.filter(has_event_name(SESSION_START) | is_home_click())
    category = coalesce(marketing_category(col("content")), "event_name")
    return events.groupBy(category.alias("category"), *by).agg(*sum_columns("events"))


def _is_session_row() -> Column:
    return col("category") == SESSION_START


def clicks_per_session(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each category's clicks as an unrounded percentage of its group's sessions."""
    sessions = group_baseline("events", _is_session_row(), by)
    return (
        counts.select(
            *by, "category", col("events").alias("clicks"), sessions.alias("sessions")
        )
        .filter(~_is_session_row())
        .withColumn("pct_of_sessions", percent_of_baseline("clicks", "sessions"))
    )


def home_marketing(activity: DataFrame) -> DataFrame:
    """Count clicks by category and platform, with category totals as a percentage of all sessions."""
    sessions = group_baseline("events", _is_session_row())
    percentage = round_metric(percent_of_baseline("category_events", sessions), 2)
    return (
        count_by_category(activity, ["platform"])
        .withColumn("category_events", group_total("events", ["category"]))
        .withColumn("pct_of_sessions", when(~_is_session_row(), percentage))
    )
