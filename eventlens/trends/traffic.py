"""Hourly traffic, home-page click and search term trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, weekday

from eventlens.functions.dates import REPORT_ZONE, event_day, local_hour, week_start
from eventlens.functions.events import (
    conversion_rate,
    count_events_named,
    has_event_name,
    all_not_null,
    sum_columns,
)
from eventlens.functions.params import search_term
from eventlens.operators.baselines import share_within_group
from eventlens.operators.projection import with_column_no_pushdown
from eventlens.operators.ranking import top_k_per_group
from eventlens.reports.activity import build_activity
from eventlens.reports.marketing import home_clicks
from eventlens.vocabulary import (
    BANNER_CLICK,
    PURCHASE,
    SEARCH,
    SESSION_START,
    TIMESTAMP_COL,
    USER_COL,
)


def hourly_traffic_profile(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Aggregate sessions, banner clicks and conversion for all 168 local hours of the week (Monday = 1)."""
    event_by_metric = {
        "sessions": SESSION_START,
        "banner_clicks": BANNER_CLICK,
        "orders": PURCHASE,
    }
    filtered_df = events.filter(
        has_event_name(*event_by_metric.values()) & all_not_null(TIMESTAMP_COL)
    ).select(
        (weekday(event_day(zone)) + 1).alias("weekday"),
        local_hour(col(TIMESTAMP_COL), zone).alias("hour"),
        "event_name",
    )
    hour_spine = events.sparkSession.range(7 * 24, numPartitions=1).select(
        (col("id") / 24 + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("hour"),
    )
    return (
        filtered_df.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("weekday", "hour")
        .agg(
            *(
                count_events_named(name).alias(metric)
                for metric, name in event_by_metric.items()
            )
        )
        .withColumn("conversion_rate", conversion_rate())
        .withColumn("session_share", share_within_group("sessions", ["weekday"]))
    )


def marketing_subtotals(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Cube home-page clicks and distinct users by category, platform and week; null marks a subtotal.

    Clicks are pre-aggregated per user because the cube expands every row into eight.
    """
    dimensions = ["category", "platform", "week_start"]
    clicks = home_clicks(build_activity(events, zone=zone))
    user_clicks = (
        clicks.withColumn("week_start", week_start("date"))
        .groupBy(*dimensions, USER_COL)
        .agg(F.sum("events").alias("clicks"))
    )
    return user_clicks.cube(*dimensions).agg(
        *sum_columns("clicks"), count_distinct(USER_COL).alias("users")
    )


def top_search_terms(events: DataFrame, k: int = 30) -> DataFrame:
    """Return the top `k` search terms per platform, ignoring surrounding spaces and ASCII case."""
    term_counts = (
        with_column_no_pushdown(
            events.filter(has_event_name(SEARCH) & all_not_null("platform")),
            "term",
            search_term(),
        )
        .filter(col("term") != "")
        .groupBy("platform", "term")
        .agg(count("*").alias("searches"), count_distinct(USER_COL).alias("users"))
    )
    top_terms = top_k_per_group(term_counts, ["platform"], "searches", k, ties=["term"])
    return top_terms.select("platform", "rank", "term", "searches", "users")
