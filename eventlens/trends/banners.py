"""Daily and weekly banner ranking trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, desc, lit, when

from eventlens.functions.dates import REPORT_ZONE, week_start
from eventlens.functions.events import all_not_null
from eventlens.functions.numbers import zero_if_null
from eventlens.operators.joins import join_null_safe
from eventlens.operators.ordering import with_row_number
from eventlens.operators.ranking import top_k_per_group
from eventlens.operators.rules import RuleMatcher
from eventlens.reports.activity import build_activity
from eventlens.reports.banners import (
    LEADERBOARD_SIZE,
    TOPIC_STORE_KEY,
    banner_clicks,
    count_topic_store_clicks,
)


def daily_top_banners_per_store(
    events: DataFrame, rules: RuleMatcher, k: int = 3, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return the top `k` topics per store and local day, with their share of the store's clicks."""
    group_cols = ["date", "store"]
    clicks = banner_clicks(build_activity(events, zone=zone)).filter(
        all_not_null("date")
    )
    click_counts = count_topic_store_clicks(clicks, rules, ["date"])
    totals = click_counts.groupBy(*group_cols).agg(F.sum("clicks").alias("total"))
    top_topics = top_k_per_group(click_counts, group_cols, "clicks", k, ties=["topic"])
    share = (col("clicks") / col("total")).alias("share")
    return join_null_safe(top_topics, totals, group_cols).select(
        *group_cols, "rank", "topic", "clicks", share
    )


def banner_rank_movers(
    events: DataFrame, rules: RuleMatcher, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return rank changes of (topic, store) pairs in the top `k` of a shard week or the previous one.

    Ranks are exact even outside the top `k`.
    """
    week = week_start("shard_date").alias("week_start")
    click_counts = count_topic_store_clicks(
        banner_clicks(build_activity(events)), rules, [week]
    )
    current = with_row_number(
        click_counts, [desc("clicks"), *TOPIC_STORE_KEY], "rank", by=["week_start"]
    )
    previous = current.select(
        date_add("week_start", 7).alias("week_start"),
        *TOPIC_STORE_KEY,
        col("clicks").alias("previous_clicks"),
        col("rank").alias("previous_rank"),
    )
    rank = col("rank")
    previous_rank = col("previous_rank")
    is_top_k, was_top_k = (
        coalesce(rank_col <= k, lit(False)) for rank_col in (rank, previous_rank)
    )
    top_banners = current.join(
        previous, ["week_start", *TOPIC_STORE_KEY], "full"
    ).filter(is_top_k | was_top_k)

    week_window = Window.partitionBy("week_start")
    has_both_weeks = (count(rank).over(week_window) > 0) & (
        count(previous_rank).over(week_window) > 0
    )
    movement = (
        when(~was_top_k, "entered")
        .when(~is_top_k, "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        top_banners.withColumn("comparable", has_both_weeks)
        .filter("comparable")
        .select(
            "week_start",
            *TOPIC_STORE_KEY,
            zero_if_null("clicks").alias("clicks"),
            zero_if_null("previous_clicks").alias("previous_clicks"),
            rank,
            previous_rank,
            movement.alias("movement"),
        )
    )
