"""Banner clicks by topic and store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlens.functions.content import NO_TOPIC, banner_topic, is_banner_click
from eventlens.operators.ranking import top_k
from eventlens.operators.rules import RuleMatcher
from eventlens.reports.activity import filter_window_events
from eventlens.vocabulary import BANNER_CLICK

LEADERBOARD_SIZE = 30
TOPIC_STORE_KEY = ("topic", "store")


def banner_clicks(activity: DataFrame) -> DataFrame:
    """Return all in-window banner clicks, regardless of topic."""
    return filter_window_events(activity, BANNER_CLICK).filter(
        is_banner_click(col("content"))
    )


def with_topic(clicks: DataFrame) -> DataFrame:
    """Add `topic` and drop clicks that the app logged without one."""
    clicks_with_topic = clicks.withColumn("topic", banner_topic(col("content")))
    return clicks_with_topic.filter(col("topic") != NO_TOPIC)


def with_store(clicks: DataFrame, rules: RuleMatcher) -> DataFrame:
    """Add `store` by matching the `store` rule set against the full content string."""
    return rules.label(clicks, "content", "store")


def count_topic_store_clicks(
    clicks: DataFrame, rules: RuleMatcher, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count `clicks` per topic and store."""
    labelled_clicks = with_store(with_topic(clicks), rules)
    return labelled_clicks.groupBy(*by, *TOPIC_STORE_KEY).agg(
        F.sum("events").alias("clicks")
    )


def build_leaderboard(click_counts: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top `k` topic-store pairs by clicks, breaking ties by ascending topic, then store."""
    return top_k(click_counts, "clicks", k, ties=TOPIC_STORE_KEY).select(
        "rank", *TOPIC_STORE_KEY, "clicks"
    )


def with_colour(df: DataFrame, styles: DataFrame) -> DataFrame:
    """Add the store's chart `colour`, or null if it has none."""
    return df.join(styles, "store", "left").select(*df.columns, "colour")


def top_banners(
    activity: DataFrame,
    rules: RuleMatcher,
    styles: DataFrame,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the most clicked topic-store pairs in the window."""
    return with_colour(
        build_leaderboard(count_topic_store_clicks(banner_clicks(activity), rules), k),
        styles,
    )
