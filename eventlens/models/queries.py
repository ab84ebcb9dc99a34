"""Named queries for the models. History ends at the `as_of` shard; predictions cover one week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlens.functions.dates import REPORT_ZONE
from eventlens.models import (
    amounts,
    automation,
    campaigns,
    forecast,
    propensity,
    recommendations,
    segments,
)
from eventlens.presets import RUN_DATE
from eventlens.sources.tables import read_events
from eventlens.sources.window import ShardWindow
from eventlens.sources.workspace import new_scratch_dir


def _read_history(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return read_events(spark, data_dir).filter(col("shard_date") <= as_of)


def purchase_propensity(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write and return a table of each user's purchase probability for the next week."""
    events = read_events(spark, data_dir)
    root = new_scratch_dir(spark, "models")
    return propensity.write_purchase_propensity(events, root, as_of)


def forecast_daily_sessions(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Forecast next week's daily sessions and orders on Android and iOS."""
    return forecast.forecast_daily_sessions(
        _read_history(spark, data_dir, as_of), as_of
    )


def recommend_banner_topics(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Recommend five banner topics per user, based on the clicks of similar users."""
    return recommendations.recommend_banner_topics(
        _read_history(spark, data_dir, as_of)
    )


def estimate_order_amounts(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate the amount of each order in the week after `as_of`."""
    prediction_window = ShardWindow(
        as_of + timedelta(days=1), as_of + timedelta(days=7)
    )
    events = read_events(spark, data_dir).filter(prediction_window.covers())
    return amounts.estimate_order_amounts(_read_history(spark, data_dir, as_of), events)


def cluster_user_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their shares of clicks, searches, views and cart adds."""
    root = new_scratch_dir(spark, "models")
    return segments.cluster_user_behaviour(read_events(spark, data_dir), root)


def group_banner_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant, truncated and one-off spellings of banner topics to their campaigns."""
    return campaigns.group_banner_topics(read_events(spark, data_dir))


def score_automated_users(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Score how likely each user ID is to be a script, a test device or a shared kiosk."""
    return automation.score_automated_users(read_events(spark, data_dir), zone=zone)
