"""Named queries for audience analytics."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.audience import buyers, shoppers, stores, visitors
from eventlens.functions.dates import REPORT_ZONE
from eventlens.operators.rules import RuleMatcher
from eventlens.presets import WINDOW
from eventlens.sources.tables import DataFolder, read_events
from eventlens.sources.window import ShardWindow


def first_session_per_user(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return each user's earliest session."""
    return visitors.first_session_per_user(read_events(spark, data_dir), zone=zone)


def new_versus_returning_users(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Count daily users as new, known from before the window, or returning."""
    return visitors.new_versus_returning_users(
        read_events(spark, data_dir), window, zone=zone
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 31-day active user counts."""
    return visitors.rolling_active_users(read_events(spark, data_dir))


def retention_cohorts(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Compute weekly retention, with users cohorted by the week of their first session."""
    return visitors.retention_cohorts(read_events(spark, data_dir), zone=zone)


def heavy_user_days(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Find user IDs with enough sessions to skew a day's session count."""
    return visitors.heavy_user_days(read_events(spark, data_dir), zone=zone)


def time_to_first_purchase(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Compute conversion counts and time to first purchase for each daily cohort."""
    return buyers.time_to_first_purchase(read_events(spark, data_dir), zone=zone)


def buyer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM scores (recency, frequency and spend)."""
    return buyers.buyer_value_segments(read_events(spark, data_dir))


def store_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the banner audience overlap for each pair of stores."""
    data = DataFolder(spark, data_dir)
    return stores.store_audience_overlap(
        data.events(), RuleMatcher(data.content_rules())
    )


def link_devices_to_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group app installs into shoppers based on shared accounts."""
    return shoppers.link_devices_to_shoppers(read_events(spark, data_dir))
