"""Named queries for the trend reports."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.dates import REPORT_ZONE
from eventlens.operators.rules import RuleMatcher
from eventlens.sources.tables import DataFolder, read_events
from eventlens.trends import banners, purchases, traffic


def daily_platform_scorecard(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return traffic, shopping actions, buyers and revenue per day and platform."""
    return purchases.daily_platform_scorecard(read_events(spark, data_dir), zone=zone)


def weekly_purchases(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return weekly orders, conversion and revenue per platform, compared with the previous week."""
    return purchases.weekly_purchases(read_events(spark, data_dir), zone=zone)


def rolling_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, conversion and revenue over the 31 days ending on each shard date."""
    return purchases.rolling_purchase_trend(read_events(spark, data_dir))


def daily_purchases_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sessions, orders and revenue in five time zones."""
    return purchases.daily_purchases_by_zone(read_events(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of order amounts per week and platform."""
    return purchases.order_value_percentiles(read_events(spark, data_dir))


def explain_conversion_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week conversion change into per-platform mix and rate effects."""
    return purchases.explain_conversion_change(read_events(spark, data_dir))


def hourly_traffic_profile(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return sessions, banner clicks and conversion by local weekday and hour."""
    return traffic.hourly_traffic_profile(read_events(spark, data_dir), zone=zone)


def marketing_subtotals(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return home-page clicks and distinct users by category, platform and week, with all subtotals."""
    return traffic.marketing_subtotals(read_events(spark, data_dir), zone=zone)


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 search terms per platform."""
    return traffic.top_search_terms(read_events(spark, data_dir))


def daily_top_banners_per_store(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return the three most clicked topics per store and day."""
    data = DataFolder(spark, data_dir)
    rules = RuleMatcher(data.content_rules())
    return banners.daily_top_banners_per_store(data.events(), rules, zone=zone)


def banner_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week rank changes for the top 30 banners, including entries and exits."""
    data = DataFolder(spark, data_dir)
    return banners.banner_rank_movers(data.events(), RuleMatcher(data.content_rules()))
