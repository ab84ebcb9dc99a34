"""Named query entry points for the reports. Each is published to a new output root and read back."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.dates import REPORT_ZONE
from eventlens.plans.publish import publish_report
from eventlens.presets import WINDOW
from eventlens.reports import extent
from eventlens.sources.tables import DataFolder, read_events
from eventlens.sources.window import ShardWindow
from eventlens.sources.workspace import new_scratch_dir


def _run_report(
    spark: SparkSession,
    data_dir: str,
    report_name: str,
    window: ShardWindow,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return publish_report(
        data, new_scratch_dir(spark, "reports"), report_name, window, zone=zone
    )


def daily_sessions(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Return sessions and first-seen users per local day."""
    return _run_report(spark, data_dir, "daily_sessions", window, zone=zone)


def home_marketing(
    spark: SparkSession, data_dir: str, window: ShardWindow = WINDOW
) -> DataFrame:
    """Return home-page clicks by placement category and platform, relative to total sessions."""
    return _run_report(spark, data_dir, "home_marketing", window)


def operation_rates(
    spark: SparkSession, data_dir: str, window: ShardWindow = WINDOW
) -> DataFrame:
    """Return shopping actions per session, by platform."""
    return _run_report(spark, data_dir, "operation_rates", window)


def search_sources(
    spark: SparkSession, data_dir: str, window: ShardWindow = WINDOW
) -> DataFrame:
    """Return searches by input method and platform."""
    return _run_report(spark, data_dir, "search_sources", window)


def daily_purchases(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Return orders, conversion rate and revenue per local day."""
    return _run_report(spark, data_dir, "daily_purchases", window, zone=zone)


def top_banners(
    spark: SparkSession, data_dir: str, window: ShardWindow = WINDOW
) -> DataFrame:
    """Return the 30 most clicked pairs of banner topic and store."""
    return _run_report(spark, data_dir, "top_banners", window)


def value_extent(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Return the window's session time range and each charted metric's maximum."""
    return extent.value_extent(read_events(spark, data_dir), window, zone=zone)
