"""Named queries for approximate metrics."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.estimates import distributions, reach, sampling
from eventlens.functions.dates import REPORT_ZONE
from eventlens.operators.rules import RuleMatcher
from eventlens.presets import SAMPLE_SEED
from eventlens.sources.tables import DataFolder, read_events
from eventlens.sources.workspace import new_scratch_dir


def approx_daily_users(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Estimate distinct users per day, platform and event."""
    return reach.approx_daily_users(read_events(spark, data_dir), zone=zone)


def approx_window_reach(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Estimate visitors and buyers for each requested window from stored shard summaries."""
    data = DataFolder(spark, data_dir)
    summaries = reach.store_shard_summaries(
        data.events(), new_scratch_dir(spark, "summaries")
    )
    return reach.approx_window_reach(summaries, data.report_requests(), zone=zone)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quantiles per platform."""
    return distributions.approx_order_value_quantiles(read_events(spark, data_dir))


def approx_frequent_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find banners estimated to have at least 0.25% of all clicks."""
    data = DataFolder(spark, data_dir)
    return distributions.approx_frequent_banners(
        data.events(), RuleMatcher(data.content_rules())
    )


def sampled_operation_rates(
    spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Estimate shopping actions per session from a stored 10% sample."""
    sample = sampling.store_sample(
        read_events(spark, data_dir), new_scratch_dir(spark, "sample"), seed
    )
    return sampling.sampled_operation_rates(sample)
