"""Named query entry points for the data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.dates import REPORT_ZONE
from eventlens.presets import PREVIOUS_RUN, WINDOW
from eventlens.quality import lateness, parameters, purchases, rules, shards
from eventlens.reports.activity import build_activity
from eventlens.sources.tables import DataFolder, read_events
from eventlens.sources.window import ShardWindow
from eventlens.sources.workspace import new_scratch_dir


def validate_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event log's schema and count the invalid rows in each shard."""
    data = DataFolder(spark, data_dir)
    output_root = new_scratch_dir(spark, "validation")
    return shards.validate_event_shards(data, output_root)


def late_arrival_profile(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Profile the arrival delay of each day's events."""
    return lateness.late_arrival_profile(read_events(spark, data_dir), zone=zone)


def project_incomplete_days(
    spark: SparkSession,
    data_dir: str,
    now: datetime = PREVIOUS_RUN,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Estimate final session and order counts for recent days still awaiting late-arriving data."""
    return lateness.project_incomplete_days(
        read_events(spark, data_dir), now, zone=zone
    )


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Flag days on which a shopping event's volume is anomalous for the weekday."""
    return shards.daily_volume_anomalies(read_events(spark, data_dir), zone=zone)


def repeated_param_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with duplicates of a parameter key that the reports look up."""
    return parameters.repeated_param_keys(read_events(spark, data_dir))


def param_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameter keys of each event name and the value fields they populate."""
    return parameters.param_catalog(read_events(spark, data_dir))


def conversion_session_scope(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Compare daily conversion rates using sessions from the window versus from all shards."""
    activity = build_activity(read_events(spark, data_dir), window, zone=zone)
    return purchases.conversion_session_scope(activity)


def duplicate_order_impact(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Measure how much duplicate orders inflate daily order counts and revenue."""
    return purchases.duplicate_order_impact(read_events(spark, data_dir), zone=zone)


def audit_content_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events each labelling rule matches and labels, and flag rules with no effect."""
    data = DataFolder(spark, data_dir)
    return rules.audit_content_rules(data.events(), data.content_rules())
