"""Scheduled jobs exposed as named queries. Each runs end to end in a fresh output directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventlens.concurrency import run_concurrently
from eventlens.functions.dates import REPORT_ZONE
from eventlens.plans import (
    backfill,
    clean_run,
    dashboard,
    digest,
    exports,
    profiles,
    publish,
    restatement,
    rollup,
)
from eventlens.presets import LOAD_BOUNDARIES, PREVIOUS_RUN, WINDOW
from eventlens.reports.activity import build_activity
from eventlens.reports.purchases import daily_purchases
from eventlens.sources.shard_versions import ShardedLog
from eventlens.sources.tables import DataFolder, filter_by_load_time, read_events
from eventlens.sources.window import ShardWindow
from eventlens.sources.workspace import new_scratch_dir


def publish_report_set(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Publish all six reports as one set and return the manifest."""
    root = new_scratch_dir(spark, "reports")
    return publish.publish_report_set(
        DataFolder(spark, data_dir), root, window, zone=zone
    )


def publish_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Publish the reports from a clean log of all inputs and return the reconciliation ledger."""
    data = DataFolder(spark, data_dir)
    root = new_scratch_dir(spark, "reports")
    return clean_run.publish_from_deliveries(data, root, window, zone=zone)


def publish_digest(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Publish the purchase and banner reports, then the digest issued on the window's last day."""
    root = new_scratch_dir(spark, "reports")
    data = DataFolder(spark, data_dir)
    names = [name for name, spec in publish.REPORTS.items() if spec.in_digest]
    publish_one = partial(publish.publish_report, data, root, window=window, zone=zone)
    run_concurrently(spark, publish_one, names)
    return digest.publish_digest(spark, root, window.end, window, zone=zone)


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Publish the report set, then the labelled data points for all its charts."""
    data = DataFolder(spark, data_dir)
    root = new_scratch_dir(spark, "reports")
    publish.publish_report_set(data, root, window, zone=zone)
    return dashboard.publish_dashboard(data.store_styles(), root, window, zone)


def publish_chart_guides(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Publish the operation and purchase reports, then their axis ranges and the store legend."""
    data = DataFolder(spark, data_dir)
    root = new_scratch_dir(spark, "reports")
    names = ["operation_rates", "daily_purchases"]
    publish.publish_report_set(data, root, window, names=names, zone=zone)
    return dashboard.publish_chart_guides(data.store_styles(), root, window, zone)


def rerun_purchase_report(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Publish the purchase report as of the previous run, rerun it, and list the restated days."""
    root = new_scratch_dir(spark, "reports")
    events = read_events(spark, data_dir)
    previous_activity = build_activity(
        filter_by_load_time(events, None, PREVIOUS_RUN), window, zone=zone
    )
    publish.save_report(
        daily_purchases(previous_activity), root, restatement.REPORT_NAME, window, zone
    )
    return restatement.rerun_purchase_report(events, root, window, zone=zone)


def resolve_report_windows(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return each report request's shard range, period and matching event counts."""
    data = DataFolder(spark, data_dir)
    return backfill.resolve_report_windows(
        data.events(), data.report_requests(), zone=zone
    )


def backfill_daily_sessions(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Backfill the daily sessions report for every requested window."""
    data = DataFolder(spark, data_dir)
    root = new_scratch_dir(spark, "backfill")
    return backfill.backfill_daily_sessions(
        data.events(), data.report_requests(), root, zone=zone
    )


def refresh_daily_rollup(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Build the rollup as of the previous run, then refresh the shards that changed since."""
    root = new_scratch_dir(spark, "rollup")
    log = DataFolder(spark, data_dir).log()
    rollup.build_daily_rollup(
        ShardedLog(filter_by_load_time(log.rows, None, PREVIOUS_RUN)), root, zone
    )
    return rollup.refresh_daily_rollup(log, root, PREVIOUS_RUN, zone=zone)


def upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into the user profiles in three incremental loads."""
    root = new_scratch_dir(spark, "profiles")
    log = DataFolder(spark, data_dir).log()
    for until in (*LOAD_BOUNDARIES, datetime.max):
        stored_profiles = profiles.upsert_user_profiles(log, root, until)
    return stored_profiles


def write_report(
    spark: SparkSession, data_dir: str, window: ShardWindow = WINDOW
) -> DataFrame:
    """Publish the banner report as CSV and read it back."""
    data = DataFolder(spark, data_dir)
    root = new_scratch_dir(spark, "reports")
    return publish.publish_report(data, root, "top_banners", window, file_format="csv")


def write_report_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full banner click table as Parquet, CSV and JSON, and read each back."""
    return exports.export_banner_clicks(
        DataFolder(spark, data_dir), new_scratch_dir(spark, "exports")
    )
