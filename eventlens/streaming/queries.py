"""Named queries for the streaming jobs. Each runs once over a table and writes to a new output root."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.dates import REPORT_ZONE
from eventlens.functions.params import param_count
from eventlens.loading.ingest import summarize_ingestion
from eventlens.operators.rules import RuleMatcher
from eventlens.sources import files
from eventlens.sources.tables import DataFolder
from eventlens.sources.workspace import new_scratch_dir
from eventlens.streaming import first_sessions, leaderboard, loading, reports, revisions
from eventlens.streaming.runner import await_queries
from eventlens.vocabulary import TIMESTAMP_COL, USER_COL


def _run_once(spark: SparkSession, data_dir: str, job: Callable) -> str:
    root = new_scratch_dir(spark, "stream")
    await_queries(job(DataFolder(spark, data_dir).event_stream(), root=root, once=True))
    return root


def _run_and_read_report(
    spark: SparkSession, data_dir: str, job: Callable, table_name: str
) -> DataFrame:
    return spark.read.parquet(files.join(_run_once(spark, data_dir, job), table_name))


def stream_daily_purchases(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return the daily purchase report, updated incrementally as files arrive."""
    job = partial(reports.stream_daily_purchases, zone=zone)
    return _run_and_read_report(spark, data_dir, job, "live_daily_purchases")


def stream_daily_sessions(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return daily sessions and first-seen users, corrected for late-arriving events."""
    job = partial(first_sessions.stream_daily_sessions, zone=zone)
    return _run_and_read_report(spark, data_dir, job, "live_daily_sessions")


def stream_home_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming report of home-page clicks per shard and category."""
    return _run_and_read_report(
        spark, data_dir, reports.stream_home_marketing, "live_home_marketing"
    )


def stream_operation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming report of shopping actions per session for each shard."""
    return _run_and_read_report(
        spark, data_dir, reports.stream_operation_rates, "live_operation_rates"
    )


def stream_search_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches per shard and input method, attributing the remainder to the keyboard."""
    return _run_and_read_report(
        spark, data_dir, reports.stream_search_sources, "live_search_sources"
    )


def stream_top_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming leaderboard of the 30 most clicked (topic, store) pairs."""
    rules = RuleMatcher(DataFolder(spark, data_dir).content_rules())
    job = partial(leaderboard.stream_top_banners, rules=rules)
    return _run_and_read_report(spark, data_dir, job, "live_top_banners")


def stream_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, orders and revenue in one-hour windows that slide every five minutes."""
    return _run_and_read_report(
        spark, data_dir, reports.stream_recent_activity, "live_recent_activity"
    )


def stream_purchases_with_cutoff(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return daily purchase metrics finalized 24 hours after day end, counting late rows separately."""
    job = partial(reports.stream_purchases_with_cutoff, zone=zone)
    return _run_and_read_report(spark, data_dir, job, "closed_daily_purchases")


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into visits by inactivity gap. Late events may extend or merge visits."""
    root = _run_once(spark, data_dir, revisions.stream_activity_sessions)
    return revisions.read_visits(spark, root)


def stream_banner_assisted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its banner clicks in the prior 30 minutes, regardless of arrival order."""
    root = _run_once(spark, data_dir, revisions.stream_banner_assisted_orders)
    return revisions.read_assisted_orders(spark, root)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events, no matter how late the duplicates arrive."""
    root = _run_once(spark, data_dir, loading.stream_dedupe_events)
    deduped_df = loading.unique_events_table(spark, root).read()
    return deduped_df.select(
        TIMESTAMP_COL,
        "event_name",
        USER_COL,
        "platform",
        param_count().alias("param_count"),
    )


def stream_ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming JSON exports exactly once and return stored row counts per exported table."""
    root = new_scratch_dir(spark, "stream")
    lines = DataFolder(spark, data_dir).export_line_stream()
    await_queries(loading.stream_ingest_export_lines(lines, root, once=True))
    return summarize_ingestion(spark, root)
