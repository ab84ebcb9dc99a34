"""Exploratory filters and projections over the event log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode

from eventlens.functions.content import SEARCH_TAG_PATTERN
from eventlens.functions.dates import REPORT_ZONE, event_day
from eventlens.functions.events import has_event_name, all_not_null
from eventlens.functions.labels import day_label, shard_key
from eventlens.functions.params import CONTENT_KEY, amount, content, first_param_like
from eventlens.operators.projection import with_column_no_pushdown
from eventlens.operators.ranking import first_row_per_key
from eventlens.presets import RUN_DATE, WINDOW
from eventlens.reports.activity import build_activity
from eventlens.reports.banners import banner_clicks, with_topic
from eventlens.reports.marketing import home_clicks
from eventlens.reports.purchases import conversion_events
from eventlens.sources.tables import read_events
from eventlens.sources.window import TRAILING_DAYS, ShardWindow
from eventlens.vocabulary import SHOPPING_EVENTS, TIMESTAMP_COL, USER_COL

EVENT_COLUMNS = ("shard_date", TIMESTAMP_COL, "event_name", USER_COL, "platform")


def flatten_events(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Flatten the event log, adding each event's local date, content and amount."""
    return read_events(spark, data_dir).select(
        shard_key("shard_date").alias("shard_key"),
        TIMESTAMP_COL,
        event_day(zone).alias("date"),
        day_label(event_day(zone)).alias("day_label"),
        "event_name",
        USER_COL,
        "platform",
        content().alias("content"),
        amount().alias("amount"),
    )


def unnest_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode `event_params` into one row per event parameter."""
    event_cols = ["shard_date", TIMESTAMP_COL, "event_name", USER_COL]
    return (
        read_events(spark, data_dir)
        .select(*event_cols, posexplode("event_params").alias("position", "entry"))
        .select(
            *event_cols,
            "position",
            col("entry.key").alias("param_key"),
            "entry.value.*"
        )
    )


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select user, event name, platform and timestamp with short aliases, skipping `event_params`."""
    aliases = {
        USER_COL: "id",
        "event_name": "event",
        "platform": "platform",
        TIMESTAMP_COL: "time",
    }
    return read_events(spark, data_dir).select(*aliases).withColumnsRenamed(aliases)


def filter_shard_range(
    spark: SparkSession, data_dir: str, window: ShardWindow = WINDOW
) -> DataFrame:
    """Filter events to an inclusive range of shard dates."""
    return read_events(spark, data_dir).filter(window.covers()).select(*EVENT_COLUMNS)


def filter_trailing_window(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Count events per shard in the trailing window that a run on `as_of` reads by default."""
    window = ShardWindow.resolve(end=as_of, days=days)
    by_shard = (
        read_events(spark, data_dir).filter(window.covers()).groupBy("shard_date")
    )
    return by_shard.agg(count("*").alias("events"))


def filter_event_names(
    spark: SparkSession, data_dir: str, names: Sequence[str] = SHOPPING_EVENTS
) -> DataFrame:
    """Filter events by name, defaulting to the seven shopping events."""
    return (
        read_events(spark, data_dir)
        .filter(has_event_name(*names))
        .select(*EVENT_COLUMNS)
    )


def filter_param_like(
    spark: SparkSession,
    data_dir: str,
    key: str = CONTENT_KEY,
    pattern: str = SEARCH_TAG_PATTERN,
) -> DataFrame:
    """Return events where any value for `key` matches a LIKE pattern (search tags by default)."""
    events = with_column_no_pushdown(
        read_events(spark, data_dir), "text", first_param_like(key, pattern)
    )
    return events.filter(all_not_null("text")).select(*EVENT_COLUMNS, "text")


def filter_conversion_events(
    spark: SparkSession,
    data_dir: str,
    window: ShardWindow = WINDOW,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Return the conversion rate inputs: purchases in the window and sessions from all shards."""
    events = conversion_events(
        build_activity(read_events(spark, data_dir), window, zone=zone)
    )
    return events.select("shard_date", "date", "event_name", "in_window")


def drop_incomplete_rows(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return home-page clicks with a non-null platform, timestamp and content."""
    clicks = home_clicks(build_activity(read_events(spark, data_dir), zone=zone))
    return clicks.select("date", "event_name", "platform", "content")


def drop_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return banner clicks, excluding those whose topic is the sentinel string "null"."""
    clicks = with_topic(banner_clicks(build_activity(read_events(spark, data_dir))))
    return clicks.select("shard_date", USER_COL, "topic")


def first_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest event of any type, to find installs without a session start."""
    events = read_events(spark, data_dir).filter(all_not_null(USER_COL, TIMESTAMP_COL))
    return first_row_per_key(
        events, [USER_COL], [TIMESTAMP_COL, "event_name", "platform"]
    )
