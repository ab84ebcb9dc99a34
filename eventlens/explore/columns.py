"""Exploratory queries that show derived report columns alongside their source columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventlens.functions import content, events, labels, numbers
from eventlens.functions.dates import REPORT_ZONE, SECOND, event_day
from eventlens.functions.params import (
    AMOUNT_KEYS,
    AMOUNT_FIELDS,
    CONTENT_KEY,
    VALUE_FIELDS,
    amount,
    param,
)
from eventlens.operators.rules import RuleMatcher
from eventlens.reports import banners, marketing, operations
from eventlens.reports.activity import build_activity
from eventlens.sources.tables import DataFolder, read_events
from eventlens.vocabulary import PURCHASE, SESSION_START, TIMESTAMP_COL, USER_COL


def _read_activity(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    return build_activity(read_events(spark, data_dir), zone=zone)


def _count_events(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("events"))


def extract_param(
    spark: SparkSession, data_dir: str, key: str = CONTENT_KEY
) -> DataFrame:
    """Select all three value fields of a parameter per event, to find values in the wrong field."""
    value_cols = [param(key, field).alias(field) for field in VALUE_FIELDS]
    return read_events(spark, data_dir).select(TIMESTAMP_COL, "event_name", *value_cols)


def first_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's four candidate amounts and the selected amount."""
    candidates = [
        param(key, field).alias(f"{key}_{field.removesuffix('_value')}")
        for key in AMOUNT_KEYS
        for field in AMOUNT_FIELDS
    ]
    orders = read_events(spark, data_dir).filter(events.has_event_name(PURCHASE))
    return orders.select(TIMESTAMP_COL, USER_COL, *candidates, amount().alias("amount"))


def scale_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its timestamp in epoch seconds and its amount in millions."""
    orders = read_events(spark, data_dir).filter(events.has_event_name(PURCHASE))
    seconds = col(TIMESTAMP_COL) / SECOND
    millions = amount() / numbers.MILLION
    return orders.select(
        USER_COL, seconds.alias("epoch_seconds"), millions.alias("amount_millions")
    )


def local_date(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Count events by shard date and local date."""
    dated_events = read_events(spark, data_dir).withColumn("date", event_day(zone))
    return _count_events(dated_events, "shard_date", "date")


def shard_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by shard key (the table-name suffix) and app-reported event date."""
    counts = _count_events(read_events(spark, data_dir), "shard_date", "event_date")
    return counts.select(
        labels.shard_key("shard_date").alias("shard_key"), "event_date", "events"
    )


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted range of shard dates for each event name."""
    period = labels.period_label(F.min("shard_date"), F.max("shard_date"))
    return (
        read_events(spark, data_dir).groupBy("event_name").agg(period.alias("period"))
    )


def day_label(spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE) -> DataFrame:
    """Count events per local date and add the date's axis label."""
    counts = _count_events(_read_activity(spark, data_dir, zone), "date")
    return counts.withColumn("label", labels.day_label("date"))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders per session for each platform over the full event log."""
    conversion_events = read_events(spark, data_dir).filter(
        events.has_event_name(SESSION_START, PURCHASE)
    )
    totals = (
        conversion_events.groupBy("platform")
        .agg(*events.purchase_measures())
        .drop("revenue")
    )
    return totals.withColumn("conversion_rate", events.conversion_rate())


def percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each platform's conversion rate as a percentage, with and without trailing zeros."""
    percent = col("conversion_rate") * 100
    return conversion_rate(spark, data_dir).select(
        "platform",
        labels.percent_label(percent, 2).alias("padded"),
        labels.percent_label(percent, 2, pad=False).alias("short"),
    )


def round_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions per session for each shard, both unrounded and rounded for display."""
    group_cols = ["shard_date"]
    counts = operations.count_actions(_read_activity(spark, data_dir), group_cols)
    rounded_rate = numbers.round_metric(col("per_session"), 2).alias("shown")
    rates = operations.actions_per_session(counts, group_cols)
    return rates.select(
        *group_cols, "platform", "event_name", "per_session", rounded_rate
    )


def classify_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct content values by rule set and label."""
    data = DataFolder(spark, data_dir)
    content_counts = _count_events(
        data.events().select(param(CONTENT_KEY).alias("content")), "content"
    )
    labelled = RuleMatcher(data.content_rules()).label_under_every_set(
        content_counts, "content"
    )
    by_label = labelled.groupBy("rule_set", "label")
    return by_label.agg(*events.sum_columns("events"), count("*").alias("contents"))


def marketing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count home-page clicks by event name and content, with placement category and display name."""
    clicks = marketing.home_clicks(_read_activity(spark, data_dir))
    label = labels.lookup(col("category"), labels.CATEGORY_LABELS)
    return _count_events(clicks, "event_name", "content", "category").withColumn(
        "label", label
    )


def search_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each search tag to its input method and display name."""
    content_col = col("content")
    tag_counts = _count_events(
        _read_activity(spark, data_dir).filter(content.is_search_tag(content_col)),
        "content",
    )
    sources = tag_counts.withColumn(
        "source", content.SEARCH_RULES.classify(content_col)
    )
    return sources.withColumn(
        "label", labels.lookup(col("source"), labels.SOURCE_LABELS)
    )


def event_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by name and add the display name, if one is defined."""
    counts = _count_events(read_events(spark, data_dir), "event_name")
    return counts.withColumn("label", content.ACTION_LABELS.classify(col("event_name")))


def banner_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the topic from each distinct banner content value."""
    content_counts = _count_events(
        banners.banner_clicks(_read_activity(spark, data_dir)), "content"
    )
    return content_counts.withColumn("topic", content.banner_topic(col("content")))


def banner_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the store from each distinct banner content value."""
    content_counts = _count_events(
        banners.banner_clicks(_read_activity(spark, data_dir)), "content"
    )
    return banners.with_store(
        content_counts, RuleMatcher(DataFolder(spark, data_dir).content_rules())
    )


def lookup_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the banner chart legend: each clicked store with its click count and colour."""
    store_clicks = (
        banner_store(spark, data_dir)
        .groupBy("store")
        .agg(F.sum("events").alias("clicks"))
    )
    return banners.with_colour(store_clicks, DataFolder(spark, data_dir).store_styles())
