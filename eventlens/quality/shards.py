"""Shard validation and volume anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    median,
    struct,
    weekday,
    when,
)

from eventlens.functions.dates import REPORT_ZONE, event_day
from eventlens.functions.events import has_event_name, sum_columns
from eventlens.functions.labels import shard_key
from eventlens.functions.params import amount, content
from eventlens.sources import schema
from eventlens.sources.file_schemas import validate_file_schemas
from eventlens.sources.shard_folders import FOLDER_SCHEMA
from eventlens.sources.sinks import write_table
from eventlens.sources.tables import DataFolder
from eventlens.vocabulary import (
    CONTENT_EVENTS,
    MAIN_PLATFORMS,
    PURCHASE,
    SHOPPING_EVENTS,
    TIMESTAMP_COL,
    USER_COL,
)

VALIDATION_TABLE = "shard_validation"


def count_shard_violations(events: DataFrame) -> DataFrame:
    """Count, per shard and violation type, the rows that a report would drop or misread."""
    violations = {
        "no_timestamp": isnull(TIMESTAMP_COL),
        "no_name": isnull("event_name"),
        "no_user": isnull(USER_COL),
        "odd_platform": isnull("platform") | ~col("platform").isin(*MAIN_PLATFORMS),
        "odd_date": ~col("event_date").eqNullSafe(shard_key("shard_date")),
        "no_content": has_event_name(*CONTENT_EVENTS) & content().isNull(),
        "no_amount": has_event_name(PURCHASE) & amount().isNull(),
    }
    flagged = events.withColumns(violations).withColumn("faulty", greatest(*violations))
    violation_counts = [count_if(name).alias(name) for name in (*violations, "faulty")]
    return flagged.groupBy("shard_date").agg(
        count("*").alias("events"), *violation_counts
    )


def validate_event_shards(data: DataFolder, root: str) -> DataFrame:
    """Write per-shard violation counts, failing first if any file lacks an expected column or type."""
    events = data.events()
    validate_file_schemas(
        events, FOLDER_SCHEMA if data.shard_folders() else schema.EVENTS
    )
    return write_table(count_shard_violations(events), root, VALIDATION_TABLE)


def daily_volume_anomalies(
    events: DataFrame,
    *,
    tolerance: float = 0.25,
    sigmas: float = 4.0,
    zone: str = REPORT_ZONE
) -> DataFrame:
    """Compare each shopping event's daily volume with the median for that weekday.

    A day is `high` or `low` when it deviates by more than `tolerance` times the median and by more
    than `sigmas` Poisson standard deviations, which avoids false positives at low volumes. Only
    dates that have a shard are evaluated, which excludes spurious dates caused by clock skew.
    """
    shopping_event_name = when(
        has_event_name(*SHOPPING_EVENTS), col("event_name")
    ).alias("event_name")
    counts = events.groupBy(
        "shard_date", event_day(zone).alias("date"), shopping_event_name
    ).count()

    def build_volume_struct(
        date_col: str, event_name: Column, volume: Column, has_shard: bool
    ) -> Column:
        return struct(
            col(date_col).alias("date"),
            event_name.alias("event_name"),
            volume.cast("long").alias("events"),
            lit(has_shard).alias("has_shard"),
        )

    observed = build_volume_struct("date", col("event_name"), col("count"), False)
    zero_fill_structs = [
        build_volume_struct("shard_date", lit(name), lit(0), True)
        for name in SHOPPING_EVENTS
    ]
    volumes = (
        counts.select(inline(array(observed, *zero_fill_structs)))
        .groupBy("date", "event_name")
        .agg(*sum_columns("events"), bool_or("has_shard").alias("has_shard"))
        .filter("has_shard")
        .drop("has_shard")
    )

    expected = col("expected")
    deviation = col("events") - expected
    is_anomaly = (F.abs(deviation) > expected * tolerance) & (
        deviation * deviation > sigmas**2 * expected
    )
    status = when(~is_anomaly, "normal").when(deviation > 0, "high").otherwise("low")
    weekday_window = Window.partitionBy("event_name", weekday("date"))
    with_median = volumes.withColumn("expected", median("events").over(weekday_window))
    return with_median.withColumn("verdict", status)
