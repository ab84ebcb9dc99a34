"""Measure event arrival delays and project final counts for incomplete days."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from eventlens.functions.dates import (
    DAY,
    HOUR,
    REPORT_ZONE,
    epoch_micros,
    event_day,
    local_date,
    utc_literal,
)
from eventlens.functions.events import has_event_name, all_not_null, sum_columns
from eventlens.functions.numbers import floor_div, saturating_subtract, sum_if
from eventlens.sources.tables import filter_by_load_time
from eventlens.vocabulary import PURCHASE, SESSION_START, TIMESTAMP_COL

# A day's data is assumed to be complete after this many days.
LATE_ARRIVAL_DAYS = 14


def late_arrival_profile(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Return the load delay distribution and the share of events loaded by midnight, per local day.

    Delays that overflow 64 bits, which only a faulty clock can cause, are capped at 2^63 - 1
    microseconds.
    """
    loaded_micros = epoch_micros(col("loaded_at"))
    event_delays = events.filter(all_not_null(TIMESTAMP_COL)).select(
        "shard_date",
        event_day(zone).alias("date"),
        local_date(loaded_micros, zone).alias("loaded_on"),
        saturating_subtract(loaded_micros, col(TIMESTAMP_COL)).alias("delay"),
    )
    delay = col("delay")
    delay_buckets = {
        "early": delay < 0,
        "within_hour": (delay >= 0) & (delay < HOUR),
        "within_day": (delay >= HOUR) & (delay < DAY),
        "within_three_days": (delay >= DAY) & (delay < 3 * DAY),
        "later": delay >= 3 * DAY,
    }
    by_shard = event_delays.groupBy("date", "shard_date").agg(
        count("*").alias("events"),
        *(
            count_if(condition).alias(bucket)
            for bucket, condition in delay_buckets.items()
        ),
        F.max(delay).alias("max_delay"),
        count_if(col("loaded_on") <= col("date")).alias("by_midnight"),
    )
    return by_shard.groupBy("date").agg(
        *sum_columns("events", *delay_buckets),
        F.max("max_delay").alias("max_delay"),
        count("*").alias("shards"),
        (F.sum("by_midnight") / F.sum("events")).alias("complete_at_midnight"),
    )


def project_incomplete_days(
    events: DataFrame,
    now: datetime,
    late_arrival_days: int = LATE_ARRIVAL_DAYS,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Return observed and `projected` session and order counts for days incomplete at `now` (UTC).

    A day's `completeness` is the fraction of rows that complete days had received at the same `age`
    and time of day. Rows loaded at or after `now` are excluded, so a past run can be reproduced.
    """
    cutoff = epoch_micros(utc_literal(now))
    age = date_diff(local_date(cutoff, zone), event_day(zone))
    days_since_load = floor_div(cutoff - epoch_micros(col("loaded_at")) - 1, DAY)
    arrivals = (
        filter_by_load_time(events, None, now)
        .filter(has_event_name(SESSION_START, PURCHASE) & all_not_null(TIMESTAMP_COL))
        .withColumns(
            {
                "date": event_day(zone),
                "age": age,
                "age_on_arrival": age - days_since_load,
            }
        )
        .groupBy("event_name", "date", "age", "age_on_arrival")
        .count()
    )
    target_age = col("stage")
    is_complete = col("age") >= late_arrival_days
    arrived_count = sum_if(is_complete & (col("age_on_arrival") <= target_age), "count")
    is_target_age = col("age") == target_age
    return (
        arrivals.withColumn(
            "stage", explode(sequence(lit(0), lit(late_arrival_days - 1)))
        )
        .groupBy("event_name", "stage")
        .agg(
            F.max(when(is_target_age, col("date"))).alias("date"),
            sum_if(is_target_age, "count").alias("events"),
            try_divide(arrived_count, sum_if(is_complete, "count")).alias(
                "completeness"
            ),
        )
        .filter(all_not_null("date"))
        .select("date", "event_name", target_age.alias("age"), "events", "completeness")
        .withColumn("projected", try_divide("events", "completeness"))
    )
