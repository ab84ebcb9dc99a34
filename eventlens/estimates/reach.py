"""Approximate distinct user counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from eventlens.functions.dates import REPORT_ZONE, event_day
from eventlens.functions.events import count_events_named, has_event_name, all_not_null
from eventlens.functions.numbers import zero_if_null
from eventlens.operators.joins import join_date_ranges
from eventlens.sources.sinks import write_table
from eventlens.sources.window import request_windows
from eventlens.vocabulary import PURCHASE, SESSION_START, TIMESTAMP_COL, USER_COL

SUMMARIES_TABLE = "shard_summaries"

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def _user_sketch(condition: Column) -> Column:
    # Hash the IDs first: the sketch ignores empty strings, but an empty ID is a valid user.
    return hll_sketch_agg(
        when(condition & all_not_null(USER_COL), xxhash64(USER_COL)), SKETCH_BITS
    )


def approx_daily_users(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Count events and estimate users per local day, platform and event without shuffling IDs."""
    keys = [event_day(zone).alias("date"), "platform", "event_name"]
    approx_users = hll_sketch_estimate(_user_sketch(lit(True)))
    grouped = events.filter(all_not_null(TIMESTAMP_COL)).groupBy(*keys)
    return grouped.agg(count("*").alias("events"), approx_users.alias("users"))


def store_shard_summaries(events: DataFrame, output_dir: str) -> DataFrame:
    """Write one row per shard with its session count and HLL sketches of visitors and buyers."""
    events_by_shard = events.filter(has_event_name(SESSION_START, PURCHASE)).groupBy(
        "shard_date"
    )
    summaries = events_by_shard.agg(
        count_events_named(SESSION_START).alias("sessions"),
        _user_sketch(has_event_name(SESSION_START)).alias("visitors"),
        _user_sketch(has_event_name(PURCHASE)).alias("buyers"),
    )
    return write_table(summaries, output_dir, SUMMARIES_TABLE)


def approx_window_reach(
    summaries: DataFrame, requests: DataFrame, zone: str = REPORT_ZONE
) -> DataFrame:
    """Sum sessions and estimate visitors and buyers per requested window from shard summaries."""
    window_summaries = join_date_ranges(
        request_windows(requests, zone), summaries, "shard_date", "left"
    )
    return window_summaries.groupBy("request_id").agg(
        zero_if_null(F.sum("sessions")).alias("sessions"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
    )
