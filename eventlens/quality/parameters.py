"""Data quality checks and profiling for event parameters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    isnull,
    length,
    lit,
    posexplode_outer,
    struct,
    when,
)

from eventlens.functions.events import has_event_name, all_not_null, sum_columns
from eventlens.functions.params import AMOUNT_KEYS, CONTENT_KEY, VALUE_FIELDS
from eventlens.operators.baselines import group_total
from eventlens.vocabulary import CONTENT_EVENTS, PURCHASE, TIMESTAMP_COL, USER_COL


def _value_slots_struct(entry: Column) -> Column:
    return struct(*(entry["value"][field].alias(field) for field in VALUE_FIELDS))


def repeated_param_keys(events: DataFrame) -> DataFrame:
    """The events on which a strict report fails: a key that it looks up occurs more than once.

    `conflicting` tells whether it matters which of the entries is taken.
    """
    lookup_keys = when(has_event_name(PURCHASE), lit(list(AMOUNT_KEYS))).otherwise(
        lit([CONTENT_KEY])
    )
    matches = F.filter("event_params", lambda entry: entry["key"] == col("param_key"))
    first_value = _value_slots_struct(get("matches", 0))
    return (
        events.filter(has_event_name(PURCHASE, *CONTENT_EVENTS))
        .withColumn("param_key", explode(lookup_keys))
        .withColumn("matches", matches)
        .filter(array_size("matches") > 1)
        .select(
            "shard_date",
            TIMESTAMP_COL,
            "event_name",
            USER_COL,
            "param_key",
            array_size("matches").alias("occurrences"),
            exists(
                "matches", lambda entry: _value_slots_struct(entry) != first_value
            ).alias("conflicting"),
        )
    )


def param_catalog(events: DataFrame) -> DataFrame:
    """Profile each parameter key per event name: its frequency and the value fields it populates."""
    entries = events.select(
        "event_name",
        col("event_params.key").alias("keys"),
        posexplode_outer("event_params").alias("position", "entry"),
    ).select(
        "event_name",
        col("entry.key").alias("param_key"),
        "entry.value.*",
        (array_position("keys", col("entry.key")) == col("position") + 1).alias(
            "opens_key"
        ),
        (isnull("position") | (col("position") == 0)).alias("opens_event"),
    )
    counts_by_value = entries.groupBy("event_name", "param_key", "string_value").agg(
        count_if("opens_event").alias("rows"),
        count("*").alias("entries"),
        count_if("opens_key").alias("events"),
        count("string_value").alias("strings"),
        count("int_value").alias("ints"),
        count("double_value").alias("doubles"),
    )
    stats_by_key = counts_by_value.groupBy("event_name", "param_key").agg(
        *sum_columns("rows", "entries", "events", "strings", "ints", "doubles"),
        count("string_value").alias("distinct_strings"),
        F.max(length("string_value")).alias("longest_string"),
    )
    return stats_by_key.select(
        "event_name",
        "param_key",
        "entries",
        "events",
        (col("events") / group_total("rows", ["event_name"])).alias("coverage"),
        "strings",
        "ints",
        "doubles",
        "distinct_strings",
        "longest_string",
    ).filter(all_not_null("param_key"))
