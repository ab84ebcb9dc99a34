"""Strict parsing of newline-delimited JSON exports.

`from_json` alone is too permissive: it ignores trailing text after the first value and coerces
numbers to strings in string fields. This module rejects both cases without leaving the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    schema_of_variant,
    when,
    xxhash64,
)

from eventlens.functions.labels import parse_shard_key
from eventlens.operators.projection import with_column_no_pushdown
from eventlens.sources import schema
from eventlens.sources.shard_folders import SHARD_PREFIX

TEXT_FIELDS = ("event_date", "event_name", "user_pseudo_id", "platform")
EVENT_FIELDS = (*TEXT_FIELDS, "event_timestamp", "event_params")

# The event schema with every string field read as a variant to preserve its original JSON type.
PAYLOAD_SCHEMA = """
    event_date variant, event_timestamp bigint, event_name variant,
    user_pseudo_id variant, platform variant,
    event_params array<struct<
        key: variant,
        value: struct<string_value: variant, int_value: bigint, double_value: double>>>,
    _misfit string
"""

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}


def _is_single_json_object(payload: Column) -> Column:
    """Check that the payload is exactly one JSON object by parsing `[payload, sentinel]`.

    The sentinel is the second element only if the payload contains exactly one value.
    """
    sentinel = xxhash64(payload).cast("string")
    json_array = concat(lit("["), payload, lit(","), sentinel, lit("]"))
    trailing_values = F.slice(
        from_json(json_array, "array<string>", STRICT_JSON_OPTIONS), 2, 2
    )
    return payload.rlike(r"\A[ \t\r\n]*\{") & trailing_values.eqNullSafe(
        array(sentinel)
    )


def _is_non_string(value: Column) -> Column:
    return value.isNotNull() & ~schema_of_variant(value).isin("STRING", "VOID")


def _has_wrong_type(event: Column) -> Column:
    has_mismatch = event["_misfit"].isNotNull() | exists(
        event["event_params"],
        lambda entry: _is_non_string(entry["key"])
        | _is_non_string(entry["value"]["string_value"]),
    )
    for field in TEXT_FIELDS:
        has_mismatch |= _is_non_string(event[field])
    return has_mismatch


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding `shard_date`, the event fields and a rejection `reason` (null if valid).

    The reason is the first that applies of `not_daily` (not from a final daily table), `malformed`
    (not exactly one JSON object), `wrong_type` and `incomplete` (missing event name or timestamp).
    """
    payload, event = col("payload"), col("_event")
    table_suffix = regexp_extract("table_name", rf"(?s)\A{SHARD_PREFIX}(.*)", 1)
    parsed_payload = from_json(payload, PAYLOAD_SCHEMA, STRICT_JSON_OPTIONS)
    event_cols = [
        event[name].cast(schema.EVENTS[name].dataType).alias(name)
        for name in EVENT_FIELDS
    ]
    reason = (
        when(isnull("shard_date"), "not_daily")
        .when(~_is_single_json_object(payload), "malformed")
        .when(_has_wrong_type(event), "wrong_type")
        .when(isnull("event_name") | isnull("event_timestamp"), "incomplete")
    )
    events = with_column_no_pushdown(lines, "_event", parsed_payload)
    events = events.select(
        "*", parse_shard_key(table_suffix).alias("shard_date"), *event_cols
    )
    return with_column_no_pushdown(events, "reason", reason).drop("_event")


def select_valid_events(parsed_lines: DataFrame, loaded_at: Column) -> DataFrame:
    """Return the events from valid lines, with their `line_id`."""
    valid_lines = parsed_lines.filter(isnull("reason")).withColumn(
        "loaded_at", loaded_at
    )
    return valid_lines.select(*schema.DELIVERED_EVENTS.names)


def select_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with their rejection reasons."""
    return parsed_lines.filter(isnotnull("reason")).select(*schema.QUARANTINE.names)
