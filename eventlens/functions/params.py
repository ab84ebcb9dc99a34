"""Expressions that extract values from the `event_params` array.

Lookups use `array_position` rather than a higher-order function or a map. This supports codegen,
tolerates null and duplicate keys, and lets the Parquet reader prune unused value fields.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    get,
    lit,
    raise_error,
    translate,
    trim,
    when,
)

from eventlens.functions.numbers import first_nonzero

VALUE_FIELDS = ("string_value", "int_value", "double_value")

CONTENT_KEY = "content"

# Parameter keys that may hold an amount, and the value fields to try for each, in priority order.
AMOUNT_KEYS = ("value", "price")
AMOUNT_FIELDS = ("double_value", "int_value")


def entries(key: str) -> Column:
    """Return all `event_params` entries with the given key."""
    return F.filter("event_params", lambda entry: entry["key"] == key)


def param(key: str, field: str = "string_value", *, strict: bool = False) -> Column:
    """Return `field` of the first entry with `key`, or null if the array, key or value is missing.

    With `strict`, the job fails if the key occurs more than once in an event.
    """
    index = array_position("event_params.key", key).cast("int") - 1
    value = get(f"event_params.value.{field}", index)
    if not strict:
        return value
    duplicate_key_error = raise_error(
        lit(f"parameter '{key}' occurs more than once in an event")
    )
    return when(array_size(entries(key)) > 1, duplicate_key_error).otherwise(value)


def first_param_like(key: str, pattern: str) -> Column:
    """Return the first string value for `key` that matches a LIKE pattern, or null if none does."""
    string_values = entries(key)["value"]["string_value"]
    return get(F.filter(string_values, lambda value: value.like(pattern)), 0)


def content(*, strict: bool = False) -> Column:
    """Return the content parameter, which describes what was clicked."""
    return param(CONTENT_KEY, strict=strict)


def search_term() -> Column:
    """Return the search term with surrounding spaces trimmed and ASCII letters lowercased."""
    return translate(
        trim(param("search_term")), string.ascii_uppercase, string.ascii_lowercase
    )


def item_id() -> Column:
    """Return the ID of the item that was viewed, added to the cart or purchased."""
    return param("item_id", "int_value")


def amount(*, strict: bool = False) -> Column:
    """Return the event's monetary amount. Zero and NaN count as missing; refunds are negative."""
    candidates = (
        param(key, field, strict=strict)
        for key in AMOUNT_KEYS
        for field in AMOUNT_FIELDS
    )
    return first_nonzero(*candidates)


def param_count() -> Column:
    """Count parameters, including null entries; null for a null array. Reads only the keys."""
    return array_size("event_params.key")
