"""Predicates and aggregate expressions for the event log."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from eventlens.functions.numbers import zero_if_null
from eventlens.functions.params import amount
from eventlens.vocabulary import PURCHASE, SESSION_START


def has_event_name(*names: str) -> Column:
    """Check whether the event name exactly matches any of `names`."""
    return col("event_name").isin(*names)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this pushes down to the Parquet scan."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def count_events_named(name: str) -> Column:
    """Count events with the given name."""
    return count_if(has_event_name(name))


def order_amount() -> Column:
    """Return the amount for purchase events and null for all other events."""
    return when(has_event_name(PURCHASE), amount())


def revenue() -> Column:
    """Sum purchase amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(order_amount()))


def purchase_measures() -> list[Column]:
    """Return the `sessions`, `orders` and `revenue` aggregate expressions."""
    return [
        count_events_named(SESSION_START).alias("sessions"),
        count_events_named(PURCHASE).alias("orders"),
        revenue().alias("revenue"),
    ]


def conversion_rate() -> Column:
    """Return `orders` / `sessions`, or null if no sessions. Both count events, so it can exceed 1."""
    return try_divide("orders", "sessions")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]
