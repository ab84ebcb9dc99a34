"""Compare summary rows with a baseline, a group total or a previous period in the same summary.

These operators take aggregated tables. They use windows instead of self-joins, so the underlying
event log is scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_sub,
    explode,
    lag,
    lit,
    try_divide,
    when,
)

from eventlens.functions.numbers import zero_if_null


def group_total(value_col: str, by: Sequence[str]) -> Column:
    """Sum `value_col` over the row's group."""
    return F.sum(value_col).over(Window.partitionBy(*by))


def share_within_group(value_col: str, by: Sequence[str]) -> Column:
    """Return the row's fraction of its group total, or null if the total is 0."""
    return try_divide(value_col, group_total(value_col, by))


def group_baseline(
    value_col: str, is_baseline: Column, by: Sequence[str] = ()
) -> Column:
    """Sum `value_col` over the group's baseline rows, returning 0 if there are none."""
    return zero_if_null(
        F.sum(when(is_baseline, col(value_col))).over(Window.partitionBy(*by))
    )


def percent_of_baseline(value: Column | str, baseline: Column | str) -> Column:
    """Return `value` as a percentage of `baseline`, or null if the baseline is 0."""
    return try_divide(value, baseline) * 100


def previous_week_value(value_col: str, by: Sequence[str] = ()) -> Column:
    """Return the group's value exactly seven days before `week_start`, or null if it is missing."""
    week_window = Window.partitionBy(*by).orderBy("week_start")
    is_consecutive = lag("week_start").over(week_window) == date_sub("week_start", 7)
    return when(is_consecutive, lag(value_col).over(week_window))


def residual_count(
    counts: DataFrame,
    by: Sequence[str],
    category_col: str,
    value_col: str,
    residual_label: str,
) -> DataFrame:
    """Replace each group's total row (null `category_col`) with the total minus its categories.

    The residual row is labelled `residual_label`. Its value may be negative, and is null if the
    group has no total row.
    """
    is_total = col(category_col).isNull()
    contributions = counts.select(
        *by,
        explode(array_compact(array(category_col, lit(residual_label)))).alias(
            category_col
        ),
        when(is_total, col(value_col)).alias("whole"),
        when(~is_total, col(value_col)).alias("known"),
    )
    residual = F.sum("whole") - zero_if_null(F.sum("known"))
    return contributions.groupBy(*by, category_col).agg(
        when(col(category_col) == residual_label, residual)
        .otherwise(F.sum("known"))
        .alias(value_col)
    )
