"""Null-safe, skew and date-range joins. All are equi-joins, and none forces a broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    month,
    sequence,
    struct,
    when,
    year,
)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null join keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join whose left side may be skewed on the join keys.

    Adaptive query execution splits a hot key across tasks, unless the join shares its shuffle with
    an upstream aggregation or a downstream step. Joining on a struct of the keys prevents that.
    """
    key_struct = struct(*keys)
    right = right.withColumn("_right_keys", key_struct).drop(*keys)
    return left.join(right, key_struct == col("_right_keys"), how).drop("_right_keys")


def _month_index(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)


def join_date_ranges(
    ranges: DataFrame, df: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Join each range to the rows whose `date_col` is between its `start` and `end`, inclusive.

    Ranges are exploded into monthly bins to make this an equi-join. In a left join, each unmatched
    month of a range produces one row of nulls, so aggregate the result by range.
    """
    is_valid_range = col("start") <= col("end")
    months = when(is_valid_range, sequence(_month_index("start"), _month_index("end")))
    range_months = ranges.withColumn("_month", explode_outer(months))
    same_month = col("_month") == _month_index(date_col)
    in_range = col(date_col).between(col("start"), col("end"))
    return range_months.join(df, same_month & in_range, how).drop("_month")
