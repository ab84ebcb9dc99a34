"""Crosstabs of counts, with row and column totals."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit


def pivot_counts(
    df: DataFrame, index_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per non-null `index_col` value, with a count column per named condition.

    Unlike `pivot`, this needs only one shuffle and returns 0 for empty cells.
    """
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.filter(col(index_col).isNotNull()).groupBy(index_col).agg(*counts)


def with_row_totals(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add a `total` column with the row-wise sum of `value_cols`."""
    return df.withColumn("total", reduce(add, map(col, value_cols)))


def column_totals(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return a single row with the sum of each column, or zeros if the input is empty."""
    return df.agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in value_cols))


def select_metrics(
    df: DataFrame,
    key_col: str,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Filter to rows whose key is in `include`, if given, and not in `exclude`.

    A null key matches neither list.
    """
    included = df if include is None else df.filter(col(key_col).isin(list(include)))
    return included.filter(~col(key_col).isin(list(exclude)).eqNullSafe(True))


def append_labelled_rows(
    df: DataFrame, new_rows: DataFrame, **labels: object
) -> DataFrame:
    """Append `new_rows` to `df`, filling their missing label columns from `labels`."""
    return df.unionByName(
        new_rows.withColumns({name: lit(value) for name, value in labels.items()})
    )
