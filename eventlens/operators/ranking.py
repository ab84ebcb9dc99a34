"""Ranking and top-k selection without fully sorting a table or a large group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, struct


def rank_within_group(
    df: DataFrame, by: Sequence[str], metric: str, ties: Sequence[str]
) -> DataFrame:
    """Add a 1-based `rank` within each group by descending `metric`, with nulls last.

    Intended for small groups. To rank every row of a large group, use `ordering.with_row_number`.
    """
    window = Window.partitionBy(*by).orderBy(desc(metric), *ties)
    return df.withColumn("rank", F.row_number().over(window).cast("long"))


def top_k(df: DataFrame, metric: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the top `k` rows by `metric`, ranked. Each task emits only its local top `k`."""
    return rank_within_group(df.orderBy(desc(metric), *ties).limit(k), (), metric, ties)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], metric: str, k: int, ties: Sequence[Column | str]
) -> DataFrame:
    """Return the top `k` rows by `metric` in each group, ranked.

    Filtering on the uncast row number lets Spark limit each group to `k` rows before the shuffle.
    """
    window = Window.partitionBy(*by).orderBy(desc(metric), *ties)
    top_rows = df.withColumn("rank", F.row_number().over(window)).filter(
        col("rank") <= k
    )
    return top_rows.withColumn("rank", col("rank").cast("long"))


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the `order_by` columns of each key's first row, and `measures` over all its rows.

    Rows are ordered ascending with nulls last. This uses an aggregation instead of a window, so
    map-side partial aggregation reduces a hot key to one row per task.
    """
    sort_fields = []
    for column in order_by:
        sort_fields += [isnull(column).alias(f"no_{column}"), col(column)]
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*sort_fields)).alias("_first"), *measures
    )
    return first_rows.withColumns(
        {column: col("_first")[column] for column in order_by}
    ).drop("_first")


def skip_leading_days(
    daily_df: DataFrame, days: int, by: Sequence[str] = ()
) -> DataFrame:
    """Drop each group's first `days` observed dates. Expects one row per group and `date`."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("date"))
    return (
        daily_df.withColumn("_place", row_number)
        .filter(col("_place") > days)
        .drop("_place")
    )
