"""Exact row numbers and order statistics for groups of any size.

A window would sort each group in a single task. Instead, rows are range-partitioned across groups
into partitions of similar size, and a row's position is its local position plus its group's row
count in the preceding partitions. The partitions are materialized because range boundaries are
sampled and could change on recomputation.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    try_divide,
    when,
)

from eventlens.functions.numbers import floor_div
from eventlens.operators.joins import join_null_safe
from eventlens.sources.workspace import materialize

ROWS_PER_BLOCK = 100_000

# Maps a group's size to a 1-based position within the group.
PositionFn = Callable[[Column], Column]


def nearest_rank(percent: int) -> PositionFn:
    """Return a function for the nearest-rank percentile position, `ceil(size * percent / 100)`."""
    return lambda size: floor_div(size * percent + 99, 100)


def _with_block_offsets(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*by)
    offset = F.sum("_size").over(group_window.orderBy("_range")) - col("_size")
    return blocks.withColumns(
        {"_before": offset, "_total": F.sum("_size").over(group_window)}
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group, sorted by `order_by`."""
    # The source partition ID is the last range key, so large runs of tied rows are also split.
    partitioned = materialize(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*by, *order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        "sorted",
    )
    blocks = partitioned.groupBy(*by, "_range").agg(
        F.count("*").alias("_size"), F.min("_id").alias("_first_id")
    )
    row_number = col("_before") + col("_id") - col("_first_id") + 1
    with_offsets = join_null_safe(
        partitioned, _with_block_offsets(blocks, by), [*by, "_range"]
    )
    return with_offsets.select(*df.columns, row_number.alias(output_col))


def with_cumulative_share(
    df: DataFrame, position_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative share of `value_col` in `position_col` order; null if the total is 0."""
    bucketed = df.withColumn("_range", floor_div(col(position_col), ROWS_PER_BLOCK))
    blocks = _with_block_offsets(
        bucketed.groupBy("_range").agg(F.sum(value_col).alias("_size")), ()
    )
    cumulative_sum = col("_before") + F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(position_col)
    )
    share = try_divide(cumulative_sum, "_total").alias(output_col)
    return bucketed.join(blocks, "_range").select(*df.columns, share)


def select_order_statistics(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's non-null count (`size`) and value at each position in ascending order.

    `weight` optionally names a column of positive counts, for rows that represent repeated values.
    """
    count = F.sum(weight) if weight else F.count("*")
    frequencies = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count.alias("count"))
    )
    partitioned = materialize(
        frequencies.repartitionByRange(*by, value_col).withColumn(
            "_range", spark_partition_id()
        ),
        "frequencies",
    )
    blocks = _with_block_offsets(
        partitioned.groupBy(*by, "_range").agg(F.sum("count").alias("_size")), by
    )

    targets = {
        name: position_fn(col("_total")) for name, position_fn in positions.items()
    }
    block_start = col("_before") + 1
    block_end = col("_before") + col("_size")
    target_blocks = blocks.filter(
        reduce(
            or_, (target.between(block_start, block_end) for target in targets.values())
        )
    )

    block_window = Window.partitionBy(*by, "_range").orderBy(value_col)
    cumulative_count = col("_before") + F.sum("count").over(block_window)
    statistics = [
        F.min(when(col("_reached") >= target, col(value_col))).alias(name)
        for name, target in targets.items()
    ]
    return (
        join_null_safe(partitioned, target_blocks, [*by, "_range"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*by)
        .agg(F.max("_total").alias("size"), *statistics)
    )


def compute_exact_medians(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return each group's `size` and exact `median`, averaging the middle two for even sizes."""
    middle_positions = {
        "lower": nearest_rank(50),
        "upper": lambda size: floor_div(size, 2) + 1,
    }
    median = (col("lower") + col("upper")) / 2
    return select_order_statistics(df, by, value_col, middle_positions, weight).select(
        *by, "size", median.alias("median")
    )
