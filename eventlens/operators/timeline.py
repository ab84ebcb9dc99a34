"""Skew-resistant window operations over each key's time-ordered rows.

A single user ID can account for much of the event log. To avoid processing a whole key in one task,
its rows are bucketed into fixed-length time slices. Windows run within each slice, and only one or
two rows per slice are shuffled by key alone. The slice length affects how the work is distributed,
but never the result. Timestamps must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    desc_nulls_first,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from eventlens.functions.dates import MINUTE
from eventlens.functions.numbers import floor_div

DEFAULT_SLICE_LENGTH = 10 * MINUTE


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative `F.min`, `F.max` or `F.sum` of `value` over all rows up to a timestamp."""

    combine: Callable[[Column | str], Column]
    value: Column


@dataclass(frozen=True)
class AsOfLookup:
    """An as-of lookup of the latest row matching `condition`, or the next one if `ahead` is set.

    `within` is the maximum time difference allowed for a match.
    """

    condition: Column
    within: int
    ahead: bool = False


def _slice_window(
    keys: Sequence[str], time_col: str, ahead: bool = False
) -> WindowSpec:
    """Return a cumulative window over a slice, in reverse time order if `ahead` is set.

    Rows carried over from other slices have a null timestamp and sort first.
    """
    sort_order = desc_nulls_first if ahead else asc_nulls_first
    return Window.partitionBy(*keys, "_slice").orderBy(sort_order(time_col))


def lookup_as_of_times(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookups: Mapping[str, AsOfLookup],
    *,
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
    slice_length: int = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Aggregate `measures` by key, time and `by` columns, and add each lookup's matched timestamp.

    Slices are at least as long as the largest `within`, so a match is in the same or an adjacent
    slice. Candidate matches are replicated to the adjacent slice and aggregated into one row. For
    lookups spanning many hours, `compute_running_aggregates` distributes the work better.
    """
    effective_length = max(
        slice_length, *(lookup.within for lookup in lookups.values())
    )
    timestamp = col(time_col)
    shift = col("_shift")
    shifts, partial_aggs, matches = [lit(0)], [], {}
    for name, lookup in lookups.items():
        direction, agg_fn = (-1, F.min) if lookup.ahead else (1, F.max)
        shifts.append(when(lookup.condition, direction).otherwise(0))
        partial_aggs.append(
            agg_fn(when(lookup.condition & shift.isin(0, direction), timestamp)).alias(
                name
            )
        )
        match_time = agg_fn(name).over(_slice_window(keys, time_col, lookup.ahead))
        matches[name] = when(F.abs(match_time - timestamp) <= lookup.within, match_time)
    return (
        df.withColumn("_shift", explode(array_distinct(array(*shifts))))
        .withColumn("_slice", floor_div(timestamp, effective_length) + shift)
        .groupBy(
            *keys, when(shift == 0, timestamp).alias(time_col), *by, "_slice", "_shift"
        )
        .agg(*measures, *partial_aggs)
        .withColumns(matches)
        .filter(shift == 0)
        .drop("_slice", "_shift")
    )


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
    slice_length: int = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Aggregate `measures` by key, time and `by` columns, and add the running `aggregates`.

    Running values include all of the key's rows with the same timestamp. A running maximum over
    the timestamps of one type of row is equivalent to an as-of join. The input is read twice, so
    materialize it first if it is expensive to compute.
    """
    slice_index = floor_div(col(time_col), slice_length)
    partial_aggs = [
        spec.combine(spec.value).alias(name) for name, spec in aggregates.items()
    ]
    per_slice = df.groupBy(*keys, slice_index.alias("_slice")).agg(*partial_aggs)
    per_timestamp = df.groupBy(*keys, time_col, *by).agg(*measures, *partial_aggs)

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: spec.combine(name).over(window) for name, spec in aggregates.items()
        }

    # Seed each slice with one extra row holding the aggregate of all preceding slices.
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_over = per_slice.withColumns(
        aggregate_over(key_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        per_timestamp.withColumn("_slice", slice_index)
        .unionByName(carry_over, allowMissingColumns=True)
        .withColumns(aggregate_over(_slice_window(keys, time_col)))
        .filter(isnotnull(time_col))
        .drop("_slice")
    )


def aggregate_intervals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: RunningAggregate,
    measures: Mapping[str, Column],
    *,
    slice_length: int = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Return one row per key and interval, with its `start`, last timestamp and additive measures.

    An interval lasts while the running minimum or maximum `start` is unchanged; rows before its
    first non-null value are dropped. The input is read once. Only partial intervals at slice
    boundaries are shuffled by key alone, since those inside a slice are already complete.
    """
    merge_aggs = [
        F.max(time_col).alias(time_col),
        *(F.sum(name).alias(name) for name in measures),
    ]
    start_agg = start.combine("start")
    running_window = _slice_window(keys, time_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interior_slice = when(
        start_agg.over(running_window) != start_agg.over(full_window), col("_slice")
    )
    measure_aggs = [measure.alias(name) for name, measure in measures.items()]
    partial_intervals = (
        df.groupBy(*keys, time_col)
        .agg(start.combine(start.value).alias("start"), *measure_aggs)
        .withColumn("_slice", floor_div(col(time_col), slice_length))
        .withColumns(
            {"start": start_agg.over(running_window), "_inside": interior_slice}
        )
        .groupBy(*keys, "_slice", "_inside", "start")
        .agg(*merge_aggs)
    )
    return (
        partial_intervals.withColumn(
            "start",
            start_agg.over(Window.partitionBy(*keys, "_inside").orderBy(time_col)),
        )
        .filter(isnotnull("start"))
        .groupBy(*keys, "_inside", "start")
        .agg(*merge_aggs)
        .drop("_inside")
    )


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[str],
    *,
    slice_length: int = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Return the distinct (keys, time, ties) rows, each with a `next` struct.

    `next` holds the following row's time and tie-breaker columns, and is null for a key's last row.
    """
    order_by = [time_col, *ties]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    next_row = lead(struct(*order_by))
    window_cols = {
        "next": next_row.over(slice_window),
        "_opens": lag(time_col).over(slice_window).isNull(),
    }
    sliced = (
        df.select(*keys, *order_by)
        .distinct()
        .withColumn("_slice", floor_div(col(time_col), slice_length))
        .withColumns(window_cols)
        .withColumn("_closes", col("next").isNull())
        .drop("_slice")
    )
    slice_end_rows = (
        sliced.filter(col("_opens") | col("_closes"))
        .withColumn("next", next_row.over(Window.partitionBy(*keys).orderBy(*order_by)))
        .filter("_closes")
    )
    return (
        sliced.filter(~col("_closes"))
        .unionByName(slice_end_rows)
        .drop("_opens", "_closes")
    )


def compute_funnel_depth(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_col: str,
    num_steps: int,
    *,
    slice_length: int = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Return `reached` per key: how many of funnel steps 1 to `num_steps` it completed in order.

    Steps may share a timestamp. Each slice's summary records, for every step, the first step of the
    longest in-order sequence that ends there. A key's summaries are then collected and folded in
    time order, so each key should span a bounded period, such as a day.
    """
    step_numbers = range(1, num_steps + 1)
    step_rows = df.select(*keys, time_col, step_col).distinct()
    step_rows = step_rows.withColumn("_slice", floor_div(col(time_col), slice_length))
    running_window = Window.partitionBy(*keys, "_slice").orderBy(time_col, step_col)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for step in step_numbers:
        start_step = lit(step)
        if step > 1:
            start_step = coalesce(
                F.min(f"_begin{step - 1}").over(running_window), start_step
            )
        step_rows = step_rows.withColumn(
            f"_begin{step}", when(col(step_col) == step, start_step)
        )
    start_steps = array(*(F.min(f"_begin{step}") for step in step_numbers))
    summaries = step_rows.groupBy(*keys, "_slice").agg(start_steps.alias("begins"))

    def update_depth(depth: Column, summary: Column) -> Column:
        reachable_steps = (
            when(summary["begins"][n - 1] <= depth + 1, n) for n in step_numbers
        )
        return greatest(depth, *reachable_steps)

    sorted_summaries = sort_array(collect_list(struct("_slice", "begins")))
    return summaries.groupBy(*keys).agg(
        aggregate(sorted_summaries, lit(0), update_depth).alias("reached")
    )
