"""Forecast next week's daily sessions and orders."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from eventlens.functions.events import has_event_name
from eventlens.vocabulary import MAIN_PLATFORMS, PURCHASE, SESSION_START

MEASURE_EVENTS = {"sessions": SESSION_START, "orders": PURCHASE}

# Length of the trailing window used to estimate the current level.
LEVEL_WINDOW_DAYS = 21


def forecast_daily_sessions(
    history: DataFrame,
    as_of: date,
    days: int = 7,
    platforms: Sequence[str] = MAIN_PLATFORMS,
) -> DataFrame:
    """Forecast sessions and orders per platform for the `days` daily shards after `as_of`.

    Each forecast is the baseline volume for its weekday times the current level, which is the
    ratio of recent volumes to their baselines. Both are medians, so the forecast is robust to
    campaign spikes and outages.
    """
    platform_counts = [
        struct(
            lit(platform).alias("platform"),
            *(
                count_if(
                    has_event_name(event_name) & (col("platform") == platform)
                ).alias(measure)
                for measure, event_name in MEASURE_EVENTS.items()
            ),
        )
        for platform in platforms
    ]
    actuals_df = history.groupBy("shard_date").agg(
        array(*platform_counts).alias("series")
    )
    future_df = history.sparkSession.range(1, days + 1, numPartitions=1).select(
        date_add(lit(as_of), col("id").cast("int")).alias("shard_date"),
        explode(lit(list(platforms))).alias("platform"),
    )
    daily_df = actuals_df.select("shard_date", inline("series"))
    daily_df = daily_df.unionByName(future_df, allowMissingColumns=True)

    platform_window = Window.partitionBy("platform")
    weekday_window = Window.partitionBy("platform", weekday("shard_date"))
    is_recent = col("shard_date") > as_of - timedelta(days=LEVEL_WINDOW_DAYS)
    baselines, forecasts = {}, []
    for measure in MEASURE_EVENTS:
        baseline_col = f"typical_{measure}"
        median = F.median(measure)
        baselines[baseline_col] = coalesce(
            median.over(weekday_window), median.over(platform_window), lit(0.0)
        )
        level = F.median(when(is_recent, try_divide(measure, baseline_col))).over(
            platform_window
        )
        forecasts.append((col(baseline_col) * coalesce(level, lit(1.0))).alias(measure))
    forecast_df = daily_df.withColumns(baselines).select(
        "shard_date", "platform", *forecasts
    )
    return forecast_df.filter(col("shard_date") > as_of)
