"""Single-pass approximate quantiles and heavy hitters with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    json_tuple,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
)

from eventlens.functions.events import sum_columns
from eventlens.operators.rules import RuleMatcher
from eventlens.reports.activity import build_activity
from eventlens.reports.banners import (
    TOPIC_STORE_KEY,
    banner_clicks,
    with_store,
    with_topic,
)
from eventlens.trends.purchases import purchases_with_amount

PERCENTILES = (5, 25, 50, 75, 95, 99)

# A quantile's rank error is at most the order count divided by this value.
QUANTILE_ACCURACY = 10_000

# At this sketch size, the count error is at most 0.03% of total clicks.
MAX_TRACKED_PAIRS = 10_000

# Number of intermediate buckets that per-task sketches are merged into before the final merge.
MERGE_BUCKETS = 256


def approx_order_value_quantiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate order amount percentiles per platform."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("amount", fractions, QUANTILE_ACCURACY)
    amount_by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        purchases_with_amount(events)
        .groupBy("platform")
        .agg(count("*").alias("orders"), quantiles.alias("quantiles"))
        .select("*", explode(amount_by_percentile).alias("percentile", "amount"))
        .select("platform", "percentile", "orders", "amount")
    )


def approx_frequent_banners(
    events: DataFrame,
    rules: RuleMatcher,
    min_share: float = 0.0025,
    max_tracked: int = MAX_TRACKED_PAIRS,
) -> DataFrame:
    """Return (topic, store) pairs estimated to have at least `min_share` of all banner clicks.

    The frequent-items sketch evicts rare pairs, so one-off topics do not increase memory usage.
    """
    clicks = with_store(with_topic(banner_clicks(build_activity(events))), rules)
    bucket = spark_partition_id() % MERGE_BUCKETS
    clicks = clicks.select(
        to_json(struct(*TOPIC_STORE_KEY)).alias("pair"), bucket.alias("lane")
    )
    sketch_size = lit(max_tracked)
    partial_sketches = clicks.groupBy("lane").agg(
        call_function("approx_top_k_accumulate", col("pair"), sketch_size).alias(
            "sketch"
        ),
        count("*").alias("total_clicks"),
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
        *sum_columns("total_clicks"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), sketch_size)
    return (
        merged.select(inline(estimates).alias("pair", "clicks"), "total_clicks")
        .filter(col("clicks") >= min_share * col("total_clicks"))
        .select(
            json_tuple("pair", *TOPIC_STORE_KEY).alias(*TOPIC_STORE_KEY),
            "clicks",
            "total_clicks",
        )
    )
