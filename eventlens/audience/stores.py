"""Banner audience overlap between stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
)

from eventlens.functions.events import all_not_null
from eventlens.operators.baselines import group_baseline
from eventlens.operators.rules import RuleMatcher
from eventlens.reports.activity import build_activity
from eventlens.reports.banners import banner_clicks, with_store
from eventlens.vocabulary import USER_COL


def store_audience_overlap(events: DataFrame, rules: RuleMatcher) -> DataFrame:
    """Compute the shared banner-clicking users and Jaccard index for each pair of stores.

    Users are first aggregated by their set of stores, whose size is bounded by the rule list. Only
    those few distinct sets are exploded into store pairs, rather than every user row.
    """
    clicks = with_store(
        banner_clicks(build_activity(events)).filter(all_not_null(USER_COL)), rules
    )
    store_sets = (
        clicks.groupBy(USER_COL)
        .agg(sort_array(collect_set("store")).alias("stores"))
        .groupBy("stores")
        .agg(count("*").alias("users"))
    )
    # Add the set of all stores with a zero user count so that pairs with no overlap still appear.
    all_stores = store_sets.select(explode("stores").alias("store")).agg(
        sort_array(collect_set("store")).alias("stores"), lit(0).alias("users")
    )
    stores_from_index = F.slice("stores", col("index") + 1, array_size("stores"))
    pair_counts = (
        store_sets.unionByName(all_stores)
        .select("*", posexplode("stores").alias("index", "store_a"))
        .select("store_a", explode(stores_from_index).alias("store_b"), "users")
        .groupBy("store_a", "store_b")
        .agg(F.sum("users").alias("shared_users"))
    )
    is_self_pair = col("store_a") == col("store_b")
    audience_sizes = [
        group_baseline("shared_users", is_self_pair, [f"store_{side}"]).alias(
            f"users_{side}"
        )
        for side in "ab"
    ]
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return (
        pair_counts.select("store_a", "store_b", *audience_sizes, "shared_users")
        .filter(~is_self_pair)
        .withColumn("jaccard", col("shared_users") / union_size)
    )
