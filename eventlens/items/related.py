"""Item-to-item similarity based on shared users.

Counting shared users requires a self-join on user, which explodes for heavy users such as kiosks
that view nearly every item. However, two items with at least N shared users still share one after
each excludes its N - 1 heaviest users. Candidate pairs are therefore generated from the remaining
users, and the heavy users are looked up for those pairs only. This is the prefix filter of
Chaudhuri et al. (2006); it has no false negatives and the counts are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from eventlens.functions.events import has_event_name, all_not_null
from eventlens.functions.params import item_id
from eventlens.operators.joins import join_skewed
from eventlens.operators.ranking import top_k_per_group
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import ADD_TO_CART, PURCHASE, USER_COL, VIEW_ITEM

# Approximate items per block in the self-join. Salting by block spreads heavy users across tasks.
BLOCK_ITEMS = 500


def _distinct_user_items(events: DataFrame) -> DataFrame:
    """Return distinct (user, item) pairs, with the user's distinct item count as `breadth`."""
    item_events = events.filter(
        has_event_name(VIEW_ITEM, ADD_TO_CART, PURCHASE) & all_not_null(USER_COL)
    )
    user_items = (
        item_events.select(USER_COL, item_id().alias("item"))
        .distinct()
        .filter(all_not_null("item"))
    )
    return join_skewed(
        user_items,
        user_items.groupBy(USER_COL).agg(count("*").alias("breadth")),
        [USER_COL],
    )


def _item_user_stats(user_items: DataFrame, min_shared_users: int) -> DataFrame:
    """Compute the user count and prefix cutoff for items with at least `min_shared_users` users.

    `busiest` holds the top `min_shared_users` - 1 users by breadth. `cut` is the (breadth, user)
    of the next user, which is the inclusive upper bound of the item's prefix.
    """
    top_users = top_k_per_group(
        user_items, ["item"], "breadth", min_shared_users, ties=[desc(USER_COL)]
    )
    sorted_users = sort_array(collect_list(struct("breadth", USER_COL)))
    cutoffs = top_users.groupBy("item").agg(
        F.slice(sorted_users[USER_COL], 2, min_shared_users).alias("busiest"),
        sorted_users[0].alias("cut"),
    )
    user_counts = user_items.groupBy("item").agg(count("*").alias("users"))
    return user_counts.filter(col("users") >= min_shared_users).join(cutoffs, "item")


def _candidate_pairs(user_items: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Count users in both prefixes for each (`item`, `other`) pair; `item` has the lower cutoff."""
    prefix_rows = join_skewed(user_items, item_stats.select("item", "cut"), ["item"])
    prefix_rows = prefix_rows.filter(struct("breadth", USER_COL) <= col("cut"))
    num_blocks = ceil(col("breadth") / BLOCK_ITEMS)
    sort_key = struct("cut", "item")
    hashed_block = pmod(xxhash64("item"), num_blocks).alias("block")
    all_blocks = explode(sequence(lit(0), num_blocks - 1)).alias("block")
    return (
        prefix_rows.select(USER_COL, hashed_block, sort_key.alias("one"))
        .join(
            prefix_rows.select(USER_COL, all_blocks, sort_key.alias("two")),
            [USER_COL, "block"],
        )
        .filter(col("one") < col("two"))
        .groupBy(col("one.item").alias("item"), col("two.item").alias("other"))
        .count()
    )


def related_items(
    events: DataFrame, k: int = 10, min_shared_users: int = 3
) -> DataFrame:
    """Return each item's top `k` similar items among those with at least `min_shared_users` in common.

    `jaccard` is the Jaccard similarity of the sets of users who viewed, carted or purchased the two
    items. Ties are broken by ascending item ID.
    """
    user_items = materialize(_distinct_user_items(events), "interests")
    item_stats = materialize(
        _item_user_stats(user_items, min_shared_users), "audiences"
    )

    # Any shared user not yet counted is above the lower cutoff, so is in that item's `busiest`.
    memberships = user_items.select(
        col("item").alias("other"), USER_COL, lit(True).alias("is_member")
    )
    candidates = join_skewed(
        _candidate_pairs(user_items, item_stats), item_stats.drop("cut"), ["item"]
    )
    candidates = candidates.withColumn(USER_COL, explode_outer("busiest"))
    pairs = (
        join_skewed(candidates, memberships, ["other", USER_COL], "left")
        .groupBy("item", "other", "users")
        .agg((F.max("count") + count("is_member")).alias("shared_users"))
        .filter(col("shared_users") >= min_shared_users)
    )

    other_user_counts = item_stats.select("item", "users").toDF("other", "other_users")
    symmetric_pairs = expr(
        "stack(2, item, other, users, other_users, other, item, other_users, users)"
        " AS (item_id, related_item_id, item_users, related_users)"
    )
    shared_users = col("shared_users")
    jaccard = shared_users / (col("item_users") + col("related_users") - shared_users)
    scored = join_skewed(pairs, other_user_counts, ["other"]).select(
        shared_users, symmetric_pairs
    )
    scored = scored.withColumn("jaccard", jaccard)
    return top_k_per_group(
        scored, ["item_id"], "jaccard", k, ties=["related_item_id"]
    ).select(
        "item_id",
        "rank",
        "related_item_id",
        shared_users,
        "item_users",
        "related_users",
        "jaccard",
    )
