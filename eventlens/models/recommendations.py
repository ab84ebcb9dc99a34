"""Recommend banner topics to each user.

Users are modelled as a mixture of latent groups, each with its own topic distribution, fitted by
expectation maximisation (EM). Groups are initialised from the most clicked topics. Cost is linear
in the number of clicks: there are no pairwise user or topic comparisons, and no user is scored
against every topic.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    posexplode,
    sequence,
    transform,
    zip_with,
)

from eventlens.functions.events import all_not_null
from eventlens.operators.joins import join_skewed
from eventlens.operators.ordering import with_row_number
from eventlens.operators.ranking import top_k, top_k_per_group
from eventlens.reports.activity import build_activity
from eventlens.reports.banners import banner_clicks, with_topic
from eventlens.sources.workspace import ScratchTable, materialize
from eventlens.vocabulary import USER_COL


def _weighted_sum(vector_col: str, groups: int) -> Column:
    sum_exprs = ", ".join(
        f"sum({vector_col}[{group}] * weight)" for group in range(groups)
    )
    return expr(f"array({sum_exprs})")


def _build_user_topic_clicks(history: DataFrame, user_weight: float) -> DataFrame:
    """Return distinct (user, topic) clicks with the user's `topics` count and a click `weight`."""
    clicks = with_topic(banner_clicks(build_activity(history))).filter(
        all_not_null(USER_COL)
    )
    user_topics = clicks.select(USER_COL, "topic").distinct()
    topic_counts = user_topics.groupBy(USER_COL).agg(count("*").alias("topics"))
    weight = user_weight / (user_weight + col("topics") - 1)
    return join_skewed(user_topics, topic_counts, [USER_COL]).withColumn(
        "weight", weight
    )


def _init_memberships(clicks: DataFrame, groups: int) -> DataFrame:
    """Initialise each user's membership uniformly over the seed topics they clicked."""
    seed_topics = top_k(
        clicks.groupBy("topic").count(), "count", groups, ties=["topic"]
    )
    seed_clicks_by_user = join_skewed(clicks, seed_topics, ["topic"]).groupBy(USER_COL)
    membership = transform(
        sequence(lit(1), lit(groups)),
        lambda rank: array_contains("ranks", rank).cast("double") / array_size("ranks"),
    )
    user_seed_ranks = seed_clicks_by_user.agg(collect_set("rank").alias("ranks"))
    return user_seed_ranks.select(USER_COL, membership.alias("membership"))


def _estimate_topic_profiles(
    clicks: DataFrame, memberships: DataFrame, groups: int, prior_per_click: float
) -> DataFrame:
    """M-step: compute each topic's `mass` per group as weighted clicks plus its prior share."""
    clicks_by_topic = join_skewed(clicks, memberships, [USER_COL], "left").groupBy(
        "topic"
    )
    click_mass = _weighted_sum("membership", groups).alias("mass")
    prior = col("users") * prior_per_click
    smoothed_mass = transform("mass", lambda mass: coalesce(mass, lit(0.0)) + prior)
    return clicks_by_topic.agg(click_mass, count("*").alias("users")).select(
        "topic", smoothed_mass.alias("mass")
    )


def _estimate_memberships(
    clicks: DataFrame, profiles: DataFrame, groups: int
) -> DataFrame:
    """E-step: compute each user's posterior group `membership` and click `log_likelihood`."""
    group_masses = (
        profiles.withColumn("weight", lit(1))
        .agg(_weighted_sum("mass", groups))
        .first()[0]
    )
    log_masses = lit([math.log(mass) for mass in group_masses])
    topic_log_probs = zip_with(
        "mass", log_masses, lambda mass, log_mass: log(mass) - log_mass
    )
    log_joint = zip_with(
        _weighted_sum("evidence", groups),
        log_masses,
        lambda log_prob, log_mass: log_prob + log_mass,
    )
    return (
        join_skewed(
            clicks,
            profiles.select("topic", topic_log_probs.alias("evidence")),
            ["topic"],
        )
        .groupBy(USER_COL)
        .agg(log_joint.alias("fit"))
        .withColumn("best", array_max("fit"))
        .withColumn("odds", transform("fit", lambda x: exp(x - col("best"))))
        .withColumn("total", aggregate("odds", lit(0.0), lambda acc, x: acc + x))
        .select(
            USER_COL,
            transform("odds", lambda odds: odds / col("total")).alias("membership"),
            (col("best") + log(col("total") / sum(group_masses))).alias(
                "log_likelihood"
            ),
        )
    )


def _fit_mixture_model(
    clicks: DataFrame, groups: int, prior_per_click: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Run EM until convergence and return the topic profiles and user memberships."""
    membership_table = ScratchTable(_init_memberships(clicks, groups), "memberships")
    log_likelihood = -math.inf
    while True:
        with membership_table as memberships:
            profiles = _estimate_topic_profiles(
                clicks, memberships, groups, prior_per_click
            )
            profile_table = ScratchTable(profiles, "topic-profiles")
        membership_table = ScratchTable(
            _estimate_memberships(clicks, profile_table.rows, groups), "memberships"
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = membership_table.rows.agg(F.sum("log_likelihood")).first()[0]
        if log_likelihood - prev_log_likelihood <= tolerance * max(
            abs(log_likelihood), 1
        ):
            return profile_table.rows, membership_table.rows
        profile_table.drop()


def _top_unclicked_topics(
    clicks: DataFrame, user_groups: DataFrame, ranked_topics: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` topics in each user's group ranking that the user has not clicked.

    Each result is either in the top `k` or at most `k` positions after a clicked topic, so only
    those positions are candidates, regardless of how many topics the user has clicked.
    """
    clicked = join_skewed(
        join_skewed(clicks, user_groups, [USER_COL]), ranked_topics, ["group", "topic"]
    )
    clicked = clicked.filter(col("place") <= col("topics") + k).select(
        USER_COL, "group", "place"
    )
    candidates = (
        clicked.unionByName(user_groups.withColumn("place", lit(0)))
        .withColumn("offset", explode(sequence(lit(0), lit(k))))
        .groupBy(USER_COL, "group", (col("place") + col("offset")).alias("place"))
        .agg(F.min("offset").alias("offset"))
        .filter(col("offset") > 0)
        .withColumn("priority", -col("place"))
    )
    top_candidates = top_k_per_group(candidates, [USER_COL], "priority", k, ties=())
    recommendations = join_skewed(top_candidates, ranked_topics, ["group", "place"])
    return recommendations.select(USER_COL, col("rank").cast("int"), "topic")


def recommend_banner_topics(
    history: DataFrame,
    k: int = 5,
    *,
    groups: int = 32,
    tolerance: float = 1e-3,
    prior_clicks: float = 300.0,
    user_weight: float = 50.0,
) -> DataFrame:
    """For each user who clicked a banner, recommend their group's top `k` unclicked topics.

    `groups` is the number of mixture components. EM stops when the relative improvement in
    log-likelihood is at most `tolerance`. Each group is smoothed with `prior_clicks` pseudo-counts
    that follow the global topic distribution, which regularises small groups. Clicks are
    down-weighted as a user's topic count grows, with the total approaching `user_weight`, so that
    high-volume IDs such as kiosks do not dominate the fit.
    """
    clicks = materialize(_build_user_topic_clicks(history, user_weight), "user-topics")
    num_clicks = clicks.count()
    if not num_clicks:
        return clicks.select(USER_COL, lit(1).alias("rank"), "topic")

    profiles, memberships = _fit_mixture_model(
        clicks, groups, prior_clicks / num_clicks, tolerance
    )
    best_group = (array_position("membership", array_max("membership")) - 1).cast("int")
    user_groups = memberships.select(USER_COL, best_group.alias("group"))
    group_topics = profiles.select("topic", posexplode("mass").alias("group", "mass"))
    ranked_topics = with_row_number(
        group_topics, [desc("mass"), "topic"], "place", by=["group"]
    )
    return _top_unclicked_topics(clicks, user_groups, ranked_topics, k)
