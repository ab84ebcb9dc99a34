"""Segment users by their distribution of actions with k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from eventlens.concurrency import run_concurrently
from eventlens.functions.events import count_events_named, has_event_name, all_not_null
from eventlens.sources.sinks import write_table
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import ADD_TO_CART, HOME_CLICKS, SEARCH, USER_COL, VIEW_ITEM

ACTIONS = (*HOME_CLICKS, SEARCH, VIEW_ITEM, ADD_TO_CART)
CENTROIDS_TABLE = "segment_centres"

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def compute_action_shares(events: DataFrame) -> DataFrame:
    """Return each user's action count (`events`) and array of per-action shares (`mix`)."""
    shares = [count_events_named(action) / count("*") for action in ACTIONS]
    actions_by_user = events.filter(
        has_event_name(*ACTIONS) & all_not_null(USER_COL)
    ).groupBy(USER_COL)
    return actions_by_user.agg(count("*").alias("events"), array(*shares).alias("mix"))


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("mix"))


def _assign_segments(users: DataFrame, **kmeans_params: float) -> DataFrame:
    """Fit k-means on the distinct `mix` vectors, weighted by user count, and assign segments.

    Low-activity users often have identical vectors, so deduplicating shrinks the training set.
    """
    train_df = _with_features(materialize(users.groupBy("mix").count(), "mixes"))
    if train_df.count() < 2:
        return users.withColumn("segment", lit(0))

    def fit_with_seed(seed: int) -> KMeansModel:
        return KMeans(
            seed=seed, predictionCol="segment", weightCol="count", **kmeans_params
        ).fit(train_df)

    models = run_concurrently(users.sparkSession, fit_with_seed, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_features(users))


def cluster_user_behaviour(
    events: DataFrame,
    root: str,
    segments: int = 4,
    *,
    tolerance: float = 1e-3,
    max_iterations: int = 1000,
) -> DataFrame:
    """Assign each user a `segment`, and write the segment centroids and sizes.

    K-means stops when no centroid moves by more than `tolerance`, or after `max_iterations`.
    """
    action_shares = materialize(compute_action_shares(events), "users")
    users = _assign_segments(
        action_shares, k=segments, tol=tolerance, maxIter=max_iterations
    )
    centroid_cols = [
        avg(col("mix")[index]).alias(action) for index, action in enumerate(ACTIONS)
    ]
    write_table(
        users.groupBy("segment").agg(count("*").alias("users"), *centroid_cols),
        root,
        CENTROIDS_TABLE,
    )
    return users.select(USER_COL, "events", "segment")
