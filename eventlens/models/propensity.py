"""Predict each user's probability of making a purchase in the next week."""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    exp,
    lit,
    log1p,
    when,
)

from eventlens.functions.events import count_events_named, all_not_null
from eventlens.functions.numbers import sum_if
from eventlens.sources.sinks import write_table
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import (
    ADD_TO_CART,
    BEGIN_CHECK,
    PURCHASE,
    SESSION_START,
    USER_COL,
    VIEW_ITEM,
)

SCORES_TABLE = "purchase_propensity"

HORIZON_DAYS = 7
FEATURE_EVENTS = (SESSION_START, VIEW_ITEM, ADD_TO_CART, BEGIN_CHECK, PURCHASE)

# Counts decay exponentially, so features are comparable across histories of different lengths.
HALF_LIFE_DAYS = 14
REGULARIZATION = 0.003


def _features(as_of: date) -> Column:
    """Aggregate a user's per-shard event counts into a point-in-time feature array for `as_of`."""
    age_days = date_diff(lit(as_of), "shard_date")
    is_observed = age_days >= 0
    decay = exp(age_days * (-math.log(2) / HALF_LIFE_DAYS))
    features = [
        sum_if(is_observed, decay * col(event_name)) for event_name in FEATURE_EVENTS
    ]
    features += [
        sum_if(is_observed, decay),
        F.min(when(is_observed, age_days)),
        F.max(when(is_observed, age_days)),
    ]
    return when(bool_or(is_observed), array(*map(log1p, features)))


def purchase_propensity(history: DataFrame, as_of: date) -> DataFrame:
    """Return each user's `past_orders` and purchase `probability` for the week after `as_of`.

    Train a logistic regression on features from one week before `as_of`, labelled by purchases in
    the final week of history, then score the features computed at `as_of`.
    """
    train_cutoff = as_of - timedelta(days=HORIZON_DAYS)
    user_shards = history.filter(all_not_null(USER_COL)).groupBy(USER_COL, "shard_date")
    user_shards = user_shards.agg(
        *(
            count_events_named(event_name).alias(event_name)
            for event_name in FEATURE_EVENTS
        )
    )
    has_purchased = bool_or((col("shard_date") > train_cutoff) & (col(PURCHASE) > 0))
    users = user_shards.groupBy(USER_COL).agg(
        F.sum(PURCHASE).alias("past_orders"),
        _features(train_cutoff).alias("then"),
        _features(as_of).alias("now"),
        has_purchased.cast("double").alias("label"),
    )
    users = materialize(users, "propensity")

    train_df = users.filter(all_not_null("then")).withColumn(
        "features", array_to_vector("then")
    )
    num_examples, num_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if not 0 < num_positives < num_examples:
        base_rate = (num_positives + 1) / (num_examples + 2)
        return users.select(
            USER_COL, "past_orders", lit(base_rate).alias("probability")
        )

    model = LogisticRegression(regParam=REGULARIZATION).fit(train_df)
    predictions = model.transform(users.withColumn("features", array_to_vector("now")))
    purchase_probability = vector_to_array("probability")[1]
    return predictions.select(
        USER_COL, "past_orders", purchase_probability.alias("probability")
    )


def write_purchase_propensity(events: DataFrame, root: str, as_of: date) -> DataFrame:
    """Score users from the shards up to and including `as_of`, and overwrite the scores table."""
    history = events.filter(col("shard_date") <= as_of)
    return write_table(purchase_propensity(history, as_of), root, SCORES_TABLE)
