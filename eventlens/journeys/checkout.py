"""Checkout funnel and cart abandonment analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    inline,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from eventlens.functions.dates import REPORT_ZONE, event_day
from eventlens.functions.events import has_event_name, all_not_null
from eventlens.functions.params import item_id
from eventlens.operators.timeline import compute_funnel_depth
from eventlens.vocabulary import (
    ADD_TO_CART,
    CHECKOUT_STEPS,
    PURCHASE,
    TIMESTAMP_COL,
    USER_COL,
)


def checkout_funnel(
    events: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS, zone: str = REPORT_ZONE
) -> DataFrame:
    """Count the journeys per platform that reach each funnel step without skipping any.

    A journey is one user's events on one platform and local day.
    """
    step_events = events.filter(
        has_event_name(*steps) & all_not_null(USER_COL, "platform", TIMESTAMP_COL)
    ).withColumns(
        {
            "date": event_day(zone),
            "step": array_position(lit(list(steps)), col("event_name")),
        }
    )
    journeys = compute_funnel_depth(
        step_events, [USER_COL, "platform", "date"], TIMESTAMP_COL, "step", len(steps)
    )
    stages = [
        struct(
            lit(step).alias("step"),
            lit(name).alias("event_name"),
            count_if(col("reached") >= step).alias("journeys"),
        )
        for step, name in enumerate(steps, start=1)
    ]
    previous_step_count = lag("journeys").over(
        Window.partitionBy("platform").orderBy("step")
    )
    return (
        journeys.groupBy("platform")
        .agg(array(*stages).alias("stages"))
        .filter(col("stages")[0]["journeys"] > 0)
        .select("platform", inline("stages"))
        .withColumn("step_rate", try_divide("journeys", previous_step_count))
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Count the users who added each item to a cart, and those who did not buy it afterwards."""
    user_items = (
        events.filter(
            has_event_name(ADD_TO_CART, PURCHASE)
            & all_not_null(USER_COL, TIMESTAMP_COL)
        )
        .withColumn("item_id", item_id())
        .filter(all_not_null("item_id"))
        .groupBy("item_id", USER_COL)
        .agg(
            F.max(when(has_event_name(ADD_TO_CART), col(TIMESTAMP_COL))).alias(
                "carted"
            ),
            F.max(when(has_event_name(PURCHASE), col(TIMESTAMP_COL))).alias("bought"),
        )
    )
    is_abandoned = isnull("bought") | (col("bought") < col("carted"))
    return (
        user_items.filter(all_not_null("carted"))
        .groupBy("item_id")
        .agg(
            count("*").alias("cart_users"),
            count_if(is_abandoned).alias("abandoning_users"),
        )
        .withColumn("abandonment_rate", col("abandoning_users") / col("cart_users"))
    )
