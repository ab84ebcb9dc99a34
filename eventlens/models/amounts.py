"""Estimate an order's value without using its own logged amount."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from eventlens.functions.events import count_events_named, has_event_name, all_not_null
from eventlens.functions.params import amount, item_id, param
from eventlens.operators.joins import join_skewed
from eventlens.operators.ordering import compute_exact_medians
from eventlens.operators.projection import with_column_no_pushdown
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import (
    ADD_TO_CART,
    PURCHASE,
    TIMESTAMP_COL,
    USER_COL,
    VIEW_ITEM,
)

PRICED_EVENTS = (VIEW_ITEM, ADD_TO_CART, PURCHASE)
MAX_DOUBLE = sys.float_info.max


def _quantity() -> Column:
    return greatest(param("quantity", "int_value"), lit(1))


def _count_price_observations(history: DataFrame) -> DataFrame:
    """Count all priced events (`seen`) and purchases (`paid`) per item and unit price."""
    price = amount() / when(has_event_name(PURCHASE), _quantity()).otherwise(1)
    return (
        with_column_no_pushdown(
            history.filter(has_event_name(*PRICED_EVENTS)), "price", price
        )
        .filter(col("price").between(sys.float_info.min, MAX_DOUBLE))
        .groupBy(item_id().alias("item_id"), "price")
        .agg(count("*").alias("seen"), count_events_named(PURCHASE).alias("paid"))
    )


def _infer_list_prices(price_counts: DataFrame) -> DataFrame:
    """Return each item's most frequent unit price. Views cover many items with no purchases yet."""
    modal_price = max_by("price", struct("seen", "price"))
    return (
        price_counts.filter(all_not_null("item_id"))
        .groupBy("item_id")
        .agg(modal_price.alias("list_price"))
    )


def _median_price_and_paid_ratio(price_counts: DataFrame) -> tuple[float, float]:
    """Return the median unit price paid and the median ratio of paid price to list price."""
    paid_prices = price_counts.filter(col("paid") > 0)
    metrics_df = (
        join_skewed(paid_prices, _infer_list_prices(price_counts), ["item_id"], "left")
        .withColumn("share", col("price") / col("list_price"))
        .unpivot("paid", ["price", "share"], "figure", "value")
    )
    medians = dict(
        compute_exact_medians(metrics_df, ["figure"], "value", weight="paid")
        .drop("size")
        .collect()
    )
    return medians.get("price", 0.0), medians.get("share", 1.0)


def estimate_order_amounts(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return each purchase in `events` with its logged `amount` and an `estimate` of that amount.

    The estimate is quantity times the item's list price times the median paid-to-list price ratio.
    For unknown items it falls back to quantity times the median unit price paid.
    """
    price_counts = materialize(_count_price_observations(history), "prices")
    median_price, median_paid_ratio = _median_price_and_paid_ratio(price_counts)
    unit_price = coalesce(col("list_price") * median_paid_ratio, lit(median_price))
    estimate = least(unit_price * col("quantity"), lit(MAX_DOUBLE))
    orders = events.filter(has_event_name(PURCHASE)).withColumns(
        {"amount": amount(), "item_id": item_id(), "quantity": _quantity()}
    )
    priced_orders = join_skewed(
        orders, _infer_list_prices(price_counts), ["item_id"], "left"
    )
    return priced_orders.select(
        "shard_date", TIMESTAMP_COL, USER_COL, "amount", estimate.alias("estimate")
    )
