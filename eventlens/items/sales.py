"""Item sales metrics, ranked by revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from eventlens.functions.events import (
    count_events_named,
    has_event_name,
    all_not_null,
    revenue,
)
from eventlens.functions.params import item_id
from eventlens.operators.ordering import with_cumulative_share, with_row_number
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import (
    ADD_TO_CART,
    PRODUCT_CLICK,
    PURCHASE,
    USER_COL,
    VIEW_ITEM,
)

EVENT_BY_METRIC = {
    "home_clicks": PRODUCT_CLICK,
    "views": VIEW_ITEM,
    "carts": ADD_TO_CART,
    "orders": PURCHASE,
}


def item_sales(events: DataFrame) -> DataFrame:
    """Aggregate clicks, views, carts, orders, buyers and revenue per item, and rank by revenue.

    `rank` orders by revenue rounded to cents, then by item ID. `cumulative_share` is the running
    share of total ranked revenue. Events without an item ID form one row where both are null.
    """
    buyers = count_distinct(when(has_event_name(PURCHASE), col(USER_COL)))
    by_item = events.filter(has_event_name(*EVENT_BY_METRIC.values())).groupBy(
        item_id().alias("item_id")
    )
    count_exprs = [
        count_events_named(event_name).alias(metric)
        for metric, event_name in EVENT_BY_METRIC.items()
    ]
    sales = by_item.agg(
        *count_exprs, buyers.alias("buyers"), revenue().alias("revenue")
    )
    sales = materialize(sales, "items")
    order_by = [F.round("revenue", 2).desc(), "item_id"]
    ranked = with_row_number(sales.filter(all_not_null("item_id")), order_by, "rank")
    shares = with_cumulative_share(ranked, "rank", "revenue", "cumulative_share")
    return shares.unionByName(
        sales.filter(~all_not_null("item_id")), allowMissingColumns=True
    )
