"""Orders, conversion and revenue over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
)

from eventlens.functions.dates import REPORT_ZONE, event_day, week_start
from eventlens.functions.events import (
    conversion_rate,
    count_events_named,
    has_event_name,
    order_amount,
    all_not_null,
    purchase_measures,
    sum_columns,
)
from eventlens.functions.numbers import zero_if_null, sum_if
from eventlens.functions.params import amount
from eventlens.operators.baselines import (
    group_total,
    share_within_group,
    previous_week_value,
)
from eventlens.operators.ordering import nearest_rank, select_order_statistics
from eventlens.operators.projection import with_column_no_pushdown
from eventlens.sources.window import TRAILING_DAYS
from eventlens.vocabulary import (
    ADD_TO_CART,
    PURCHASE,
    SEARCH,
    SESSION_START,
    TIMESTAMP_COL,
    USER_COL,
)

COMPARED_ZONES = (
    "UTC",
    "Asia/Taipei",
    "Asia/Kathmandu",
    "Europe/Berlin",
    "America/New_York",
)
ORDER_PERCENTILES = (25, 50, 90, 99)


def daily_platform_scorecard(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Aggregate traffic, shopping actions, buyers and revenue per local day and platform.

    Pre-aggregating by user yields both distinct counts with a single large shuffle.
    """
    event_by_metric = {
        "sessions": SESSION_START,
        "searches": SEARCH,
        "carts": ADD_TO_CART,
        "orders": PURCHASE,
    }
    valid_df = events.filter(all_not_null(TIMESTAMP_COL)).withColumn(
        "amount", order_amount()
    )
    user_totals = valid_df.groupBy(
        event_day(zone).alias("date"), "platform", USER_COL
    ).agg(
        *(
            count_events_named(name).alias(metric)
            for metric, name in event_by_metric.items()
        ),
        F.sum("amount").alias("revenue"),
        count("amount").alias("amounts"),
    )
    return user_totals.groupBy("date", "platform").agg(
        count(USER_COL).alias("users"),
        count_if(all_not_null(USER_COL) & (col("orders") > 0)).alias("buyers"),
        *sum_columns(*event_by_metric),
        zero_if_null(F.sum("revenue")).alias("revenue"),
        try_divide(F.sum("orders"), F.sum("sessions")).alias("conversion_rate"),
        try_divide(F.sum("revenue"), F.sum("amounts")).alias("average_order"),
    )


def weekly_purchases(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Aggregate purchase metrics per local week and platform, compared with the previous calendar week."""
    growth = try_divide(col("orders") - col("previous_orders"), "previous_orders")
    return (
        events.filter(
            has_event_name(SESSION_START, PURCHASE)
            & all_not_null(TIMESTAMP_COL, "platform")
        )
        .groupBy(week_start(event_day(zone)).alias("week_start"), "platform")
        .agg(*purchase_measures())
        .withColumn("conversion_rate", conversion_rate())
        .withColumns(
            {
                f"previous_{m}": previous_week_value(m, ["platform"])
                for m in ("orders", "revenue")
            }
        )
        .withColumn("orders_growth", growth)
    )


def rolling_purchase_trend(events: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Compute purchase totals over the trailing window ending on each shard date."""
    date_window = Window.orderBy(unix_date("shard_date"))
    trailing_window = date_window.rangeBetween(-days, Window.currentRow)
    shard_totals = events.groupBy("shard_date").agg(*purchase_measures())
    sessions, orders, revenue = (
        F.sum(m).over(trailing_window) for m in ("sessions", "orders", "revenue")
    )
    return shard_totals.select(
        "shard_date",
        count("*").over(trailing_window).alias("shards"),
        sessions.alias("sessions"),
        orders.alias("orders"),
        try_divide(orders, sessions).alias("conversion_rate"),
        revenue.alias("revenue"),
        F.sum("revenue").over(date_window).alias("revenue_to_date"),
    )


def daily_purchases_by_zone(
    events: DataFrame, zones: Sequence[str] = COMPARED_ZONES
) -> DataFrame:
    """Aggregate sessions, orders and revenue per local day in each of the given time zones."""
    local_dates = [
        struct(lit(z).alias("time_zone"), event_day(z).alias("date")) for z in zones
    ]
    return (
        events.filter(
            has_event_name(SESSION_START, PURCHASE) & all_not_null(TIMESTAMP_COL)
        )
        .select(
            "event_name",
            order_amount().alias("amount"),
            array(*local_dates).alias("days"),
        )
        .select("event_name", "amount", inline("days"))
        .groupBy("time_zone", "date")
        .agg(
            count_events_named(SESSION_START).alias("sessions"),
            count_events_named(PURCHASE).alias("orders"),
            zero_if_null(F.sum("amount")).alias("revenue"),
        )
    )


def purchases_with_amount(events: DataFrame) -> DataFrame:
    """Return purchase events with a non-null `amount` column."""
    return with_column_no_pushdown(
        events.filter(has_event_name(PURCHASE)), "amount", amount()
    ).filter(all_not_null("amount"))


def order_value_percentiles(
    events: DataFrame, percentiles: Sequence[int] = ORDER_PERCENTILES
) -> DataFrame:
    """Compute min, max and exact nearest-rank percentiles of order amounts per shard week and platform."""
    positions = {
        "lowest": lambda size: lit(1),
        **{f"p{percent}": nearest_rank(percent) for percent in percentiles},
        "highest": lambda size: size,
    }
    orders = purchases_with_amount(events).withColumn(
        "week_start", week_start("shard_date")
    )
    stats_df = select_order_statistics(
        orders, ["week_start", "platform"], "amount", positions
    )
    return stats_df.withColumnRenamed("size", "orders")


def explain_conversion_change(events: DataFrame) -> DataFrame:
    """Decompose the week-over-week conversion change into per-platform mix and rate effects.

    The mix effect is the change in the platform's session share times its previous conversion
    rate; the rate effect is the remainder. Weeks are based on `shard_date`.
    """
    weekly_df = (
        events.filter(has_event_name(SESSION_START, PURCHASE))
        .groupBy(week_start("shard_date").alias("week_start"), "platform")
        .agg(*purchase_measures())
        .filter(col("sessions") > 0)
        .withColumn("share", share_within_group("sessions", ["week_start"]))
        .withColumn("rate", conversion_rate())
    )
    # Each week is the "after" period of its own comparison and the "before" period of the next week's.
    day_offsets = {"before": 7, "after": 0}
    exploded_df = weekly_df.withColumn(
        "shift", explode(lit(list(day_offsets.values())))
    )
    agg_exprs = {
        f"{metric}_{period}": sum_if(col("shift") == offset, metric)
        for metric in ("share", "rate")
        for period, offset in day_offsets.items()
    }
    comparison_df = exploded_df.groupBy(
        date_add("week_start", "shift").alias("week_start"), "platform"
    ).agg(*(expr.alias(name) for name, expr in agg_exprs.items()))

    share_before, share_after, rate_before, rate_after = map(col, agg_exprs)
    min_total_share = least(
        *(group_total(f"share_{period}", ["week_start"]) for period in day_offsets)
    )
    return (
        comparison_df.withColumn("traffic", min_total_share)
        .filter(col("traffic") > 0)
        .drop("traffic")
        .withColumn("mix_effect", (share_after - share_before) * rate_before)
        .withColumn("rate_effect", share_after * (rate_after - rate_before))
    )
