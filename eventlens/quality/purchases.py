"""Measure the impact of duplicate orders and session scope on the purchase report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnull,
    max_by,
    struct,
    try_divide,
    when,
)

from eventlens.functions.dates import REPORT_ZONE, event_day
from eventlens.functions.events import has_event_name, all_not_null
from eventlens.functions.numbers import zero_if_null, sum_if
from eventlens.functions.params import amount, param
from eventlens.reports.purchases import conversion_events
from eventlens.vocabulary import PURCHASE, SESSION_START, TIMESTAMP_COL


def conversion_session_scope(activity: DataFrame) -> DataFrame:
    """Compare daily conversion rates using sessions from the window versus from all shards."""
    events = conversion_events(activity).filter(all_not_null("date"))
    daily_totals = events.groupBy("date").agg(
        sum_if(has_event_name(PURCHASE), "events").alias("orders"),
        sum_if(has_event_name(SESSION_START) & col("in_window"), "events").alias(
            "sessions_bounded"
        ),
        sum_if(has_event_name(SESSION_START), "events").alias("sessions_unbounded"),
    )
    rate_cols = {
        f"rate_{scope}": try_divide("orders", f"sessions_{scope}")
        for scope in ("bounded", "unbounded")
    }
    return daily_totals.filter(col("orders") > 0).withColumns(rate_cols)


def duplicate_order_impact(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Compare daily orders and revenue before and after deduplicating by transaction ID.

    Deduplication keeps the earliest row per transaction, breaking ties by the largest amount. Rows
    without a transaction ID cannot be deduplicated, so all of them are kept.
    """
    orders = events.filter(
        has_event_name(PURCHASE) & all_not_null(TIMESTAMP_COL)
    ).select(
        TIMESTAMP_COL,
        event_day(zone).alias("date"),
        param("transaction_id").alias("transaction"),
        amount().alias("amount"),
    )
    daily_transactions = orders.groupBy("transaction", "date").agg(
        count("*").alias("orders"),
        F.sum("amount").alias("revenue"),
        max_by("amount", struct(bitwise_not(TIMESTAMP_COL), "amount")).alias(
            "first_amount"
        ),
    )
    is_first_day = col("date") == F.min("date").over(Window.partitionBy("transaction"))
    is_missing_id = isnull("transaction")
    deduplicated_cols = {
        "kept": when(is_missing_id, col("orders")).when(is_first_day, 1),
        "kept_revenue": when(is_missing_id, col("revenue")).when(
            is_first_day, col("first_amount")
        ),
    }
    return (
        daily_transactions.withColumns(deduplicated_cols)
        .groupBy("date")
        .agg(
            F.sum("orders").alias("logged_orders"),
            zero_if_null(F.sum("kept")).alias("unique_orders"),
            zero_if_null(F.sum("revenue")).alias("logged_revenue"),
            zero_if_null(F.sum("kept_revenue")).alias("unique_revenue"),
        )
    )
