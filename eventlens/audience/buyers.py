"""Time to first purchase and RFM (recency, frequency, monetary) buyer segmentation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, struct, when

from eventlens.functions.dates import DAY, HOUR, REPORT_ZONE, local_date
from eventlens.functions.events import has_event_name, all_not_null
from eventlens.functions.numbers import floor_double, zero_if_null
from eventlens.functions.params import amount
from eventlens.operators.joins import join_skewed
from eventlens.operators.ordering import (
    compute_exact_medians,
    nearest_rank,
    select_order_statistics,
)
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import PURCHASE, SESSION_START, TIMESTAMP_COL, USER_COL

SCORES = {
    "recency_score": "last_order",
    "frequency_score": "orders",
    "spend_score": "spend",
}
QUINTILES = (20, 40, 60, 80)


def _days_to_first_order(events: DataFrame, zone: str) -> DataFrame:
    """Return one row per user with a session, with the date of their first session (`first_date`).

    `wait` is the time from that session to the next order, or null if there is none.
    """
    valid_events = events.filter(all_not_null(USER_COL, TIMESTAMP_COL))
    first_session_ts = col("started")
    first_sessions = (
        valid_events.filter(has_event_name(SESSION_START))
        .groupBy(USER_COL)
        .agg(F.min(TIMESTAMP_COL).alias("started"))
    )
    purchase_delays = (
        join_skewed(
            valid_events.filter(has_event_name(PURCHASE)), first_sessions, [USER_COL]
        )
        .filter(col(TIMESTAMP_COL) >= first_session_ts)
        .groupBy(USER_COL)
        .agg(
            (F.min(TIMESTAMP_COL).cast("decimal(20)") - F.min(first_session_ts))
            .cast("double")
            .alias("wait")
        )
    )
    first_date = local_date(first_session_ts, zone).alias("first_date")
    return first_sessions.join(purchase_delays, USER_COL, "left").select(
        first_date, "wait"
    )


def time_to_first_purchase(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Compute conversion counts and median time to first purchase for each daily cohort."""
    purchase_delays = materialize(_days_to_first_order(events, zone), "waits")
    cohorts = purchase_delays.groupBy("first_date").agg(
        count("*").alias("users"),
        count("wait").alias("buyers"),
        count_if(col("wait") <= DAY).alias("buyers_1d"),
        count_if(col("wait") <= 7 * DAY).alias("buyers_7d"),
    )
    medians = compute_exact_medians(purchase_delays, ["first_date"], "wait")
    medians = medians.select("first_date", (col("median") / HOUR).alias("median_hours"))
    return cohorts.join(medians, "first_date", "left")


def buyer_value_segments(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend. Ties get the same score.

    A score is 1 plus the number of exact quintile boundaries below the value. Only the twelve
    boundaries are collected to the driver, which avoids a global ranking of buyers.
    """
    orders = events.filter(
        has_event_name(PURCHASE) & all_not_null(USER_COL, TIMESTAMP_COL)
    )
    buyers = (
        orders.withColumn("amount", amount())
        .groupBy(USER_COL)
        .agg(
            F.max(TIMESTAMP_COL).alias("last_order"),
            count("*").alias("orders"),
            zero_if_null(F.sum(floor_double(col("amount")))).alias("spend"),
        )
    )
    buyers = materialize(buyers, "buyers")

    # The measures have different types, so unpivot into structs with only the matching field set.
    measures = list(SCORES.values())
    value_struct = struct(
        *(when(col("measure") == m, col(m)).alias(m) for m in measures)
    )
    unpivoted = buyers.withColumn("measure", explode(lit(measures))).withColumn(
        "value", value_struct
    )
    ranks = {f"p{percentile}": nearest_rank(percentile) for percentile in QUINTILES}
    boundaries = {
        row.measure: [row[rank_name][row.measure] for rank_name in ranks]
        for row in select_order_statistics(
            unpivoted, ["measure"], "value", ranks
        ).collect()
    }
    return buyers.withColumns(
        {
            score: sum(
                ((col(m) > boundary).cast("int") for boundary in boundaries.get(m, ())),
                lit(1),
            )
            for score, m in SCORES.items()
        }
    )
