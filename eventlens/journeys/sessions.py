"""Sessionisation of user events and session-level metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    count,
    count_if,
    isnull,
    struct,
    when,
)

from eventlens.functions.events import (
    count_events_named,
    has_event_name,
    all_not_null,
    revenue,
    sum_columns,
)
from eventlens.functions.params import param
from eventlens.operators.ordering import with_row_number
from eventlens.operators.timeline import RunningAggregate, aggregate_intervals
from eventlens.vocabulary import (
    ADD_TO_CART,
    PURCHASE,
    SEARCH,
    SESSION_START,
    TIMESTAMP_COL,
    USER_COL,
)


def sort_session_log(events: DataFrame) -> DataFrame:
    """Assign each session start a `position` by timestamp, user, platform and shard, nulls last."""
    columns = [TIMESTAMP_COL, USER_COL, "platform", "shard_date"]
    session_starts = events.filter(has_event_name(SESSION_START)).select(*columns)
    sort_order = [asc_nulls_last(column) for column in columns]
    return with_row_number(session_starts, sort_order, "position").select(
        "position", *columns
    )


def session_summaries(events: DataFrame) -> DataFrame:
    """Assign each event to the user's most recently started session and aggregate per session.

    Events before a user's first session start are excluded.
    """
    aggregations = {
        "events": count("*"),
        "searches": count_events_named(SEARCH),
        "carts": count_events_named(ADD_TO_CART),
        "orders": count_events_named(PURCHASE),
        "revenue": revenue(),
    }
    latest_start = RunningAggregate(
        F.max, when(has_event_name(SESSION_START), col(TIMESTAMP_COL))
    )
    sessions = aggregate_intervals(
        events.filter(all_not_null(USER_COL, TIMESTAMP_COL)),
        [USER_COL],
        TIMESTAMP_COL,
        latest_start,
        aggregations,
    )
    return sessions.withColumnsRenamed({"start": "started", TIMESTAMP_COL: "ended"})


def session_entry_conversion(events: DataFrame) -> DataFrame:
    """Count the sessions with a cart addition or an order, per platform and app entry point.

    Unlike the purchase report's rate, `order_rate` is a share of sessions and never exceeds 1.
    Ties between a user's simultaneous session starts are broken by smallest entry, then platform.
    """
    relevant_events = events.filter(
        has_event_name(SESSION_START, ADD_TO_CART, PURCHASE)
        & all_not_null(USER_COL, TIMESTAMP_COL)
    )
    relevant_events = relevant_events.withColumn("entry", param("entry"))
    # The minimum of this struct is the latest start, with ties broken by entry and platform, nulls last.
    start_sort_key = struct(
        bitwise_not(TIMESTAMP_COL),
        isnull("entry"),
        "entry",
        isnull("platform"),
        "platform",
    )
    outcome_counts = {
        "carts": count_events_named(ADD_TO_CART),
        "orders": count_events_named(PURCHASE),
    }
    latest_start = RunningAggregate(
        F.min, when(has_event_name(SESSION_START), start_sort_key)
    )
    return (
        aggregate_intervals(
            relevant_events,
            [USER_COL],
            TIMESTAMP_COL,
            latest_start,
            {**outcome_counts, "revenue": revenue()},
        )
        .groupBy("start.platform", "start.entry")
        .agg(
            count("*").alias("sessions"),
            count_if(col("carts") > 0).alias("carted"),
            count_if(col("orders") > 0).alias("ordered"),
            *sum_columns("revenue"),
        )
        .withColumn("order_rate", col("ordered") / col("sessions"))
    )
