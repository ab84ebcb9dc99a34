"""Streams with unbounded output whose stored rows can be updated by late events.

This output is too large to overwrite after every micro-batch, and Spark's session windows and
stream-stream joins need a watermark to emit incrementally. The stored table, partitioned by UTC
day, therefore serves as the state: each batch looks up its users in the partitions it can affect
and appends only insertions (`sign` 1) and retractions (`sign` -1).
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    try_add,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType

from eventlens.functions.dates import DAY, MINUTE
from eventlens.functions.events import (
    count_events_named,
    has_event_name,
    all_not_null,
    sum_columns,
)
from eventlens.functions.numbers import floor_div
from eventlens.operators.joins import join_skewed
from eventlens.operators.timeline import RunningAggregate, compute_running_aggregates
from eventlens.sources.schema import build_struct_type
from eventlens.sources.sinks import Table, partition_values
from eventlens.sources.updates import ChangeLog
from eventlens.sources.workspace import cached
from eventlens.streaming.runner import start
from eventlens.vocabulary import (
    BANNER_CLICK,
    PURCHASE,
    SESSION_START,
    TIMESTAMP_COL,
    USER_COL,
)

VISIT_TIMEOUT = 30 * MINUTE
ATTRIBUTION_WINDOW = 30 * MINUTE

VISITS_SCHEMA = build_struct_type(
    user_pseudo_id=StringType(),
    started=LongType(),
    ended=LongType(),
    events=LongType(),
    session_starts=LongType(),
    day=LongType(),
    sign=LongType(),
)
TOUCHPOINTS_SCHEMA = build_struct_type(
    user_pseudo_id=StringType(),
    event_timestamp=LongType(),
    is_order=BooleanType(),
    day=LongType(),
)
ORDERS_SCHEMA = build_struct_type(
    user_pseudo_id=StringType(),
    ordered_at=LongType(),
    assists=LongType(),
    last_click=LongType(),
    day=LongType(),
    sign=LongType(),
)

# Sentinel partition for the rare visits longer than a day. Every batch reads it.
LONG_VISITS_PARTITION = 999_999_999


def _net_changes(changes: DataFrame) -> DataFrame:
    """Sum `sign` over identical rows and drop those that net to zero."""
    return (
        changes.groupBy(changes.drop("sign").columns)
        .agg(*sum_columns("sign"))
        .filter("sign != 0")
    )


def _compute_changes(stored_df: DataFrame, updated_df: DataFrame) -> DataFrame:
    """Return the insertions and retractions that turn the signed `stored_df` into `updated_df`."""
    retractions = stored_df.withColumn("sign", -col("sign"))
    return _net_changes(retractions.unionByName(updated_df.withColumn("sign", lit(1))))


def _open_visit_changelog(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(
        Table(spark, root, "visits", VISITS_SCHEMA, partition_by="day"), _net_changes
    )


def _open_order_changelog(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(
        Table(spark, root, "assisted_orders", ORDERS_SCHEMA, partition_by="day"),
        _net_changes,
    )


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    """Read the current snapshot of visits."""
    return _open_visit_changelog(spark, root).read().drop("day", "sign")


def read_assisted_orders(spark: SparkSession, root: str) -> DataFrame:
    """Read the current snapshot of orders with their assisting clicks."""
    return _open_order_changelog(spark, root).read().drop("day", "sign")


def _epoch_day(timestamp_col: str, offset: int = 0) -> Column:
    """Return the epoch day of a timestamp plus `offset`. Unlike a date, this fits any bad timestamp."""
    return floor_div(col(timestamp_col), DAY) + floor_div(
        pmod(timestamp_col, lit(DAY)) + offset, DAY
    )


def _collect_days_between(
    df: DataFrame, first_day: Column, last_day: Column
) -> list[int]:
    return partition_values(
        df.select(explode(sequence(first_day, last_day)).alias("day")), "day"
    )


def _read_day_partitions(table: Table, days: Iterable[int]) -> DataFrame:
    return table.read().filter(col("day").isin(sorted(days)))


def build_visit_fragments(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per user and 30-minute bucket. No gap within a bucket can end a visit."""
    bucket = floor_div(col(TIMESTAMP_COL), VISIT_TIMEOUT).alias("slot")
    fragments = events.filter(all_not_null(USER_COL, TIMESTAMP_COL)).groupBy(
        USER_COL, bucket
    )
    return fragments.agg(
        F.min(TIMESTAMP_COL).alias("started"),
        F.max(TIMESTAMP_COL).alias("ended"),
        count("*").alias("events"),
        count_events_named(SESSION_START).alias("session_starts"),
    ).drop("slot")


def merge_visits(fragments: DataFrame) -> DataFrame:
    """Merge each user's fragments and visits that are at most `VISIT_TIMEOUT` apart."""
    user_window = Window.partitionBy(USER_COL).orderBy("started", "ended")
    max_previous_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_long = col("ended") - col("started") > DAY
    return (
        fragments.withColumn(
            "opens", col("started") > try_add(max_previous_end, lit(VISIT_TIMEOUT))
        )
        .withColumn("visit", count_if("opens").over(user_window))
        .groupBy(USER_COL, "visit")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            *sum_columns("events", "session_starts"),
        )
        .withColumn(
            "day", when(is_long, LONG_VISITS_PARTITION).otherwise(_epoch_day("started"))
        )
        .drop("visit")
    )


def upsert_visits(batch_df: DataFrame, root: str, batch_id: str) -> None:
    """Merge a batch of events into the stored visits, skipping batches that are already committed."""
    changelog = _open_visit_changelog(batch_df.sparkSession, root)
    if batch_id in changelog.journal():
        return
    with cached(build_visit_fragments(batch_df)) as fragments:
        first_day = _epoch_day("started", -VISIT_TIMEOUT - DAY)
        last_day = _epoch_day("ended", VISIT_TIMEOUT)
        days = [
            *_collect_days_between(fragments, first_day, last_day),
            LONG_VISITS_PARTITION,
        ]
        users = fragments.select(USER_COL).distinct()
        stored_df = _net_changes(
            _read_day_partitions(changelog.changes, days).join(users, USER_COL, "semi")
        )
        updated_df = merge_visits(stored_df.drop("day", "sign").unionByName(fragments))
        changelog.record(batch_id, _compute_changes(stored_df, updated_df))


def stream_activity_sessions(
    events: DataFrame, root: str, *, once: bool = False
) -> StreamingQuery:
    """Maintain `visits` by sessionizing each user's events with a 30-minute inactivity timeout."""
    writer = events.writeStream.foreachBatch(
        lambda batch_df, batch_id: upsert_visits(batch_df, root, str(batch_id))
    )
    return start(writer, root, "visits", once)


def count_assists(touchpoints: DataFrame) -> DataFrame:
    """For each distinct order, count the user's distinct clicks in the 30 minutes up to it.

    Each click increments a running count at its timestamp and decrements it on expiry, which
    avoids a range join between clicks and orders.
    """
    is_click = ~col("is_order")
    is_expired = col("expired")
    changes = (
        touchpoints.select(USER_COL, TIMESTAMP_COL, "is_order")
        .distinct()
        .withColumn("expired", explode(array_distinct(array(lit(False), is_click))))
        .withColumn(
            "moment",
            try_add(
                TIMESTAMP_COL, when(is_expired, ATTRIBUTION_WINDOW + 1).otherwise(0)
            ),
        )
        .filter(all_not_null("moment"))
    )
    aggregates = {
        "assists": RunningAggregate(
            F.sum, when(is_expired, -1).when(is_click, 1).otherwise(0)
        ),
        "last_click": RunningAggregate(F.max, when(is_click, col(TIMESTAMP_COL))),
    }
    timeline_df = compute_running_aggregates(
        changes, [USER_COL], "moment", aggregates, by=["is_order"]
    )
    return timeline_df.filter("is_order").select(
        USER_COL,
        col("moment").alias("ordered_at"),
        "assists",
        when(col("assists") > 0, col("last_click")).alias("last_click"),
        _epoch_day("moment").alias("day"),
    )


def _filter_touchpoints_near_orders(
    touchpoints: DataFrame, users: DataFrame
) -> DataFrame:
    """Keep the given users' touchpoints in each of their orders' 30-minute bucket or the previous one."""
    bucketed_df = touchpoints.withColumn(
        "slot", floor_div(col(TIMESTAMP_COL), ATTRIBUTION_WINDOW)
    )
    buckets = explode(array(col("slot") - 1, "slot")).alias("slot")
    order_buckets = (
        bucketed_df.filter("is_order")
        .select(USER_COL, buckets)
        .distinct()
        .join(users, USER_COL)
    )
    return join_skewed(bucketed_df, order_buckets, [USER_COL, "slot"], "semi")


def upsert_assisted_orders(batch_df: DataFrame, root: str, batch_id: str) -> None:
    """Insert a batch's orders and update the stored orders that its clicks assist.

    All click and order timestamps are stored in a history table. It is deduplicated on read, so
    appending the same rows again on replay is safe.
    """
    changelog = _open_order_changelog(batch_df.sparkSession, root)
    if batch_id in changelog.journal():
        return
    history = Table(
        batch_df.sparkSession,
        root,
        "assist_marks",
        TOUCHPOINTS_SCHEMA,
        partition_by="day",
    )
    events = batch_df.filter(
        has_event_name(BANNER_CLICK, PURCHASE) & all_not_null(USER_COL, TIMESTAMP_COL)
    )
    events = events.withColumns(
        {"is_order": has_event_name(PURCHASE), "day": _epoch_day(TIMESTAMP_COL)}
    )
    with cached(events.select(*TOUCHPOINTS_SCHEMA.names).distinct()) as touchpoints:
        history.append(touchpoints)
        days = _collect_days_between(
            touchpoints,
            _epoch_day(TIMESTAMP_COL),
            _epoch_day(TIMESTAMP_COL, ATTRIBUTION_WINDOW),
        )
        previous_days = {day - 1 for day in days}
        users = touchpoints.select(USER_COL).distinct()
        updated_df = count_assists(
            _filter_touchpoints_near_orders(
                _read_day_partitions(history, previous_days.union(days)), users
            )
        )
        stored_df = _read_day_partitions(changelog.changes, days).join(
            users, USER_COL, "semi"
        )
        changelog.record(
            batch_id,
            _compute_changes(stored_df, updated_df.filter(col("day").isin(days))),
        )


def stream_banner_assisted_orders(
    events: DataFrame, root: str, *, once: bool = False
) -> StreamingQuery:
    """Maintain `assisted_orders`: each order with its banner clicks in the prior 30 minutes."""
    writer = events.writeStream.foreachBatch(
        lambda batch_df, batch_id: upsert_assisted_orders(batch_df, root, str(batch_id))
    )
    return start(writer, root, "assisted_orders", once)
