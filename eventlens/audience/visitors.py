"""First sessions, returning users, active users and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_add,
    try_divide,
    when,
)

from eventlens.functions.dates import HOUR, REPORT_ZONE, event_day, week_start
from eventlens.functions.events import has_event_name, all_not_null, sum_columns
from eventlens.functions.numbers import sum_if
from eventlens.operators.baselines import group_baseline
from eventlens.operators.joins import join_skewed
from eventlens.operators.ranking import first_row_per_key
from eventlens.operators.timeline import RunningAggregate, compute_running_aggregates
from eventlens.sources.window import ShardWindow
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import SESSION_START, TIMESTAMP_COL, USER_COL

ACTIVE_WINDOW_DAYS = (1, 7, 31)


def user_sessions(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Return session starts with a non-null user and timestamp, adding the local `date`."""
    session_starts = events.filter(
        has_event_name(SESSION_START) & all_not_null(USER_COL, TIMESTAMP_COL)
    )
    return session_starts.withColumn("date", event_day(zone))


def first_session_per_user(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Return each user's earliest session and total session count."""
    order_by = [TIMESTAMP_COL, "shard_date", "loaded_at", "platform"]
    first_sessions = first_row_per_key(
        user_sessions(events), [USER_COL], order_by, count("*").alias("sessions")
    )
    day = event_day(zone).alias("date")
    return first_sessions.select(
        USER_COL, TIMESTAMP_COL, day, "shard_date", "platform", "sessions"
    )


def new_versus_returning_users(
    events: DataFrame, window: ShardWindow, zone: str = REPORT_ZONE
) -> DataFrame:
    """Count daily users as new, known (previously seen only outside the window), or returning.

    The daily sessions report reads only the window, so it also counts known users as new.
    """
    user_days = (
        user_sessions(events, zone)
        .groupBy(USER_COL, "date")
        .agg(bool_or(window.covers()).alias("in_window"))
    )
    day = col("date")
    user_window = Window.partitionBy(USER_COL)
    seen_flags = {
        "seen": day > F.min(day).over(user_window),
        "seen_in_window": day > F.min(when(col("in_window"), day)).over(user_window),
    }
    return (
        user_days.withColumns(seen_flags)
        .filter("in_window")
        .groupBy("date")
        .agg(
            count("*").alias("users"),
            count_if(~col("seen")).alias("new_users"),
            count_if(col("seen") & ~col("seen_in_window")).alias("known_users"),
            count_if("seen_in_window").alias("returning_users"),
        )
    )


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Count exact distinct users with a session in each trailing window ending on a shard date.

    On any date, a user is attributed to their most recent active shard. Users are aggregated by
    shard date and gap to their next active shard, so only those counts are exploded across dates.
    """
    max_days = max(window_days)
    session_user = when(has_event_name(SESSION_START), col(USER_COL)).alias(USER_COL)
    next_shard = lead("shard_date").over(
        Window.partitionBy(USER_COL).orderBy("shard_date")
    )
    interval_counts = (
        events.select("shard_date", session_user)
        .distinct()
        .withColumn("days", least(date_diff(next_shard, "shard_date"), lit(max_days)))
        .groupBy("shard_date", "days")
        .agg(count(USER_COL).alias("users"))
    )
    active_counts = [
        sum_if(col("age") < days, "users").alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("shard_date", "age").alias("shard_date"))
        .agg(*active_counts, (F.min("age") == 0).alias("has_shard"))
        .filter("has_shard")
        .drop("has_shard")
        .withColumn(
            "stickiness", try_divide(f"users_{min(window_days)}d", f"users_{max_days}d")
        )
    )


def retention_cohorts(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Compute weekly retention, with users cohorted by the week of their first session."""
    user_weeks = user_sessions(events, zone).select(
        USER_COL, week_start("date").alias("week")
    )
    weeks_since = (
        (date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohort_size = group_baseline(
        "active_users", col("weeks_since") == 0, ["cohort_week"]
    )
    return (
        user_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(USER_COL)))
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def heavy_user_days(
    events: DataFrame, min_sessions: int = 10, zone: str = REPORT_ZONE
) -> DataFrame:
    """Find users with at least `min_sessions` sessions in a day.

    Each row includes the user's share of that day's sessions and peak count in any 60 minutes.
    """
    keys = ["date", USER_COL]
    sessions = user_sessions(events, zone)

    # Emit +1 at session start and -1 an hour later, so the running sum is the trailing-hour count.
    deltas = [
        struct(
            try_add(TIMESTAMP_COL, lit(offset)).alias(TIMESTAMP_COL),
            lit(delta).alias("change"),
        )
        for offset, delta in ((0, 1), (HOUR, -1))
    ]
    running_counts = compute_running_aggregates(
        sessions.select(*keys, inline(array(*deltas))).filter(
            all_not_null(TIMESTAMP_COL)
        ),
        keys,
        TIMESTAMP_COL,
        {"in_hour": RunningAggregate(F.sum, col("change"))},
        measures=[count_if(col("change") > 0).alias("sessions")],
    )
    measures = [*sum_columns("sessions"), F.max("in_hour").alias("in_hour")]
    heavy_user = when(col("sessions") >= min_sessions, col(USER_COL)).alias(USER_COL)
    # Collapse all other users into one null-user row per day, needed only for the daily total.
    user_days = (
        running_counts.groupBy(*keys)
        .agg(*measures)
        .groupBy("date", heavy_user)
        .agg(*measures)
    )
    user_days = materialize(user_days, "user-days")
    day_totals = user_days.groupBy("date").agg(F.sum("sessions").alias("total"))
    return join_skewed(
        user_days.filter(all_not_null(USER_COL)), day_totals, ["date"]
    ).select(
        *keys,
        "sessions",
        (col("sessions") / col("total")).alias("share_of_day"),
        col("in_hour").alias("peak_hour_sessions"),
    )
