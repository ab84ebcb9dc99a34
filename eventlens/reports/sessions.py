"""Sessions and first-seen users per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventlens.functions.events import has_event_name, all_not_null
from eventlens.functions.numbers import sum_if
from eventlens.operators.ranking import skip_leading_days
from eventlens.vocabulary import SESSION_START, USER_COL

# Nearly every user appears new at the start of a window, so its first days are excluded.
WARM_UP_DAYS = 2


def aggregate_sessions(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per user with their first-seen `date`, and one per date with its session count.

    Both come from a single aggregation, so the log is scanned once and a streaming query can keep
    the result as state. Sessions without a user ID are excluded from both user and session counts.
    """
    session_starts = activity.filter(
        col("in_window") & has_event_name(SESSION_START) & all_not_null("date")
    )
    session_starts = session_starts.withColumn("day", col("date"))
    return session_starts.groupingSets(
        [[*by, USER_COL], [*by, "day"]], *by, USER_COL, "day"
    ).agg(
        F.min("date").alias("date"),
        sum_if(all_not_null(USER_COL), "events").alias("sessions"),
    )


def sessions_per_day(
    session_aggregates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up the output of `aggregate_sessions` into `new_users` and `sessions` per `date`."""
    return session_aggregates.groupBy(*by, "date").agg(
        count(USER_COL).alias("new_users"),
        sum_if(all_not_null("day"), "sessions").alias("sessions"),
    )


def daily_sessions(
    activity: DataFrame, *, skip_days: int = WARM_UP_DAYS, by: Sequence[str] = ()
) -> DataFrame:
    """Count sessions and new users (first seen within the window) per local day.

    Users first seen during the skipped warm-up days are never counted as new.
    """
    return skip_leading_days(
        sessions_per_day(aggregate_sessions(activity, by), by), skip_days, by
    )
