"""Orders, conversion and revenue per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlens.functions.events import conversion_rate, has_event_name, all_not_null
from eventlens.functions.numbers import MILLION, zero_if_null, sum_if
from eventlens.vocabulary import PURCHASE, SESSION_START


def conversion_events(
    activity: DataFrame, *, bound_sessions: bool = False
) -> DataFrame:
    """Return in-window purchases plus all session starts (in-window only if `bound_sessions`)."""
    events = activity.filter(has_event_name(SESSION_START, PURCHASE))
    return events.filter("in_window") if bound_sessions else events


def compute_daily_totals(
    activity: DataFrame, *, bound_sessions: bool = False
) -> DataFrame:
    """Sum `orders`, `sessions` and `revenue` for each local day with a purchase or a session."""
    events = conversion_events(activity, bound_sessions=bound_sessions).filter(
        all_not_null("date")
    )
    return events.groupBy("date").agg(
        sum_if(has_event_name(PURCHASE), "events").alias("orders"),
        sum_if(has_event_name(SESSION_START), "events").alias("sessions"),
        zero_if_null(F.sum("revenue")).alias("revenue"),
    )


def trading_days(totals: DataFrame) -> DataFrame:
    """Return days that have both orders and sessions, with conversion rate and revenue in millions."""
    return totals.filter((col("orders") > 0) & (col("sessions") > 0)).select(
        "date",
        "orders",
        "sessions",
        conversion_rate().alias("conversion_rate"),
        (col("revenue") / MILLION).alias("revenue_millions"),
    )


def daily_purchases(activity: DataFrame, *, bound_sessions: bool = False) -> DataFrame:
    """Compute in-window orders, revenue and conversion rate (orders per session) per local day.

    A local day spans two shards, or more with late-arriving data, so sessions are counted across
    all shards. `bound_sessions` reads only the window, which overstates the rate at its boundaries.
    """
    return trading_days(compute_daily_totals(activity, bound_sessions=bound_sessions))
