"""Detect user ids that belong to bots, test devices or shared kiosks."""

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    exp,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from eventlens.audience.shoppers import sign_ins
from eventlens.functions.dates import HOUR, MINUTE, REPORT_ZONE, event_day
from eventlens.functions.events import count_events_named, all_not_null, sum_columns
from eventlens.functions.numbers import floor_div
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import PURCHASE, SESSION_START, TIMESTAMP_COL, USER_COL

# The reason code reported when each signal is a user's most anomalous one.
SIGNAL_REASONS = {
    "sessions_per_day": "many_sessions",
    "hours_per_day": "never_rests",
    "peak_hour_sessions": "rapid_restarts",
    "peak_minute_events": "bursts",
    "orders_per_day": "many_orders",
    "accounts": "shared_device",
}

# Minimum denominator for daily rates, so a single busy day does not look anomalous.
MIN_DAYS = 5

# The z-score at which a log-transformed signal scores 0.5.
SCORE_MIDPOINT = 4.5

# Floor on the standard deviation, so small differences do not look extreme when variance is low.
MIN_SPREAD = 0.3


def compute_usage_signals(
    events: DataFrame, zone: str = REPORT_ZONE, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute `events`, `sessions`, `orders` and the signals per user. Rates are per active day.

    Pre-aggregating by minute bounds each user's row count by the time range, so one shuffle by
    user is enough for the remaining aggregations.
    """
    totals = sum_columns("events", "sessions", "orders")
    minute = floor_div(F.col(TIMESTAMP_COL), MINUTE).alias("minute")
    active_days = greatest(count_distinct("date"), lit(min_days))
    users = (
        events.filter(all_not_null(USER_COL, TIMESTAMP_COL))
        .groupBy(USER_COL, event_day(zone).alias("date"), minute)
        .agg(
            count("*").alias("events"),
            count_events_named(SESSION_START).alias("sessions"),
            count_events_named(PURCHASE).alias("orders"),
        )
        .repartition(USER_COL)
        .groupBy(USER_COL, "date", floor_div(F.col("minute"), HOUR // MINUTE))
        .agg(*totals, F.max("events").alias("peak_minute_events"))
        .groupBy(USER_COL)
        .agg(
            *totals,
            (F.sum("sessions") / active_days).alias("sessions_per_day"),
            (count("*") / active_days).alias("hours_per_day"),
            F.max("sessions").alias("peak_hour_sessions"),
            F.max("peak_minute_events").alias("peak_minute_events"),
            (F.sum("orders") / active_days).alias("orders_per_day"),
        )
    )
    account_counts = (
        sign_ins(events).groupBy(USER_COL).agg(count("*").alias("accounts"))
    )
    return users.join(account_counts, USER_COL, "left").fillna({"accounts": 0})


def score_automated_users(
    events: DataFrame,
    zone: str = REPORT_ZONE,
    *,
    min_days: int = MIN_DAYS,
    score_midpoint: float = SCORE_MIDPOINT,
    min_stddev: float = MIN_SPREAD,
) -> DataFrame:
    """Return each user's signals, a `score` from 0 to 1 and, if it is at least 0.5, a `reason`.

    No labels are available, so this is an unsupervised anomaly score relative to the other users.
    Signals are combined with a noisy-OR: one extreme signal is enough; several high ones add up.

    Daily rates are averaged over at least `min_days`. A log-transformed signal scores 0.5 at a
    z-score of `score_midpoint`, with its standard deviation floored at `min_stddev`.
    """
    users = materialize(compute_usage_signals(events, zone, min_days), "usage")
    log_signals = {signal: log1p(signal) for signal in SIGNAL_REASONS}
    population_stats = users.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_signals.values())
    )

    signal_scores = {}
    for (signal, log_value), (mean, stddev) in zip(
        log_signals.items(), population_stats.first()
    ):
        z_score = (log_value - (mean or 0.0)) / max(stddev or 0.0, min_stddev)
        signal_scores[signal] = 1 / (1 + exp(2 * (score_midpoint - z_score)))

    score = 1 - reduce(
        mul, (1 - signal_score for signal_score in signal_scores.values())
    )
    top_signal = greatest(
        *(
            struct(signal_scores[signal], lit(code).alias("why"))
            for signal, code in SIGNAL_REASONS.items()
        )
    )
    reason = when(F.col("score") >= 0.5, top_signal["why"])
    return users.withColumn("score", score).withColumn("reason", reason)
