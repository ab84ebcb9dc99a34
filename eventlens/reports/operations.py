"""Shopping actions per session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from eventlens.functions.content import ACTION_LABELS
from eventlens.functions.events import has_event_name, all_not_null, sum_columns
from eventlens.functions.numbers import round_metric
from eventlens.operators.baselines import group_baseline
from eventlens.vocabulary import REPORTED_ACTIONS, SESSION_START


def count_actions(
    activity: DataFrame,
    by: Sequence[str] = (),
    actions: Sequence[str] = REPORTED_ACTIONS,
) -> DataFrame:
    """Count `events` per platform for each action and for session starts."""
    is_valid = col("in_window") & col("has_event_date") & all_not_null("platform")
    events = activity.filter(is_valid & has_event_name(SESSION_START, *actions))
    return events.groupBy(*by, "platform", "event_name").agg(*sum_columns("events"))


def with_session_rates(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the platform's `sessions` count and the unrounded `per_session` event rate."""
    sessions = group_baseline(
        "events", has_event_name(SESSION_START), [*by, "platform"]
    )
    with_sessions = counts.withColumn("sessions", sessions)
    return with_sessions.withColumn("per_session", try_divide("events", "sessions"))


def actions_per_session(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-session action rates, excluding the session start rows."""
    return with_session_rates(counts, by).filter(~has_event_name(SESSION_START))


def operation_rates(
    activity: DataFrame, actions: Sequence[str] = REPORTED_ACTIONS
) -> DataFrame:
    """Compute the per-session rate of each action on each platform."""
    return actions_per_session(count_actions(activity, actions=actions)).select(
        "event_name",
        ACTION_LABELS.classify(col("event_name")).alias("label"),
        "platform",
        "events",
        "sessions",
        round_metric(col("per_session"), 2).alias("per_session"),
    )
