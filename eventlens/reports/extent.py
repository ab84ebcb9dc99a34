"""Value ranges for scaling the dashboard's chart axes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlens.functions.dates import REPORT_ZONE
from eventlens.functions.events import has_event_name
from eventlens.reports.activity import build_activity
from eventlens.reports.operations import count_actions, actions_per_session
from eventlens.reports.purchases import daily_purchases
from eventlens.sources.window import ShardWindow
from eventlens.vocabulary import MAIN_PLATFORMS, SESSION_START, TIMESTAMP_COL


def value_extent(
    events: DataFrame, window: ShardWindow, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return one row with the window's session time range and each charted metric's maximum."""
    activity = build_activity(events, window, zone=zone)
    session_time_range = events.filter(
        window.covers() & has_event_name(SESSION_START)
    ).agg(
        F.min(TIMESTAMP_COL).alias("first_session"),
        F.max(TIMESTAMP_COL).alias("last_session"),
    )
    metrics = ("orders", "conversion_rate", "revenue_millions")
    daily_metrics = daily_purchases(activity).select(
        *(col(m).alias(f"peak_{m}") for m in metrics)
    )
    platform_rates = actions_per_session(count_actions(activity)).select(
        [
            when(col("platform") == p, col("per_session")).alias(
                f"peak_{p.lower()}_rate"
            )
            for p in MAIN_PLATFORMS
        ]
    )
    combined = session_time_range.unionByName(daily_metrics, allowMissingColumns=True)
    combined = combined.unionByName(platform_rates, allowMissingColumns=True)
    return combined.agg(*(F.max(column).alias(column) for column in combined.columns))
