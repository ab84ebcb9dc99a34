"""Rerun the purchase report to include late-arriving data and record the restated days."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from eventlens.functions.dates import REPORT_ZONE
from eventlens.plans.publish import read_report_marker, save_report, read_stored_report
from eventlens.reports.activity import build_activity
from eventlens.reports.purchases import daily_purchases
from eventlens.sources.sinks import write_table
from eventlens.sources.window import ShardWindow
from eventlens.sources.workspace import materialize

REPORT_NAME = "daily_purchases"
RESTATEMENTS_TABLE = "purchase_restatements"

METRIC_ALIASES = {
    "orders": "orders",
    "sessions": "sessions",
    "revenue_millions": "revenue",
}
RUN_LABELS = ("before", "after")


def find_restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the days that are new in `after` or whose order or session counts changed."""
    old, new = (
        report.select(
            "date",
            *(col(c).alias(f"{name}_{run}") for c, name in METRIC_ALIASES.items()),
        )
        for report, run in zip((before, after), RUN_LABELS)
    )
    counts_changed = col("orders_before") != col("orders_after")
    counts_changed |= col("sessions_before") != col("sessions_after")
    change_type = when(isnull("orders_before"), "new").when(counts_changed, "restated")
    metric_columns = [
        f"{name}_{run}" for name in METRIC_ALIASES.values() for run in RUN_LABELS
    ]
    comparison = new.join(old, "date", "left").select(
        "date", change_type.alias("change"), *metric_columns
    )
    return comparison.filter(col("change").isNotNull())


def rerun_purchase_report(
    events: DataFrame,
    root: str,
    window: ShardWindow | None = None,
    *,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Recompute the purchase report, save its diff against the published one, then overwrite it."""
    spark = events.sparkSession
    window = window or ShardWindow.resolve(zone=zone)
    report = materialize(
        daily_purchases(build_activity(events, window, zone=zone)), REPORT_NAME
    )
    marker = read_report_marker(spark, root, REPORT_NAME)
    published = (
        read_stored_report(spark, root, REPORT_NAME, marker)
        if marker
        else report.limit(0)
    )
    changes = write_table(
        find_restated_days(published, report), root, RESTATEMENTS_TABLE
    )
    save_report(report, root, REPORT_NAME, window, zone)
    return changes
