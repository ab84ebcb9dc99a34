"""Build the labelled digest table used to generate the daily email."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, rint, row_number

from eventlens.functions.dates import REPORT_ZONE
from eventlens.functions.labels import day_label, percent_label
from eventlens.plans.publish import read_current_report
from eventlens.sources.sinks import write_table
from eventlens.sources.window import ShardWindow, today

DIGEST_TABLE = "digest"


def _build_purchase_section(report: DataFrame) -> DataFrame:
    basis_points = rint(10000 * col("orders") / col("sessions"))
    return report.select(
        lit("daily_purchases").alias("section"),
        row_number().over(Window.orderBy("date")).cast("long").alias("position"),
        day_label("date").alias("label"),
        col("orders").alias("figure"),
        percent_label(basis_points / 100, 2).alias("note"),
    )


def _build_banner_section(report: DataFrame) -> DataFrame:
    column_mapping = {
        "rank": "position",
        "topic": "label",
        "clicks": "figure",
        "store": "note",
    }
    return report.select(
        lit("top_banners").alias("section"), *column_mapping
    ).withColumnsRenamed(column_mapping)


def publish_digest(
    spark: SparkSession,
    root: str,
    run_date: date | None = None,
    window: ShardWindow | None = None,
    *,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Build the digest from the published purchase and banner reports and write it alongside them.

    The window defaults to the 31 days ending on the run date. Raises `StaleReportError` if a report
    is missing, covers a different window or time zone, or was left by a failed run, so stale data
    is never published under a new date.
    """
    run_date = run_date or today(zone)
    window = window or ShardWindow.resolve(end=run_date)
    purchases = _build_purchase_section(
        read_current_report(spark, root, "daily_purchases", window, zone)
    )
    banners = _build_banner_section(
        read_current_report(spark, root, "top_banners", window, zone)
    )
    issue_date = f"{run_date.year}/{run_date.month}/{run_date.day}"
    labels = {"period": lit(window.period), "issued": lit(issue_date)}
    return write_table(
        purchases.unionByName(banners).withColumns(labels), root, DIGEST_TABLE
    )
