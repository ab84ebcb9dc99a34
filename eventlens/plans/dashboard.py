"""Build labelled, ready-to-render data points for every dashboard chart."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, lit, try_divide, when

from eventlens.functions.dates import REPORT_ZONE
from eventlens.functions.labels import (
    CATEGORY_LABELS,
    SOURCE_LABELS,
    day_label,
    lookup,
    percent_label,
)
from eventlens.plans.publish import read_current_report
from eventlens.sources.sinks import write_table
from eventlens.sources.window import ShardWindow
from eventlens.vocabulary import MAIN_PLATFORMS

DASHBOARD_TABLE = "dashboard"
GUIDES_TABLE = "chart_guides"

PURCHASE_MEASURES = ["revenue_millions", "orders", "conversion_rate"]

# Each axis ranges from 0 to its maximum value multiplied by this factor.
AXIS_HEADROOM = 1.2

POINT_COLUMN_TYPES = {
    "series": "string",
    "position": "bigint",
    "label": "string",
    "value": "double",
    "note": "string",
    "colour": "string",
}


def _to_chart_points(report: DataFrame, **columns: Column) -> DataFrame:
    """Project report rows onto the chart point schema, filling omitted columns with null."""
    return report.select(
        [
            columns.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in POINT_COLUMN_TYPES.items()
        ]
    )


def _position_by(column: str) -> Column:
    return dense_rank().over(Window.orderBy(column))


def _daily_points(
    report: DataFrame, measures: list[str], **columns: Column
) -> DataFrame:
    unpivoted = report.unpivot("date", measures, "series", "value")
    axis_columns = {"position": _position_by("date"), "label": day_label("date")}
    return _to_chart_points(
        unpivoted,
        series=unpivoted.series,
        value=unpivoted.value,
        **axis_columns,
        **columns
    )


def _session_points(report: DataFrame) -> DataFrame:
    return _daily_points(report, ["new_users", "sessions"])


def _purchase_points(report: DataFrame) -> DataFrame:
    rate_label = when(
        col("series") == "conversion_rate", percent_label(col("value") * 100, 2)
    )
    return _daily_points(report, PURCHASE_MEASURES, note=rate_label)


def _marketing_points(report: DataFrame) -> DataFrame:
    return _to_chart_points(
        report,
        series=report.platform,
        position=_position_by("category"),
        label=coalesce(lookup(report.category, CATEGORY_LABELS), report.category),
        value=report.events,
        note=percent_label(report.pct_of_sessions, 2, pad=False),
    )


def _operation_points(report: DataFrame) -> DataFrame:
    return _to_chart_points(
        report,
        series=report.platform,
        position=_position_by("event_name"),
        label=coalesce(report.label, report.event_name),
        value=report.per_session,
    )


def _search_points(report: DataFrame) -> DataFrame:
    return _to_chart_points(
        report,
        series=report.platform,
        position=report.rank,
        label=lookup(report.source, SOURCE_LABELS),
        value=report.searches,
        note=percent_label(report.share_pct, 1),
    )


def _banner_points(report: DataFrame) -> DataFrame:
    return _to_chart_points(
        report,
        series=report.store,
        position=report.rank,
        label=report.topic,
        value=report.clicks,
        colour=report.colour,
    )


CHART_BUILDERS = {
    "daily_sessions": _session_points,
    "home_marketing": _marketing_points,
    "operation_rates": _operation_points,
    "search_sources": _search_points,
    "daily_purchases": _purchase_points,
    "top_banners": _banner_points,
}


def _compute_axis_ranges(
    report: DataFrame, chart: str, metrics: dict[str, Column]
) -> DataFrame:
    upper_bounds = report.agg(
        *(
            (F.max(metric) * AXIS_HEADROOM).alias(name)
            for name, metric in metrics.items()
        )
    )
    axes = upper_bounds.unpivot([], list(metrics), "name", "high")
    return axes.withColumns({"chart": lit(chart), "kind": lit("axis"), "low": lit(0.0)})


def publish_chart_guides(
    styles: DataFrame, root: str, window: ShardWindow, zone: str = REPORT_ZONE
) -> DataFrame:
    """Write the axis ranges derived from the published reports, and a legend entry for every store.

    `high` is null for an axis with no data.
    """
    rates, purchases = (
        read_current_report(styles.sparkSession, root, name, window, zone)
        for name in ("operation_rates", "daily_purchases")
    )
    rate = try_divide("events", "sessions")
    rate_by_platform = {
        name: when(col("platform") == name, rate) for name in MAIN_PLATFORMS
    }
    legend_columns = {
        "chart": lit("top_banners"),
        "kind": lit("legend"),
        "name": col("store"),
    }
    guides = (
        _compute_axis_ranges(rates, "operation_rates", rate_by_platform)
        .unionByName(
            _compute_axis_ranges(
                purchases, "daily_purchases", {m: col(m) for m in PURCHASE_MEASURES}
            )
        )
        .unionByName(styles.withColumns(legend_columns), allowMissingColumns=True)
        .select("chart", "kind", "name", "low", "high", "colour")
    )
    return write_table(
        guides.withColumn("period", lit(window.period)), root, GUIDES_TABLE
    )


def publish_dashboard(
    styles: DataFrame, root: str, window: ShardWindow, zone: str = REPORT_ZONE
) -> DataFrame:
    """Write the data points and guides for all charts alongside the window's published reports.

    Returns one row per point, with its `chart`, `series`, axis `position` and `label`, `value`,
    and optional display `note` and `colour`.
    """
    charts = []
    for name, build_points in CHART_BUILDERS.items():
        report = read_current_report(styles.sparkSession, root, name, window, zone)
        charts.append(build_points(report).select(lit(name).alias("chart"), "*"))
    all_points = reduce(DataFrame.unionByName, charts).withColumn(
        "period", lit(window.period)
    )
    publish_chart_guides(styles, root, window, zone)
    return write_table(all_points, root, DASHBOARD_TABLE)
