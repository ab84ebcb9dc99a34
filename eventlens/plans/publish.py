"""Publish a single report, or all six as a set.

    <root>/<report>/    report data and a `_STAMP` marker written last (window, zone, format, schema)
    <root>/manifest/    summary of the set; non-empty only while it matches the stored reports

Each report is written to a staging location and replaces the previous version only on success.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from eventlens.concurrency import run_concurrently
from eventlens.functions.dates import REPORT_ZONE
from eventlens.functions.numbers import zero_if_null
from eventlens.operators.rules import RuleMatcher
from eventlens.reports.activity import build_activity, preaggregate_activity
from eventlens.reports.banners import top_banners
from eventlens.reports.marketing import home_marketing
from eventlens.reports.operations import operation_rates
from eventlens.reports.purchases import daily_purchases
from eventlens.reports.search import search_sources
from eventlens.reports.sessions import daily_sessions
from eventlens.sources import files
from eventlens.sources.schema import build_struct_type
from eventlens.sources.sinks import StagedWrite, Table
from eventlens.sources.tables import DataFolder
from eventlens.sources.window import ShardWindow
from eventlens.sources.workspace import ScratchTable


class StaleReportError(RuntimeError):
    """Raised when a stored report is missing, incomplete, or does not match the current run."""


@dataclass(frozen=True)
class ReportSpec:
    """A report's builder, the column summed in the manifest, and whether it is in the digest."""

    build: Callable[[DataFrame, DataFolder], DataFrame]
    total: str
    in_digest: bool = False


def _top_banners(activity: DataFrame, data: DataFolder) -> DataFrame:
    return top_banners(activity, RuleMatcher(data.content_rules()), data.store_styles())


REPORTS = {
    "daily_sessions": ReportSpec(
        lambda activity, _: daily_sessions(activity), "sessions"
    ),
    "home_marketing": ReportSpec(
        lambda activity, _: home_marketing(activity), "events"
    ),
    "operation_rates": ReportSpec(
        lambda activity, _: operation_rates(activity), "events"
    ),
    "search_sources": ReportSpec(
        lambda activity, _: search_sources(activity), "searches"
    ),
    "daily_purchases": ReportSpec(
        lambda activity, _: daily_purchases(activity), "orders", True
    ),
    "top_banners": ReportSpec(_top_banners, "clicks", True),
}

MANIFEST_TABLE = "manifest"
MANIFEST_SCHEMA = build_struct_type(
    report=StringType(),
    period=StringType(),
    row_count=LongType(),
    total=LongType(),
    in_digest=BooleanType(),
)
MARKER_FILE = "_STAMP"


@dataclass(frozen=True)
class ReportMarker:
    """Completion marker recording a report's period, time zone, file format and schema."""

    period: str
    zone: str
    file_format: str
    schema: dict


def read_report_marker(
    spark: SparkSession, root: str, name: str
) -> ReportMarker | None:
    """Return a report's completion marker, or None if the report is missing or incomplete."""
    metadata = files.read_json(spark, files.join(root, name, MARKER_FILE))
    return ReportMarker(**metadata) if metadata else None


def read_stored_report(
    spark: SparkSession, root: str, name: str, marker: ReportMarker
) -> DataFrame:
    """Read a completed report using the schema and file format recorded in its marker."""
    schema = StructType.fromJson(marker.schema)
    return Table(spark, root, name, schema, file_format=marker.file_format).read()


def read_current_report(
    spark: SparkSession,
    root: str,
    name: str,
    window: ShardWindow,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Read a published report; raise if missing, for another window or zone, or from a failed run."""
    manifest_exists = files.exists(spark, files.join(root, MANIFEST_TABLE))
    if manifest_exists and read_report_marker(spark, root, MANIFEST_TABLE) is None:
        raise StaleReportError(f"the last report run under {root} did not finish")
    marker = read_report_marker(spark, root, name)
    if marker is None:
        raise StaleReportError(f"report {name} is not published under {root}")
    if marker.period != window.period:
        raise StaleReportError(
            f"report {name} covers {marker.period}, not {window.period}"
        )
    if marker.zone != zone:
        raise StaleReportError(
            f"report {name} has the days of {marker.zone}, not of {zone}"
        )
    return read_stored_report(spark, root, name, marker)


def _stage_report(
    df: DataFrame, root: str, name: str, file_format: str = "parquet"
) -> StagedWrite:
    table = Table(df.sparkSession, root, name, df.schema, file_format=file_format)
    return StagedWrite(table, df)


def _write_marker(table: Table, window: ShardWindow, zone: str) -> DataFrame:
    marker = ReportMarker(
        window.period, zone, table.file_format, table.schema.jsonValue()
    )
    files.write_json(table.spark, files.join(table.path, MARKER_FILE), asdict(marker))
    return table.read()


def _commit_report(staged: StagedWrite, window: ShardWindow, zone: str) -> DataFrame:
    staged.commit()
    return _write_marker(staged.table, window, zone)


def _invalidate_manifest(spark: SparkSession, root: str) -> None:
    manifest = Table(spark, root, MANIFEST_TABLE, MANIFEST_SCHEMA)
    manifest.overwrite(manifest.empty())


def _write_manifest(
    spark: SparkSession, root: str, window: ShardWindow, zone: str
) -> DataFrame:
    """Write a manifest row for every completed report under `root`, each with its own period."""
    entries = [
        read_stored_report(spark, root, name, marker).agg(
            lit(name).alias("report"),
            lit(marker.period).alias("period"),
            count("*").alias("row_count"),
            zero_if_null(F.sum(spec.total)).alias("total"),
            lit(spec.in_digest).alias("in_digest"),
        )
        for name, spec in REPORTS.items()
        if (marker := read_report_marker(spark, root, name))
    ]
    manifest = Table(spark, root, MANIFEST_TABLE, MANIFEST_SCHEMA)
    manifest.overwrite(reduce(DataFrame.unionByName, entries).coalesce(1))
    return _write_marker(manifest, window, zone)


def save_report(
    df: DataFrame,
    root: str,
    name: str,
    window: ShardWindow,
    zone: str = REPORT_ZONE,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite one report, update the manifest of a completed set, and return the stored rows."""
    spark = df.sparkSession
    staged = _stage_report(df, root, name, file_format)
    has_valid_manifest = read_report_marker(spark, root, MANIFEST_TABLE) is not None
    if has_valid_manifest:
        _invalidate_manifest(spark, root)
    stored = _commit_report(staged, window, zone)
    if has_valid_manifest:
        _write_manifest(spark, root, window, zone)
    return stored


def publish_report(
    data: DataFolder,
    root: str,
    name: str,
    window: ShardWindow | None = None,
    *,
    zone: str = REPORT_ZONE,
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Compute and publish one report. The window defaults to the 31 days ending today."""
    window = window or ShardWindow.resolve(zone=zone)
    activity = build_activity(data.events(), window, zone=zone, strict=strict)
    return save_report(
        REPORTS[name].build(activity, data), root, name, window, zone, file_format
    )


def publish_report_set(
    data: DataFolder,
    root: str,
    window: ShardWindow | None = None,
    *,
    names: Sequence[str] = tuple(REPORTS),
    zone: str = REPORT_ZONE,
    strict: bool = False,
    events: DataFrame | None = None,
) -> DataFrame:
    """Publish one window's reports from `events` (default: `data.events()`); return the manifest.

    The log is scanned once into a shared pre-aggregated table, so the reports stay consistent even
    while new rows arrive. All reports are staged before any is committed, so if one fails, the run
    fails and the previous set is left intact. The manifest is empty during the commit phase; an
    interruption at that point leaves it empty, and the next run republishes the whole set.
    """
    spark, window = data.spark, window or ShardWindow.resolve(zone=zone)
    log = data.events() if events is None else events
    preaggregated = preaggregate_activity(
        build_activity(log, window, zone=zone, strict=strict)
    )
    with ScratchTable(preaggregated, "activity") as activity:
        staged_reports = run_concurrently(
            spark,
            lambda name: _stage_report(REPORTS[name].build(activity, data), root, name),
            names,
        )
    _invalidate_manifest(spark, root)
    run_concurrently(
        spark, lambda staged: _commit_report(staged, window, zone), staged_reports
    )
    return _write_manifest(spark, root, window, zone)
