"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.catalog import named_queries
from eventlens.estimates import reach, sampling
from eventlens.functions.dates import REPORT_ZONE
from eventlens.loading import (
    compaction,
    dedupe,
    deliveries,
    ingest,
    intraday,
    reconciliation,
)
from eventlens.models import propensity, segments
from eventlens.operators.rules import RuleMatcher
from eventlens.plans import (
    backfill,
    clean_run,
    dashboard,
    digest,
    exports,
    profiles,
    publish,
    restatement,
    rollup,
)
from eventlens.quality import shards
from eventlens.session import build_session
from eventlens.sources.schema import SchemaError
from eventlens.sources.shard_folders import write_shard_folders
from eventlens.sources.sinks import FORMAT_OPTIONS, write_table
from eventlens.sources.statements import run_event_sql
from eventlens.sources.tables import DataFolder
from eventlens.sources.window import ShardWindow, today
from eventlens.streaming import first_sessions, leaderboard, loading, reports, revisions
from eventlens.streaming.runner import await_queries

Command = Callable[[SparkSession, Namespace], DataFrame | None]

STREAMS = {
    "daily_purchases": reports.stream_daily_purchases,
    "daily_sessions": first_sessions.stream_daily_sessions,
    "home_marketing": reports.stream_home_marketing,
    "operation_rates": reports.stream_operation_rates,
    "search_sources": reports.stream_search_sources,
    "top_banners": leaderboard.stream_top_banners,
    "recent_activity": reports.stream_recent_activity,
    "purchases_with_cutoff": reports.stream_purchases_with_cutoff,
    "activity_sessions": revisions.stream_activity_sessions,
    "banner_assisted_orders": revisions.stream_banner_assisted_orders,
    "dedupe_events": loading.stream_dedupe_events,
    "ingest_export_lines": loading.stream_ingest_export_lines,
}

DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
DATETIME_ARG_OPTIONS = {"type": datetime.fromisoformat, "metavar": "UTC_TIME"}

OPTIONS = {
    "report": {"choices": publish.REPORTS},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": named_queries(),
        "metavar": "QUERY",
        "help": "see the command `list`",
    },
    "statement": {
        "help": "Spark SQL over the view app_events, with :name for a parameter"
    },
    "table": {"help": "folder of an event table that is partitioned by shard_date"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--out": {"required": True, "help": "root folder of the output tables"},
    "--save": {"metavar": "ROOT", "help": "also store the result under this root"},
    "--start": {
        **DATE_ARG_OPTIONS,
        "help": "first shard (default: 30 days before the last)",
    },
    "--end": {**DATE_ARG_OPTIONS, "help": "last shard (default: today)"},
    "--date": {**DATE_ARG_OPTIONS, "help": "day of the run (default: today)"},
    "--since": {
        **DATETIME_ARG_OPTIONS,
        "help": "take the rows loaded at or after this time",
    },
    "--until": {
        **DATETIME_ARG_OPTIONS,
        "required": True,
        "help": "take the rows loaded before this time",
    },
    "--now": {
        **DATETIME_ARG_OPTIONS,
        "help": "moment from which to look at the log (default: now)",
    },
    "--zone": {
        "default": REPORT_ZONE,
        "help": "time zone of local days (default: %(default)s)",
    },
    "--format": {"choices": FORMAT_OPTIONS, "default": "parquet"},
    "--strict": {"action": "store_true", "help": "fail on a repeated parameter key"},
    "--parameters": {
        "type": json.loads,
        "help": "values of the named parameters, as JSON",
    },
    "--run-id": {"help": "a restart under the same id skips the finished requests"},
    "--seed": {"type": int, "required": True},
    "--once": {"action": "store_true", "help": "work off the waiting files, then stop"},
    "--files-per-batch": {"type": int},
    "--file-bytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES,
        "help": "wanted file size",
    },
}

# Expected job failures: exit with the error message and no traceback.
HANDLED_ERRORS = (
    SchemaError,
    publish.StaleReportError,
    profiles.OverlappingLoadError,
    clean_run.LedgerError,
    compaction.CompactionError,
)

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand with the given options."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


def _resolve_window(args: Namespace) -> ShardWindow:
    return ShardWindow.resolve(
        args.start, args.end, zone=getattr(args, "zone", REPORT_ZONE)
    )


def _filter_supported_options(job: Callable, **options: object) -> dict:
    """Return only the options that match a parameter in the job's signature."""
    parameters = inspect.signature(job).parameters
    return {name: value for name, value in options.items() if name in parameters}


def _save_if_requested(df: DataFrame, table_name: str, args: Namespace) -> DataFrame:
    return (
        write_table(df, args.save, table_name, file_format=args.format)
        if args.save
        else df
    )


@command(
    "report",
    "report",
    "--data",
    "--out",
    "--start",
    "--end",
    "--zone",
    "--format",
    "--strict",
)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish one report."""
    options = {"zone": args.zone, "strict": args.strict, "file_format": args.format}
    data = DataFolder(spark, args.data)
    return publish.publish_report(
        data, args.out, args.report, _resolve_window(args), **options
    )


@command("publish", "--data", "--out", "--start", "--end", "--zone", "--strict")
def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish all six reports as one set."""
    data = DataFolder(spark, args.data)
    window = _resolve_window(args)
    return publish.publish_report_set(
        data, args.out, window, zone=args.zone, strict=args.strict
    )


@command("publish-clean", "--data", "--out", "--start", "--end", "--zone")
def _publish_clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge all inputs into a clean event log, reconcile row counts, and publish the reports."""
    data = DataFolder(spark, args.data)
    window = _resolve_window(args)
    return clean_run.publish_from_deliveries(data, args.out, window, zone=args.zone)


@command("digest", "--out", "--date", "--start", "--end", "--zone")
def _digest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the digest from the published reports."""
    window = ShardWindow.resolve(args.start, args.end or args.date, zone=args.zone)
    return digest.publish_digest(spark, args.out, args.date, window, zone=args.zone)


@command("dashboard", "--data", "--out", "--start", "--end", "--zone")
def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build chart data (labelled points, axis ranges and legend) from the published reports."""
    styles = DataFolder(spark, args.data).store_styles()
    return dashboard.publish_dashboard(
        styles, args.out, _resolve_window(args), args.zone
    )


@command("restate", "--data", "--out", "--start", "--end", "--zone")
def _restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rerun the purchase report and list the days that changed."""
    events = DataFolder(spark, args.data).events()
    return restatement.rerun_purchase_report(
        events, args.out, _resolve_window(args), zone=args.zone
    )


@command("backfill", "--data", "--out", "--run-id", "--zone")
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the daily sessions report for each requested window."""
    data = DataFolder(spark, args.data)
    return backfill.backfill_daily_sessions(
        data.events(),
        data.report_requests(),
        args.out,
        run_id=args.run_id,
        zone=args.zone,
    )


@command("export", "--data", "--out")
def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the full banner click table as Parquet, CSV and JSON."""
    return exports.export_banner_clicks(DataFolder(spark, args.data), args.out)


@command("export-shards", "--data", "--out", "--start", "--end")
def _export_shards(spark: SparkSession, args: Namespace) -> None:
    """Write each shard in the window to its own events_yyyyMMdd directory."""
    events = DataFolder(spark, args.data).events()
    write_shard_folders(events.filter(_resolve_window(args).covers()), args.out)


@command("rollup", "--data", "--out", "--since", "--zone")
def _rollup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the daily rollup; logs not partitioned by shard need --since to run incrementally."""
    log = DataFolder(spark, args.data).log()
    return rollup.refresh_daily_rollup(
        log, args.out, args.since or datetime.min, zone=args.zone
    )


@command("profiles", "--data", "--out", "--since", "--until")
def _profiles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert user profiles from rows loaded since the last run, or since --since."""
    log = DataFolder(spark, args.data).log()
    return profiles.upsert_user_profiles(log, args.out, args.until, args.since)


@command("ingest", "--data", "--out")
def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the JSON exports and quarantine invalid lines."""
    ingest.ingest_export_lines(DataFolder(spark, args.data).export_lines(), args.out)
    return ingest.summarize_ingestion(spark, args.out)


@command("quarantine", "--data", "--out")
def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the export lines that cannot be loaded."""
    return ingest.quarantine_export_lines(
        DataFolder(spark, args.data).export_lines(), args.out
    )


@command("merge-deliveries", "--data", "--out")
def _merge_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert late-arriving and corrected events into a stored copy of the event log."""
    data = DataFolder(spark, args.data)
    merged = deliveries.upsert_delivered_events(
        data.log(), data.export_lines(), args.out
    )
    return deliveries.summarize_deliveries(merged)


@command("merge-intraday", "--data", "--out")
def _merge_intraday(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge intraday and final shards into one table, with final shards taking precedence."""
    data = DataFolder(spark, args.data)
    return intraday.merge_intraday_events(data.log(), data.intraday_log(), args.out)


@command("reconcile", "--data", "--out")
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile each intraday shard against its final version."""
    data = DataFolder(spark, args.data)
    return reconciliation.reconcile_intraday_shards(
        data.events(), data.intraday_events(), args.out
    )


@command("compact", "table", "--date", "--file-bytes")
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files in an event table's finalized shards."""
    run_date = args.date or today("UTC")
    return compaction.compact_event_shards(spark, args.table, run_date, args.file_bytes)


@command("dedupe", "--data", "--out")
def _dedupe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a deduplicated copy of the event log."""
    return dedupe.dedupe_events(DataFolder(spark, args.data).events(), args.out)


@command("validate", "--data", "--out")
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the event log's schema and count data quality violations per shard."""
    return shards.validate_event_shards(DataFolder(spark, args.data), args.out)


@command("reach", "--data", "--out", "--zone")
def _reach(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the shard summaries and estimate visitors and buyers for each requested window."""
    data = DataFolder(spark, args.data)
    summaries = reach.store_shard_summaries(data.events(), args.out)
    return reach.approx_window_reach(summaries, data.report_requests(), args.zone)


@command("sample", "--data", "--out", "--seed")
def _sample(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a 1-in-10 sample of the event log and estimate actions per session from it."""
    sample = sampling.store_sample(
        DataFolder(spark, args.data).events(), args.out, args.seed
    )
    return sampling.sampled_operation_rates(sample)


@command("segment", "--data", "--out")
def _segment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each user's behaviour segment and the cluster centroids."""
    user_segments = segments.cluster_user_behaviour(
        DataFolder(spark, args.data).events(), args.out
    )
    return write_table(user_segments, args.out, "user_segments")


@command("propensity", "--data", "--out", "--end")
def _propensity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each user's purchase probability for the week after the last shard."""
    events = DataFolder(spark, args.data).events()
    return propensity.write_purchase_propensity(events, args.out, args.end or today())


@command("stream", "stream", "--data", "--out", "--zone", "--once", "--files-per-batch")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table every five minutes as files arrive."""
    data = DataFolder(spark, args.data)
    job = STREAMS[args.stream]
    reads_lines = job is loading.stream_ingest_export_lines
    inputs = [
        (data.export_line_stream if reads_lines else data.event_stream)(
            args.files_per_batch
        )
    ]
    if job is leaderboard.stream_top_banners:
        inputs.append(RuleMatcher(data.content_rules()))
    await_queries(
        job(
            *inputs,
            args.out,
            once=args.once,
            **_filter_supported_options(job, zone=args.zone),
        )
    )


@command("sql", "statement", "--data", "--parameters", "--save", "--format")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement over the event log."""
    result = run_event_sql(
        DataFolder(spark, args.data).events(), args.statement, args.parameters
    )
    return _save_if_requested(result, "sql_result", args)


@command(
    "query",
    "query",
    "--data",
    "--start",
    "--end",
    "--now",
    "--zone",
    "--save",
    "--format",
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query; --start and --end set its window, or --end sets its as-of date."""
    query = named_queries()[args.query]
    window = _resolve_window(args)
    now = args.now or datetime.now(UTC)
    options = _filter_supported_options(
        query, window=window, as_of=window.end, now=now, zone=args.zone
    )
    return _save_if_requested(query(spark, args.data, **options), args.query, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result. Exit non-zero on failure."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30} {query.__doc__}")
        return
    handler, _ = COMMANDS[args.command]
    try:
        result = handler(build_session(), args)
    except HANDLED_ERRORS as error:
        raise SystemExit(f"eventlens {args.command}: {error}") from None
    if result is not None:
        result.show(40, truncate=40)
