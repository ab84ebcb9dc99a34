"""Test publishing, restating and refreshing stored tables, including failure recovery."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from eventlens.catalog import cross_check_sql, named_queries
from eventlens.plans import (
    backfill,
    clean_run,
    dashboard,
    digest,
    profiles,
    publish,
    restatement,
    rollup,
)
from eventlens.presets import RUN_DATE, WINDOW
from eventlens.reports.activity import build_activity
from eventlens.reports.purchases import daily_purchases
from eventlens.reports.sessions import daily_sessions
from eventlens.sources import schema
from eventlens.sources.shard_versions import ShardedLog
from eventlens.sources.tables import DataFolder
from eventlens.sources.window import ShardWindow
from tests.builders import at, list_parquet_files, make_df, march, order, session
from tests.comparison import assert_rows, assert_tables_equal, run_duckdb_query
from tests.failures import stopped_while_moving_files, stopped_while_writing

FIRST_WEEK = ShardWindow(march(1), march(7))


@pytest.fixture
def data(spark, odd_data) -> DataFolder:
    return DataFolder(spark, odd_data)


def test_publish_report_overwrites_only_its_previous_output(spark, data, root):
    assert not publish.publish_report(data, root, "daily_purchases", WINDOW).isEmpty()
    unrelated_file = Path(root, "notes.txt")
    unrelated_file.write_text("kept")
    assert publish.publish_report(data, root, "daily_purchases").isEmpty()
    assert (
        publish.read_report_marker(spark, root, "daily_purchases").period
        == ShardWindow.resolve().period
    )
    assert unrelated_file.read_text() == "kept"


def test_invalid_input_leaves_published_report_unchanged(spark, data, root):
    published = publish.publish_report(
        data, root, "daily_purchases", FIRST_WEEK
    ).toArrow()
    with pytest.raises(SparkRuntimeException, match="occurs more than once"):
        publish.publish_report(data, root, "daily_purchases", WINDOW, strict=True)
    assert (
        publish.read_report_marker(spark, root, "daily_purchases").period
        == FIRST_WEEK.period
    )
    assert_tables_equal(spark.read.parquet(f"{root}/daily_purchases"), published)


def test_failed_run_leaves_empty_manifest_and_retry_publishes_all_reports(
    spark, data, root
):
    publish.publish_report_set(data, root, FIRST_WEEK)
    with stopped_while_writing("search_sources", "overwrite"):
        publish.publish_report_set(data, root, WINDOW)
    assert spark.read.parquet(f"{root}/{publish.MANIFEST_TABLE}").isEmpty()
    with pytest.raises(publish.StaleReportError, match="did not finish"):
        digest.publish_digest(spark, root, RUN_DATE)

    manifest_df = publish.publish_report_set(data, root, WINDOW)
    assert_rows(
        manifest_df.select("report", "period"),
        [(n, WINDOW.period) for n in publish.REPORTS],
    )
    for name, report in publish.REPORTS.items():
        expected_df = report.build(build_activity(data.events(), WINDOW), data)
        assert_tables_equal(spark.read.parquet(f"{root}/{name}"), expected_df)


def test_digest_rejects_missing_and_stale_reports(spark, data, root):
    publish.publish_report(data, root, "daily_purchases", WINDOW)
    with pytest.raises(publish.StaleReportError, match="top_banners is not published"):
        digest.publish_digest(spark, root, RUN_DATE)
    publish.publish_report(data, root, "top_banners", FIRST_WEEK)
    with pytest.raises(publish.StaleReportError, match="covers 2024/03/01~2024/03/07"):
        digest.publish_digest(spark, root, RUN_DATE)


def test_digest_reads_any_file_format_but_rejects_time_zone_mismatch(spark, data, root):
    publish.publish_report(data, root, "daily_purchases", WINDOW, file_format="json")
    publish.publish_report(data, root, "top_banners", WINDOW, file_format="csv")
    expected = run_duckdb_query(
        data.path, cross_check_sql(named_queries()["publish_digest"])
    )
    assert_tables_equal(digest.publish_digest(spark, root, RUN_DATE), expected)
    with pytest.raises(
        publish.StaleReportError, match="days of Asia/Taipei, not of UTC"
    ):
        digest.publish_digest(spark, root, RUN_DATE, zone="UTC")
    with pytest.raises(
        publish.StaleReportError, match="operation_rates is not published"
    ):
        dashboard.publish_chart_guides(data.store_styles(), root, WINDOW)


def assert_manifest_matches_tables(spark, root: str) -> None:
    expected = []
    for name, report in publish.REPORTS.items():
        marker = publish.read_report_marker(spark, root, name)
        values = (
            publish.read_stored_report(spark, root, name, marker)
            .toArrow()[report.total]
            .to_pylist()
        )
        expected.append((name, marker.period, len(values), sum(filter(None, values))))
    assert_rows(
        spark.read.parquet(f"{root}/{publish.MANIFEST_TABLE}").drop("in_digest"),
        expected,
    )


def test_manifest_is_updated_after_single_report_publish_and_restatement(
    spark, data, root
):
    publish.publish_report_set(data, root, WINDOW)
    publish.publish_report(data, root, "daily_sessions", FIRST_WEEK, file_format="csv")
    assert_manifest_matches_tables(spark, root)
    restatement.rerun_purchase_report(
        make_df(spark, [session(), order()]), root, WINDOW
    )
    assert_manifest_matches_tables(spark, root)


def test_clean_run_is_reproducible_and_failure_preserves_published_tables(
    spark, data, root, monkeypatch
):
    table_names = [
        clean_run.CLEAN_LOG_TABLE,
        clean_run.LEDGER_TABLE,
        publish.MANIFEST_TABLE,
        *publish.REPORTS,
    ]
    clean_run.publish_from_deliveries(data, root, WINDOW)
    snapshots = {
        name: spark.read.parquet(f"{root}/{name}").toArrow() for name in table_names
    }
    clean_log_df = spark.read.parquet(f"{root}/{clean_run.CLEAN_LOG_TABLE}")
    assert_tables_equal(
        snapshots["daily_purchases"],
        daily_purchases(build_activity(clean_log_df, WINDOW)),
    )

    with monkeypatch.context() as patch, pytest.raises(clean_run.LedgerError):
        patch.setattr(
            clean_run, "without_copies", lambda df, first_by: df.drop("line_id")
        )
        clean_run.publish_from_deliveries(data, root, FIRST_WEEK)
    failing_report = publish.ReportSpec(
        lambda df, _: df.filter(raise_error("broken").isNull()), "events"
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broken"):
        patch.setitem(publish.REPORTS, "top_banners", failing_report)
        clean_run.publish_from_deliveries(data, root, FIRST_WEEK)
    for name in table_names:
        assert_tables_equal(spark.read.parquet(f"{root}/{name}"), snapshots[name])
    assert not digest.publish_digest(spark, root, RUN_DATE).isEmpty()


def test_rerun_returns_changed_rows_and_overwrites_report(spark, root):
    initial_events = [
        session(at(1)),
        order(at(1)),
        session(at(2)),
        order(at(2)),
        session(at(3)),
    ]
    events_df = make_df(
        spark, [*initial_events, order(at(2), value=2_000_000), order(at(3))]
    )
    restatement.rerun_purchase_report(make_df(spark, initial_events), root, WINDOW)
    assert_rows(
        restatement.rerun_purchase_report(events_df, root, WINDOW),
        [
            (march(2), "restated", 1, 2, 1, 1, 0.0, 2.0),
            (march(3), "new", None, 1, None, 1, None, 0.0),
        ],
    )
    stored_df = spark.read.parquet(f"{root}/{restatement.REPORT_NAME}")
    assert_tables_equal(stored_df, daily_purchases(build_activity(events_df, WINDOW)))
    assert restatement.rerun_purchase_report(events_df, root, WINDOW).isEmpty()


def test_restarted_backfill_skips_completed_requests(spark, data, root):
    def run_backfill(root: str, **options):
        requests_df = data.report_requests()
        return backfill.backfill_daily_sessions(
            data.events(), requests_df, root, **options
        )

    with stopped_while_writing(backfill.BACKFILL_TABLE, "replace_partitions", after=1):
        run_backfill(root, run_id="night", requests_per_pass=3)
    completed_files = list_parquet_files(
        Path(root, backfill.BACKFILL_TABLE, "request_id=1")
    )
    assert_tables_equal(
        run_backfill(root, run_id="night", requests_per_pass=3),
        run_backfill(f"{root}/at_once"),
    )
    assert completed_files and completed_files <= list_parquet_files(root)


def test_changed_backfill_request_overwrites_stored_report(spark, data, root):
    for window in (WINDOW, FIRST_WEEK, ShardWindow(march(9), march(2))):
        request_rows = [(1, datetime(2024, 4, 9), window.start, window.end)]
        requests_df = make_df(spark, request_rows, schema.REPORT_REQUESTS)
        stored_df = backfill.backfill_daily_sessions(data.events(), requests_df, root)
        expected_df = daily_sessions(build_activity(data.events(), window))
        assert_tables_equal(stored_df.drop("request_id"), expected_df)


def test_rollup_refresh_rewrites_only_changed_shards(spark, root):
    since = datetime(2024, 3, 20)
    unchanged, reloaded, deleted, duplicated = (
        order(at(day), value=day) for day in (1, 2, 3, 4)
    )
    initial_df = make_df(spark, [unchanged, reloaded, deleted, duplicated, duplicated])
    rollup.build_daily_rollup(ShardedLog(initial_df), root)
    unchanged_files = list_parquet_files(
        Path(root, rollup.ROLLUP_TABLE, "shard_date=2024-03-01")
    )

    late_event = session(at(1), shard_date=march(2), loaded_at=since)
    events_df = make_df(
        spark, [unchanged, reloaded, late_event, duplicated, order(at(5))]
    )
    with stopped_while_writing(rollup.ROLLUP_TABLE, "replace_partitions"):
        rollup.refresh_daily_rollup(ShardedLog(events_df), root, since, also=[march(4)])
    for _ in range(2):
        stored_df = rollup.refresh_daily_rollup(
            ShardedLog(events_df), root, since, also=[march(4)]
        )
        assert_tables_equal(stored_df, rollup.daily_rollup(events_df))
    assert unchanged_files and unchanged_files <= list_parquet_files(root)


def test_profile_upsert_is_idempotent_on_replay(spark, data, root):
    cutoff = datetime(2024, 3, 15)
    profiles.upsert_user_profiles(data.log(), root, datetime.max, since=cutoff)
    with stopped_while_writing("staged", "overwrite"):
        profiles.upsert_user_profiles(data.log(), root, cutoff)
    with stopped_while_moving_files():
        profiles.upsert_user_profiles(data.log(), root, cutoff)
    profiles.upsert_user_profiles(data.log(), root, cutoff)
    stored_df = profiles.upsert_user_profiles(
        data.log(), root, datetime.max, since=cutoff
    )
    assert_tables_equal(stored_df, profiles.user_profiles(data.events()))
    assert profiles.list_merged_loads(spark, root) == [
        (datetime.min, cutoff),
        (cutoff, datetime.max),
    ]


def test_incremental_load_resumes_from_previous_load_and_rejects_overlap(spark, root):
    log = ShardedLog(make_df(spark, [order(value=5), order(at(20), value=1)]))
    for until in (datetime(2024, 3, 15), datetime(2024, 4, 1), datetime(2024, 3, 15)):
        stored_df = profiles.upsert_user_profiles(log, root, until)
    assert_rows(stored_df.select("orders", "revenue"), [(2, 6.0)])
    with pytest.raises(profiles.OverlappingLoadError):
        profiles.upsert_user_profiles(
            log, root, datetime(2024, 5, 1), datetime(2024, 3, 16)
        )
