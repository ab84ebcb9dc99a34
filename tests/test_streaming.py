"""Tests for the streaming jobs with out-of-order files, restarts and replayed micro-batches."""

import math
import os
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from eventlens.catalog import cross_check_sql, named_queries
from eventlens.functions.dates import DAY, MINUTE
from eventlens.functions.params import param_count
from eventlens.loading.dedupe import event_fingerprint
from eventlens.loading.ingest import summarize_ingestion
from eventlens.sources import schema
from eventlens.sources.shard_folders import INTRADAY_PREFIX, write_shard_folders
from eventlens.sources.tables import DataFolder, read_events, read_stream
from eventlens.streaming import (
    first_sessions,
    leaderboard,
    loading,
    reports,
    revisions,
    state,
)
from eventlens.streaming.runner import start, await_queries
from tests.builders import (
    STORE_RULES,
    make_arrow_table,
    at,
    banner_click,
    list_parquet_files,
    event,
    make_df,
    march,
    order,
    make_rule_book,
    session,
)
from tests.comparison import assert_rows, assert_tables_equal, run_duckdb_query
from tests.odd_data import RULES, generate_edge_case_tables
from tests.task_metrics import rows_read, task_metrics


class StreamHarness:
    """Writes input files to a source directory and runs a streaming job over them."""

    def __init__(self, spark, root: str, job, declared_schema=schema.EVENTS) -> None:
        self.spark = spark
        self.root = root
        self.job = job
        self.declared = declared_schema
        self.folder = Path(root).with_name("inbox")
        self.folder.mkdir()

    def deliver(self, *batches: list) -> None:
        """Write one file per batch, then run the job until all available files are processed."""
        for rows in batches:
            file_name = f"{len(list(self.folder.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(rows, self.declared), self.folder / file_name
            )
        stream = read_stream(
            self.spark, str(self.folder), self.declared, files_per_batch=1
        )
        await_queries(self.job(stream, root=self.root, once=True))

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in Path(self.root).glob("_checkpoints/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()

    def deliver_with_a_crash(self, rows: list) -> None:
        self.deliver(rows[0::3], rows[1::3])
        self.forget_last_commit()
        self.deliver(rows[2::3])


def expected(data_dir: str, query_name: str):
    return run_duckdb_query(data_dir, cross_check_sql(named_queries()[query_name]))


@pytest.fixture(scope="module")
def events() -> list[dict]:
    return generate_edge_case_tables()["app_events"]


@pytest.mark.parametrize(
    ("job", "read"),
    [
        (revisions.stream_activity_sessions, revisions.read_visits),
        (revisions.stream_banner_assisted_orders, revisions.read_assisted_orders),
    ],
)
def test_merged_changes_match_batch_result(spark, odd_data, events, root, job, read):
    StreamHarness(spark, root, job).deliver_with_a_crash(events)
    assert_tables_equal(read(spark, root), expected(odd_data, job.__name__))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (reports.stream_daily_purchases, "live_daily_purchases"),
        (first_sessions.stream_daily_sessions, "live_daily_sessions"),
    ],
)
def test_failed_batch_preserves_previous_report(spark, root, job, table):
    harness = StreamHarness(spark, root, job)
    harness.deliver([session(), order()])
    previous_report = spark.read.parquet(f"{root}/{table}").toArrow()
    # Deliberately corrupted for the test.
    (harness.folder / "broken.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException):
        harness.deliver()
    assert len(previous_report) == 1
    assert_tables_equal(spark.read.parquet(f"{root}/{table}"), previous_report)


@pytest.mark.parametrize(
    ("job", "table", "changed_rows"),
    [
        (revisions.stream_activity_sessions, "visits", 3),
        (revisions.stream_banner_assisted_orders, "assisted_orders", 2),
        (first_sessions.stream_daily_sessions, first_sessions.LEDGER_TABLE, 2),
        (loading.stream_dedupe_events, loading.UNIQUE_EVENTS_TABLE, 2),
    ],
)
def test_single_user_batch_writes_only_changed_rows(
    spark, root, job, table, changed_rows
):
    harness = StreamHarness(spark, root, job)
    table_dir = Path(root, table)
    harness.deliver(
        [
            make_event(at(5), f"user {n}")
            for n in range(200)
            for make_event in (session, order)
        ]
    )
    initial_files = list_parquet_files(table_dir)
    harness.deliver(
        [banner_click("a", at(5) - MINUTE, "user 7"), session(at(4), "user 7")]
    )
    new_files = list_parquet_files(table_dir) - initial_files
    assert len(initial_files) == 1 and initial_files <= list_parquet_files(table_dir)
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == changed_rows


def test_late_sessions_repeatedly_backdate_first_session(spark, root):
    harness = StreamHarness(spark, root, first_sessions.stream_daily_sessions)
    harness.deliver(*([session(at(day))] for day in (5, 3, 4, 3, 1)))
    report_df = spark.read.parquet(f"{root}/live_daily_sessions")
    assert_rows(
        report_df,
        [(march(1), 1, 1), (march(3), 0, 2), (march(4), 0, 1), (march(5), 0, 1)],
    )


def add_partitions(events, folder: str) -> None:
    events.write.parquet(
        f"{folder}/app_events.parquet", mode="append", partitionBy="shard_date"
    )


@pytest.mark.parametrize("add_shards", [add_partitions, write_shard_folders])
def test_discovers_new_shards_in_both_layouts(
    spark, odd_data, tmp_path, root, add_shards
):
    events_df = read_events(spark, odd_data)
    folder = str(tmp_path / "data")
    write_shard_folders(events_df.limit(50), folder, INTRADAY_PREFIX)
    for shard_filter in (
        events_df.shard_date < march(10),
        events_df.shard_date >= march(10),
    ):
        add_shards(events_df.filter(shard_filter), folder)
        stream = DataFolder(spark, folder).event_stream()
        await_queries(reports.stream_operation_rates(stream, root, once=True))
    result_df = spark.read.parquet(f"{root}/live_operation_rates")
    assert_tables_equal(result_df, expected(odd_data, "stream_operation_rates"))


@pytest.mark.parametrize(
    ("job", "grows"),
    [
        (reports.stream_daily_purchases, False),
        (first_sessions.stream_daily_sessions, True),
    ],
)
def test_only_unbounded_state_uses_all_partitions_and_rocksdb(
    spark, small_data, root, job, grows
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 70)
    original_conf = isolated_spark.conf.getAll
    query = job(DataFolder(isolated_spark, small_data).event_stream(), root, once=True)
    await_queries(query)
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == (
        70 if grows else state.SMALL_STATE_PARTITIONS
    )
    assert any("rocksdb" in metric for metric in state_operator.customMetrics) == grows
    assert isolated_spark.conf.getAll == original_conf


def test_reads_files_regardless_of_age(spark, root):
    harness = StreamHarness(spark, root, first_sessions.stream_daily_sessions)
    harness.deliver([session(user="first")])
    restored_file = harness.folder / "restored.parquet"
    pq.write_table(
        make_arrow_table([session(user="second")], schema.EVENTS), restored_file
    )
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(restored_file, (one_year_ago, one_year_ago))
    harness.deliver()
    assert_rows(spark.read.parquet(f"{root}/live_daily_sessions"), [(march(5), 2, 2)])


def test_leaderboard_matches_batch_result(spark, odd_data, events, root):
    job = partial(leaderboard.stream_top_banners, rules=make_rule_book(spark, RULES))
    StreamHarness(spark, root, job).deliver_with_a_crash(events)
    result_df = spark.read.parquet(f"{root}/{leaderboard.LEADERBOARD_TABLE}")
    assert_tables_equal(result_df, expected(odd_data, "stream_top_banners"))


def test_updated_rules_apply_to_all_clicks_after_restart(spark, root):
    unused_rules = [(n, "aisle", f"unused {n}", "") for n in range(10, 509)]
    renamed_rules = [(1, "store", "north", "New")]
    harness = StreamHarness(spark, root, None)
    for rules, batches, expected_rows in [
        (STORE_RULES + unused_rules[1:], [[banner_click("a")]], [("North", 1)]),
        (STORE_RULES + unused_rules, [[banner_click("a")]], [("North", 2)]),
        (
            renamed_rules + unused_rules,
            [[banner_click("a"), banner_click("a", store="x")]],
            [("New", 3), ("Others", 1)],
        ),
        ([(1, "store", "", "All")], [], [("All", 4)]),
    ]:
        harness.job = partial(
            leaderboard.stream_top_banners, rules=make_rule_book(spark, rules)
        )
        harness.deliver(*batches)
        result_df = spark.read.parquet(f"{root}/{leaderboard.LEADERBOARD_TABLE}")
        assert_rows(result_df.select("store", "clicks"), expected_rows)


def test_retains_click_counts_for_banners_outside_top_k(spark, root):
    harness = StreamHarness(
        spark,
        root,
        partial(leaderboard.stream_top_banners, rules=make_rule_book(spark), k=1),
    )
    for topics, expected_row in [("aab", ("a", 2)), ("bb", ("b", 3)), ("c", ("b", 3))]:
        harness.deliver([banner_click(topic) for topic in topics])
        result_df = spark.read.parquet(f"{root}/{leaderboard.LEADERBOARD_TABLE}")
        assert_rows(result_df.select("topic", "clicks"), [expected_row])


def test_rows_after_cutoff_are_written_to_late_events_exactly_once(
    spark, odd_data, events, root
):
    StreamHarness(
        spark, root, reports.stream_purchases_with_cutoff
    ).deliver_with_a_crash(events)
    closed_df = spark.read.parquet(f"{root}/closed_daily_purchases")
    assert_tables_equal(closed_df, expected(odd_data, "stream_purchases_with_cutoff"))
    late_df = spark.read.parquet(f"{root}/{reports.LATE_EVENTS_TABLE}")
    assert late_df.columns == schema.EVENTS.names
    assert (
        0
        < late_df.count()
        == closed_df.agg(F.sum("late_sessions") + F.sum("late_orders")).first()[0]
    )


def test_dedupe_emits_each_event_exactly_once(spark, odd_data, events, root):
    StreamHarness(spark, root, loading.stream_dedupe_events).deliver_with_a_crash(
        events
    )
    result_df = spark.read.parquet(f"{root}/{loading.UNIQUE_EVENTS_TABLE}")
    assert set(result_df.columns) == set(schema.EVENTS.names)
    expected_table = expected(odd_data, "stream_dedupe_events")
    with_param_count_df = result_df.withColumn("param_count", param_count())
    assert_tables_equal(
        with_param_count_df.select(expected_table.column_names), expected_table
    )


def test_first_batch_does_not_write_or_read_fingerprints(spark, root, tmp_path):
    orders = [order(user=f"user {n}") for n in range(500)]
    with task_metrics(spark, tmp_path) as tasks:
        StreamHarness(spark, root, loading.stream_dedupe_events).deliver(
            orders + orders[:5]
        )
    assert_tables_equal(
        loading.unique_events_table(spark, root).read(), make_df(spark, orders)
    )
    assert rows_read(tasks) <= 5 * 505
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) == 505 + 500


@pytest.mark.parametrize("one_bucket", [False, True])
def test_drops_edge_case_duplicates_within_and_across_batches(
    spark, root, monkeypatch, one_bucket
):
    monkeypatch.setattr(loading, "BYTES_PER_FILE", 1000)
    if one_bucket:
        monkeypatch.setattr(loading, "_bucket", lambda: lit(0))
    null_event = partial(event, None, None, None, None)
    first_rows = [
        null_event(event_params=None),
        null_event(event_params=[None]),
        order(value=math.nan),
        order(),
    ]
    later_rows = [null_event(event_params=[]), order(value=0.0), order(user=None)]
    harness = StreamHarness(spark, root, loading.stream_dedupe_events)
    harness.deliver(first_rows + first_rows[:3])
    harness.forget_last_commit()
    harness.deliver(
        first_rows + later_rows + later_rows[:2],
        [order(value=-0.0, shard_date=march(9))],
    )
    assert_tables_equal(
        loading.unique_events_table(spark, root).read(),
        make_df(spark, first_rows + later_rows),
    )


def test_dedupe_handles_empty_first_batch(spark, root):
    harness = StreamHarness(spark, root, loading.stream_dedupe_events)
    harness.deliver([])
    harness.deliver([order(), order()])
    assert_tables_equal(
        loading.unique_events_table(spark, root).read(), make_df(spark, [order()])
    )


def test_dedupe_resumes_from_state_built_from_full_event_rows(spark, root):
    def build_dedupe_state(stream, root, once):
        fingerprinted_df = stream.withColumn("fingerprint", event_fingerprint())
        writer = fingerprinted_df.dropDuplicates(["fingerprint"]).writeStream.format(
            "noop"
        )
        return start(writer, root, loading.UNIQUE_EVENTS_TABLE, once)

    harness = StreamHarness(spark, root, build_dedupe_state)
    harness.deliver([order(at(1))])
    harness.job = loading.stream_dedupe_events
    harness.deliver([order(at(1)), order(at(2)), order(at(2))])
    assert_tables_equal(
        loading.unique_events_table(spark, root).read(), make_df(spark, [order(at(2))])
    )


def test_dedupe_plan_has_no_python_operators(spark, small_data, root, capsys):
    stream = DataFolder(spark, small_data).event_stream()
    await_queries(query := loading.stream_dedupe_events(stream, root, once=True))
    query.explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and "Python" not in plan


def test_ingests_each_export_line_exactly_once(spark, odd_data, root):
    harness = StreamHarness(
        spark, root, loading.stream_ingest_export_lines, schema.EXPORT_LINES
    )
    harness.deliver_with_a_crash(generate_edge_case_tables()["export_lines"])
    assert_tables_equal(
        summarize_ingestion(spark, root),
        expected(odd_data, "stream_ingest_export_lines"),
    )


def test_late_event_merges_visits_of_any_length(spark, root):
    start_ts, timeout = at(5), revisions.VISIT_TIMEOUT
    long_visit = [event("any", start_ts + i * timeout) for i in range(200)]
    next_visit_event = event("any", start_ts + 200 * timeout + 1)
    for batch_id, batch in enumerate(
        [long_visit[:150], [*long_visit[151:], next_visit_event], [long_visit[150]]]
    ):
        revisions.upsert_visits(make_df(spark, batch), root, str(batch_id))
    visits_df = revisions.read_visits(spark, root).select("started", "events")
    assert 199 * timeout > 4 * DAY
    assert_rows(visits_df, [(start_ts, 200), (next_visit_event["event_timestamp"], 1)])


def test_upserts_handle_extreme_timestamps(spark, root):
    timestamps = (-(2**63), at(5) * 1000, 2**63 - 1)
    batch_df = make_df(
        spark, [row for ts in timestamps for row in (banner_click("a", ts), order(ts))]
    )
    revisions.upsert_visits(batch_df, root, "0")
    revisions.upsert_assisted_orders(batch_df, root, "0")
    visits_df = revisions.read_visits(spark, root)
    orders_df = revisions.read_assisted_orders(spark, root)
    assert_rows(visits_df, [("u", ts, ts, 2, 0) for ts in timestamps])
    assert_rows(orders_df, [("u", ts, 1, ts) for ts in timestamps])


def test_late_click_updates_next_day_order(spark, root):
    after_utc_midnight = at(5, hour=8, minute=10)
    in_window = after_utc_midnight - 30 * MINUTE
    before_window = after_utc_midnight - 30 * MINUTE - 1
    orders = [order(after_utc_midnight), order(after_utc_midnight, "other")]
    for batch_id, batch in enumerate(
        [orders, [banner_click("a", in_window), banner_click("b", before_window)]]
    ):
        revisions.upsert_assisted_orders(make_df(spark, batch), root, str(batch_id))
    assert_rows(
        revisions.read_assisted_orders(spark, root),
        [
            ("u", after_utc_midnight, 1, in_window),
            ("other", after_utc_midnight, 0, None),
        ],
    )
