"""Test the command-line interface."""

from pathlib import Path

import pytest

from eventlens import cli
from eventlens.catalog import cross_check_sql, named_queries
from tests.builders import at, march, order, session, write_data_dir
from tests.comparison import (
    assert_rows,
    assert_tables_equal,
    run_duckdb_query,
    fetch_sql_rows,
)

END_DATE_ARG = "--end 2024-03-31"

# Maps each command (without its directory arguments) to a table it must write.
JOBS = {
    f"report top_banners {END_DATE_ARG}": "top_banners",
    f"restate {END_DATE_ARG}": "purchase_restatements",
    "backfill --run-id night": "daily_sessions_by_request",
    "export": "banner_clicks_parquet",
    f"export-shards {END_DATE_ARG}": "events_20240301",
    "rollup": "daily_rollup",
    "rollup --since 2024-03-25": "daily_rollup",
    "profiles --until 2024-03-15T08:00+08:00": "user_profiles",
    "ingest": "ingested_events",
    "quarantine": "checked_quarantine",
    "merge-deliveries": "merged_events",
    "merge-intraday": "current_events",
    "reconcile": "intraday_differences",
    f"publish-clean {END_DATE_ARG}": "manifest",
    "dedupe": "clean_events",
    "validate": "shard_validation",
    "reach": "shard_summaries",
    "sample --seed 1": "event_sample",
    "segment": "user_segments",
    f"propensity {END_DATE_ARG}": "purchase_propensity",
    "stream top_banners --once": "live_top_banners",
    "stream ingest_export_lines --once": "ingested_events",
}


@pytest.mark.parametrize("line", JOBS)
def test_job_writes_output_table(spark, small_data, root, line):
    cli.main([*line.split(), "--data", small_data, "--out", root])
    assert not spark.read.parquet(f"{root}/{JOBS[line]}").isEmpty()


def test_digest_and_dashboard_match_duckdb_after_publish(spark, small_data, root):
    cli.main(["publish", *END_DATE_ARG.split(), "--data", small_data, "--out", root])
    cli.main(["digest", "--date", "2024-03-31", "--out", root])
    cli.main(["dashboard", *END_DATE_ARG.split(), "--data", small_data, "--out", root])
    for table in ("digest", "dashboard", "chart_guides"):
        expected = run_duckdb_query(
            small_data, cross_check_sql(named_queries()[f"publish_{table}"])
        )
        assert_tables_equal(spark.read.parquet(f"{root}/{table}"), expected)


def test_validation_failure_exits_with_error_message(spark, root):
    with pytest.raises(
        SystemExit, match="digest: report daily_purchases is not published"
    ):
        cli.main(["digest", "--out", root])
    spark.range(1).write.parquet(f"{root}/app_events.parquet")
    with pytest.raises(SystemExit, match="validate: column shard_date is missing"):
        cli.main(["validate", "--data", root, "--out", root])


def test_sql_with_parameters(spark, small_data, root):
    statement = "SELECT count(*) AS n FROM app_events WHERE event_name = :name"
    parameters = '{"name": "search"}'
    cli.main(
        [
            "sql",
            statement,
            "--parameters",
            parameters,
            "--data",
            small_data,
            "--save",
            root,
        ]
    )
    expected = fetch_sql_rows(small_data, statement.replace(":name", "'search'"))
    assert_rows(spark.read.parquet(f"{root}/sql_result"), expected)


def test_named_query_applies_date_range_and_saves_result(spark, small_data, root):
    date_args = ["--start", "2024-03-02", "--end", "2024-03-03"]
    output_args = ["--save", root, "--format", "json"]
    cli.main(
        ["query", "filter_shard_range", *date_args, "--data", small_data, *output_args]
    )
    saved_df = spark.read.json(str(Path(root, "filter_shard_range")))
    assert_rows(
        saved_df.select("shard_date").distinct(), [("2024-03-02",), ("2024-03-03",)]
    )


def test_streams_and_named_queries_accept_time_zone(spark, tmp_path, root):
    data_dir = write_data_dir(
        tmp_path / "data", app_events=[session(at(5, 1)), order(at(5, 1))]
    )
    report_args = ["daily_purchases", "--zone", "UTC", "--data", data_dir]
    cli.main(["stream", *report_args, "--once", "--out", root])
    cli.main(["query", *report_args, *END_DATE_ARG.split(), "--save", root])
    for table in ("live_daily_purchases", "daily_purchases"):
        assert_rows(spark.read.parquet(f"{root}/{table}").select("date"), [(march(4),)])


def test_list_describes_every_query_in_one_line(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(len(line.split()) > 3 for line in lines)


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    for name, query in named_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in text
