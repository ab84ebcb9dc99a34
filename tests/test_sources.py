"""Test reading inputs and writing output and intermediate tables."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventlens.sources import schema, shard_folders, updates, workspace
from eventlens.sources.sinks import FORMAT_OPTIONS, Table, write_table
from eventlens.sources.statements import run_event_sql
from eventlens.sources.tables import DataFolder, read_events
from eventlens.sources.updates import ChangeLog, TableUpdater
from eventlens.sources.window import ShardWindow, today
from tests.builders import at, list_parquet_files, make_df, march, session
from tests.comparison import assert_rows, assert_tables_equal
from tests.failures import stopped_while_moving_files, stopped_while_writing
from tests.odd_data import TOPICS

ROW_SCHEMA = "n bigint, day date"


def test_default_window_is_31_days_ending_today():
    window = ShardWindow.resolve()
    assert (window.start, window.end) == (today() - timedelta(days=30), today())
    assert ShardWindow.resolve(end=march(31)).period == "2024/03/01~2024/03/31"
    assert ShardWindow.resolve(march(9), march(2)).shard_keys == (
        "20240309",
        "20240302",
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_strings_round_trip_in_every_file_format(spark, root, file_format):
    texts = [
        *TOPICS,
        None,
        '""',
        '"',
        '\\"',
        "#note",
        "\r",
        "\n",
        "\t",
        "\ufeff",
        "a\0b",
        " , ",
    ]
    rows = [(text, n, text) for n, text in enumerate(texts)]
    df = make_df(spark, rows, "first string, n bigint, last string")
    write_table(df.withColumn("n", lit(-1)), root, "texts", file_format=file_format)
    assert_rows(write_table(df, root, "texts", file_format=file_format), rows)


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_table_name_rejects_path_traversal(spark, root, name):
    with pytest.raises(ValueError, match="one word"):
        Table(spark, root, name, schema.EVENTS)


def test_replace_partitions_clears_listed_partitions_and_preserves_others(spark, root):
    df = make_df(spark, [(n, march(n)) for n in (1, 2, 3)], ROW_SCHEMA)
    table = Table(spark, root, "days", df.schema, partition_by="day")
    assert_rows(table.read(), [])
    table.overwrite(df)
    table.replace_partitions(
        make_df(spark, [(20, march(2))], ROW_SCHEMA), map(march, (2, 3, 4))
    )
    assert_rows(table.read(), [(1, march(1)), (20, march(2))])


def test_interrupted_update_is_recovered_on_open(spark, root):
    df = make_df(spark, [(n, march(1)) for n in (1, 2, 3)], ROW_SCHEMA)
    table = Table(spark, root, "days", df.schema)
    table.overwrite(df)
    with stopped_while_writing("days", "overwrite"):
        TableUpdater(table).apply(
            "times/ten", table.read().withColumn("n", col("n") * 10)
        )
    assert TableUpdater(table).journal.steps() == ["times/ten"]
    assert_rows(table.read().select("n"), [(10,), (20,), (30,)])


def test_interrupted_append_is_recovered_on_open(spark, root):
    df = make_df(spark, [(n, march(n)) for n in (1, 2, 3)], ROW_SCHEMA)
    table = Table(spark, root, "days", df.schema, partition_by="day")
    with stopped_while_moving_files():
        TableUpdater(table).append("first", df)
    assert TableUpdater(table).journal.steps() == ["first"]
    assert_tables_equal(table.read(), df)


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_change_log_is_compacted_automatically(spark, root, monkeypatch, partition_by):
    monkeypatch.setattr(updates, "SPARE_FILES", 2)
    change_df = make_df(spark, [(1, march(1))], ROW_SCHEMA)
    table = Table(spark, root, "days", change_df.schema, partition_by)
    change_log = ChangeLog(
        table, lambda df: df.groupBy("day").agg(F.sum("n").alias("n"))
    )
    for step in range(5):
        change_log.record(str(step), change_df)
    assert_rows(change_log.read(), [(march(1), 5)])
    assert len(list_parquet_files(table.path)) <= 2


def test_daily_shard_folders_are_read_as_event_log(spark, odd_data, root):
    data = DataFolder(spark, odd_data)
    shard_folders.write_shard_folders(data.events().limit(3), root)
    shard_folders.write_shard_folders(data.events(), root)
    shard_folders.write_shard_folders(
        data.intraday_events(), root, shard_folders.INTRADAY_PREFIX
    )
    assert_tables_equal(read_events(spark, root), data.events())


def test_suffix_range_prunes_other_shard_folders(spark, root):
    shard_folders.write_shard_folders(
        make_df(spark, [session(at(day)) for day in (1, 2, 3)]), root
    )
    for file in list_parquet_files(Path(root, "events_20240303")):
        # Deliberately corrupt this shard so that any attempt to read it fails.
        file.write_text("not Parquet")
    scanned_df = shard_folders.read_shard_folders(spark, root, ("20240301", "20240302"))
    expected = [("20240301", march(1)), ("20240302", march(2))]
    assert_rows(scanned_df.select("suffix", "shard_date"), expected)
    assert_rows(
        shard_folders.read_shard_folders(spark, root, ("20250101", "20250131")), []
    )
    assert (
        read_events(spark, root)
        .filter(ShardWindow(march(1), march(2)).covers())
        .count()
        == 2
    )


def test_bound_parameters_prevent_sql_injection(spark):
    events_df = make_df(spark, [session(user="o'neil"), session(user="other")])
    statement = "SELECT count(*) FROM app_events WHERE user_pseudo_id = :user"
    assert_rows(run_event_sql(events_df, statement, {"user": "o'neil"}), [(1,)])
    assert_rows(run_event_sql(events_df, statement, {"user": "x' OR '1' = '1"}), [(0,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_SETTING)
    assert materialized_df.inputFiles() and all(
        checkpoint_dir in file for file in materialized_df.inputFiles()
    )


def test_scratch_table_is_deleted_on_context_exit(spark):
    with workspace.ScratchTable(spark.range(3), "numbers") as df:
        files = [Path(file.removeprefix("file://")) for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_SETTING):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
