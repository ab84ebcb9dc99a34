"""Tests for event table shard compaction, including concurrent appends and crash recovery."""

import math
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql.functions import array, col, lit

from eventlens import cli
from eventlens.loading import compaction
from eventlens.sources import schema
from eventlens.sources.sinks import Table
from tests.builders import at, list_parquet_files, event, make_df, march, order
from tests.comparison import assert_rows, assert_tables_equal
from tests.failures import stopped_while_moving_files
from tests.task_metrics import rows_read, task_metrics

RUN_DATE = march(6)
LOADED_EVENTS = [order(at(day), None, b=math.nan, a=-0.0) for day in (1, 1, 2, 3)]


@pytest.fixture
def table(spark, root) -> Table:
    """Create a table with two settled shards and one unsettled shard, each with three files."""
    events_table = Table(
        spark, root, "events", schema.EVENTS, partition_by="shard_date"
    )
    for _ in range(3):
        events_table.append(make_df(spark, LOADED_EVENTS))
    return events_table


def test_compacts_only_settled_shards_and_is_idempotent(spark, table):
    unsettled_files = list_parquet_files(table.partition_path(march(3)))
    summary_df = compaction.compact_event_shards(spark, table.path, RUN_DATE)
    expected = [(march(1), True, 3, 1), (march(2), True, 3, 1), (march(3), False, 3, 3)]
    assert_rows(summary_df.drop("bytes"), expected)
    assert_tables_equal(table.read(), make_df(spark, LOADED_EVENTS * 3))

    compacted_files = list_parquet_files(table.path)
    cli.main(["compact", table.path, "--date", str(RUN_DATE)])
    assert unsettled_files <= compacted_files == list_parquet_files(table.path)


def test_file_count_is_bounded_by_target_file_size(spark, table):
    target_bytes = (
        max(file.stat().st_size for file in list_parquet_files(table.path)) * 3 // 2 + 1
    )
    summary_df = compaction.compact_event_shards(
        spark, table.path, RUN_DATE, target_bytes
    ).filter("settled")
    assert all(
        row.files_after <= math.ceil(row.bytes / target_bytes)
        for row in summary_df.collect()
    )


def test_each_task_writes_at_most_one_file(spark, root, tmp_path):
    table = Table(spark, root, "events", schema.EVENTS, partition_by="shard_date")
    batch_df = make_df(
        spark, [order(at(day), f"user {n}") for day in range(1, 21) for n in range(5)]
    )
    for _ in range(2):
        table.append(batch_df)
    with task_metrics(spark, tmp_path) as tasks:
        compaction.compact_event_shards(spark, table.path, march(31))
    assert max(task["Output Metrics"]["Records Written"] for task in tasks) == 10
    assert_tables_equal(table.read(), batch_df.union(batch_df))


def test_preserves_rows_appended_during_compaction(spark, table, monkeypatch):
    original_merge = compaction._merge
    late_events = [order(at(1), "late")]

    def merge_then_append(*args):
        original_merge(*args)
        table.append(make_df(spark, late_events))
        monkeypatch.undo()

    monkeypatch.setattr(compaction, "_merge", merge_then_append)
    compaction.compact_event_shards(spark, table.path, RUN_DATE)
    assert_tables_equal(table.read(), make_df(spark, LOADED_EVENTS * 3 + late_events))


@pytest.mark.parametrize("moves", [1, 7, 8])
def test_restart_completes_file_swap_without_data_loss_or_duplicates(
    spark, table, moves
):
    with stopped_while_moving_files(after=moves):
        compaction.compact_event_shards(spark, table.path, RUN_DATE)
    compaction.compact_event_shards(spark, table.path, RUN_DATE)
    assert_tables_equal(table.read(), make_df(spark, LOADED_EVENTS * 3))
    assert len(list_parquet_files(table.partition_path(march(1)))) == 1


def test_checksum_mismatch_preserves_original_files(spark, table, monkeypatch):
    original_checksums = compaction._checksums
    original_files = list_parquet_files(table.path)

    def checksums_with_missing_rows(df):
        return original_checksums(
            df.limit(1) if "merged" in Path(df.inputFiles()[0]).parts else df
        )

    monkeypatch.setattr(compaction, "_checksums", checksums_with_missing_rows)
    for _ in range(2):
        with pytest.raises(compaction.CompactionError):
            compaction.compact_event_shards(spark, table.path, RUN_DATE)
    assert original_files <= list_parquet_files(table.path)
    assert_tables_equal(table.read(), make_df(spark, LOADED_EVENTS * 3))


def test_reads_original_and_compacted_files_once_each(spark, table, tmp_path):
    edge_case_events = [
        event(None, None, None, None, shard_date=march(1), event_params=params)
        for params in (None, None, [], [None])
    ]
    table.append(make_df(spark, edge_case_events))
    settled_row_count = table.read().filter(col("shard_date") < march(3)).count()
    with task_metrics(spark, tmp_path) as tasks:
        compaction.compact_event_shards(spark, table.path, RUN_DATE)
    assert_tables_equal(
        table.read(), make_df(spark, LOADED_EVENTS * 3 + edge_case_events)
    )
    assert rows_read(tasks) == 2 * settled_row_count


def test_rows_written_to_wrong_shard_fail_validation(spark, table, monkeypatch):
    df_class = type(table.empty())
    original_files = list_parquet_files(table.path)
    original_repartition = df_class.repartitionById

    def repartition_into_one_shard(*args):
        return original_repartition(*args).withColumn("shard_date", lit(march(1)))

    monkeypatch.setattr(df_class, "repartitionById", repartition_into_one_shard)
    with pytest.raises(compaction.CompactionError):
        compaction.compact_event_shards(spark, table.path, RUN_DATE)
    assert original_files <= list_parquet_files(table.path)


def test_double_counted_task_metrics_do_not_fail_validation(spark, table, monkeypatch):
    get_metrics = Observation.get.fget
    doubled_metrics = property(
        lambda obs: {name: 2 * total for name, total in get_metrics(obs).items()}
    )
    monkeypatch.setattr(Observation, "get", doubled_metrics)
    compaction.compact_event_shards(spark, table.path, RUN_DATE)
    assert len(list_parquet_files(table.partition_path(march(1)))) == 1
    assert_tables_equal(table.read(), make_df(spark, LOADED_EVENTS * 3))


def test_compacting_empty_files_produces_no_output(spark, root):
    for _ in range(2):
        make_df(spark, []).drop("shard_date").write.parquet(
            f"{root}/shard_date={march(1)}", "append"
        )
    assert_rows(compaction.compact_event_shards(spark, root, RUN_DATE), [])


def test_spark_session_can_apply_ml_model_after_compaction(spark, table):
    compaction.compact_event_shards(spark, table.path, RUN_DATE)
    features = array_to_vector(array("id")).alias("features")
    train_df = spark.range(2).select(features, col("id").alias("label"))
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )
