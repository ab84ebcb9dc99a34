"""Tests for the output, idempotency and crash recovery of the loading jobs."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import day

from eventlens.loading import dedupe, deliveries, ingest, intraday, reconciliation
from eventlens.quality.shards import validate_event_shards
from eventlens.sources import schema
from eventlens.sources.shard_versions import ShardedLog
from eventlens.sources.tables import DataFolder, read_events
from tests.builders import (
    make_arrow_table,
    at,
    list_parquet_files,
    entry,
    make_df,
    march,
    order,
    session,
)
from tests.comparison import assert_rows, assert_tables_equal
from tests.failures import stopped_while_writing
from tests.odd_data import payload_of


def make_export_df(spark, events_by_id: dict[int, dict]):
    """Build a DataFrame of export lines from events keyed by line ID."""
    lines = [
        (line_id, f"events_{e['shard_date']:%Y%m%d}", payload_of(e))
        for line_id, e in events_by_id.items()
    ]
    return make_df(spark, lines, schema.EXPORT_LINES)


def test_exported_events_round_trip_through_ingestion(spark, root):
    loaded_at = datetime(2024, 4, 1)
    typed_params = [entry("k", value) for value in ('é"\n😀', 2**62, 0.1)]
    param_lists = [None, [], [None, entry(None, None), *typed_params]]
    events = [
        order(user=None, event_params=entries, loaded_at=loaded_at)
        for entries in param_lists
    ]
    ingest.ingest_export_lines(
        make_export_df(spark, dict(enumerate(events))), root, loaded_at
    )
    ingested_df = ingest.ingested_table(spark, root).read()
    assert_tables_equal(ingested_df.drop("line_id"), make_df(spark, events))


@pytest.mark.parametrize("broken", [ingest.INGESTED_TABLE, ingest.QUARANTINE_TABLE])
def test_ingests_each_line_exactly_once_after_crash_and_rerun(
    spark, odd_data, root, broken
):
    lines_df = DataFolder(spark, odd_data).export_lines()
    with stopped_while_writing(broken, "append"):
        ingest.ingest_export_lines(lines_df, root)
    for _ in range(2):
        ingest.ingest_export_lines(lines_df, root)
    ingested_df = ingest.ingested_table(spark, root).read().select("line_id")
    rejected_df = ingest.quarantine_table(spark, root).read().select("line_id")
    assert_tables_equal(ingested_df.union(rejected_df), lines_df.select("line_id"))


def test_quarantine_check_overwrites_previous_result_but_keeps_ingest_rejects(
    spark, root
):
    def make_invalid_line_df(line_id: int):
        return make_df(spark, [(line_id, "debug", "{}")], schema.EXPORT_LINES)

    ingest.ingest_export_lines(make_invalid_line_df(0), root)
    for line_id in (1, 2):
        quarantined_df = ingest.quarantine_export_lines(
            make_invalid_line_df(line_id), root
        )
    assert_rows(quarantined_df, [(2, "debug", "not_daily", "{}")])
    assert_rows(
        ingest.quarantine_table(spark, root).read(), [(0, "debug", "not_daily", "{}")]
    )


def test_upsert_keeps_latest_delivery_regardless_of_merge_order(spark, root):
    existing_events = (
        [order(at(1), None)] * 2 + [order(at(1), "kept")] * 2 + [order(at(2))]
    )
    log = ShardedLog(make_df(spark, existing_events))
    newer_df = make_export_df(
        spark, {9: order(at(1), None, "NEW"), 8: order(at(3), "added")}
    )
    older_df = make_export_df(
        spark, {4: order(at(1), None, "OLD"), 5: order(at(1), "added")}
    )
    deliveries.upsert_delivered_events(log, newer_df, root)
    unaffected_shard = Path(root, deliveries.MERGED_TABLE, "shard_date=2024-03-02")
    original_files = list_parquet_files(unaffected_shard)

    with stopped_while_writing(deliveries.MERGED_TABLE, "replace_partitions"):
        deliveries.upsert_delivered_events(log, older_df, root)
    for lines_df in (older_df, newer_df):
        merged_df = deliveries.upsert_delivered_events(log, lines_df, root)
        assert_rows(
            merged_df.select(
                day("shard_date"), "user_pseudo_id", "platform", "line_id"
            ),
            [
                *[(1, None, "NEW", 9), (1, "added", "IOS", 5), (3, "added", "IOS", 8)],
                *[
                    (1, "kept", "IOS", None),
                    (1, "kept", "IOS", None),
                    (2, "u", "IOS", None),
                ],
            ],
        )
    assert original_files and list_parquet_files(unaffected_shard) == original_files


def test_final_shard_permanently_replaces_provisional_shard(spark, root):
    final_log = ShardedLog(
        make_df(spark, [session(at(1)), session(at(2)), session(at(2))])
    )
    provisional_log = ShardedLog(
        make_df(spark, [session(at(2), "withdrawn"), session(at(3))])
    )
    with stopped_while_writing(intraday.CURRENT_TABLE, "replace_partitions", after=1):
        intraday.merge_intraday_events(final_log, provisional_log, root)
    intraday.merge_intraday_events(final_log, provisional_log, root)
    intraday.write_provisional_shards(provisional_log, root)
    current_df = intraday.current_table(spark, root).read()
    assert_rows(
        current_df.select(day("shard_date"), "user_pseudo_id", "status"),
        [
            (1, "u", "final"),
            (2, "u", "final"),
            (2, "u", "final"),
            (3, "u", "provisional"),
        ],
    )


def test_deduplication_keeps_first_loaded_row_and_respects_param_order(spark):
    first_loaded = order(a=1, b=2, shard_date=march(9), loaded_at=datetime(2024, 3, 9))
    distinct_events = [
        first_loaded,
        order(b=2, a=1),
        order(event_params=None),
        order(event_params=[]),
    ]
    duplicate = order(a=1, b=2, shard_date=march(6), loaded_at=datetime(2024, 3, 10))
    deduplicated_df = dedupe.without_copies(
        make_df(spark, [duplicate, *distinct_events])
    )
    assert_tables_equal(deduplicated_df, make_df(spark, distinct_events))


def test_deduplication_is_idempotent(spark, odd_data, root):
    dedupe.dedupe_events(read_events(spark, odd_data), root)
    rerun_df = dedupe.dedupe_events(
        spark.read.parquet(f"{root}/{dedupe.CLEAN_TABLE}"), f"{root}/again"
    )
    assert rerun_df.agg(F.max("rows_removed")).first()[0] == 0


def test_reconciliation_matches_provisional_and_final_rows_one_to_one(spark, root):
    original = order(value=5, other=math.nan)
    reordered = order(other=math.nan, value=5)
    provisional_df = make_df(
        spark, [original] * 3 + [order(event_params=None), order(at(6))]
    )
    final_df = make_df(
        spark, [original, reordered, order(event_params=[]), order(at(4))]
    )
    summary_df = reconciliation.reconcile_intraday_shards(
        final_df, provisional_df, root
    )
    assert_rows(summary_df.drop("event_name"), [(march(5), 4, 3, 1, 3, 2, 10.0, 5.0)])
    differences_df = spark.read.parquet(f"{root}/{reconciliation.DIFFERENCES_TABLE}")
    assert_rows(
        differences_df.select("event_params.key", "change", "rows"),
        [(["value", "other"], "withdrawn", 2), (None, "withdrawn", 1)]
        + [(["other", "value"], "added", 1), ([], "added", 1)],
    )


@pytest.mark.parametrize("through_spark_only", [False, True])
def test_schema_validation_reports_only_the_invalid_file(
    spark, tmp_path, root, through_spark_only
):
    valid_table = make_arrow_table([session(entry="icon")], schema.EVENTS)
    invalid_table = valid_table.drop_columns(
        ["platform", "event_timestamp", "event_params"]
    )
    invalid_table = invalid_table.append_column("event_timestamp", [["1"]])
    invalid_table = invalid_table.append_column("event_params", [[[{"key": "entry"}]]])
    (events_dir := tmp_path / "app_events.parquet").mkdir()
    pq.write_table(valid_table, events_dir / "a.parquet")
    data_dir = str(tmp_path)
    if through_spark_only:
        mount_key = "fs.viewfs.mounttable.test.link./in"
        spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
        data_dir = "viewfs://test/in"
    assert validate_event_shards(DataFolder(spark, data_dir), root).count() == 1

    pq.write_table(invalid_table, events_dir / "b 1.parquet")
    error_pattern = "event_timestamp is string.*platform is missing.*event_params is array.*/b 1.parquet"
    with pytest.raises(
        schema.SchemaError, match=f"{error_pattern}\nFaulty files in all: 1"
    ):
        validate_event_shards(DataFolder(spark, data_dir), root)
