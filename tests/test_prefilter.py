"""Test the Bloom prefilter, and that jobs that copy the event log shuffle only rows that may change."""

import math
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif

from eventlens.catalog import cross_check_sql, named_queries
from eventlens.loading import dedupe
from eventlens.operators import prefilter
from eventlens.sources.sinks import MAX_OPEN_FILES_KEY
from tests.builders import at, make_df, march, order, write_data_dir
from tests.comparison import assert_rows, assert_tables_equal, run_duckdb_query
from tests.odd_data import payload_of
from tests.task_metrics import shuffle_write_bytes, task_metrics

EVENTS, NOTE_BYTES = 1000, 2000


@pytest.fixture(scope="module")
def bulky_data(tmp_path_factory) -> str:
    """Write a dataset of large events, with a few cross-shard duplicates and a few corrections."""
    rng = random.Random(1)
    # The notes are synthetic random hex digits, so that they do not compress.
    notes = [rng.randbytes(NOTE_BYTES // 2).hex() for _ in range(EVENTS)]
    events = [
        order(at(1 + n % 3), f"user {n}", note=note) for n, note in enumerate(notes)
    ]
    duplicates = [event | {"shard_date": march(9)} for event in events[:5]]
    export_lines = [
        (
            n,
            f"events_{event['shard_date']:%Y%m%d}",
            payload_of(event | {"platform": "WEB"}),
        )
        for n, event in enumerate(events[3:8])
    ]
    data_dir = tmp_path_factory.mktemp("bulky")
    return write_data_dir(
        data_dir, app_events=events + duplicates, export_lines=export_lines
    )


def assert_correct_with_small_shuffle(
    spark, query_name: str, data_dir: str, metrics_dir: Path
) -> None:
    query = named_queries()[query_name]
    with task_metrics(spark, metrics_dir) as tasks:
        result = query(spark, data_dir).toArrow()
    assert_tables_equal(result, run_duckdb_query(data_dir, cross_check_sql(query)))
    assert 0 < shuffle_write_bytes(tasks) < EVENTS * NOTE_BYTES / 4
    assert spark.conf.get(MAX_OPEN_FILES_KEY, None) is None


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(prefilter.MAX_WORDS, 100), (4, 9000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(prefilter, "MAX_WORDS", max_words)
    key = nullif("id", lit(0)).alias("key")
    might_contain = prefilter.bloom_might_contain(
        spark.range(1000).select(key), key.cast("int")
    )
    matched_df, unmatched_df = prefilter.split(spark.range(10_000), might_contain)
    assert matched_df.filter("id < 1000").count() == 1000
    assert matched_df.filter("id >= 1000").count() <= most_others
    assert_tables_equal(matched_df.union(unmatched_df), spark.range(10_000))


def test_no_rows_match_empty_filter_or_null_condition(spark):
    for condition in (
        prefilter.bloom_might_contain(spark.range(0), col("id")),
        col("id") > lit(None),
    ):
        matched_df, unmatched_df = prefilter.split(spark.range(2), condition)
        assert_rows(matched_df, [])
        assert_rows(unmatched_df, [(0,), (1,)])


def test_duplicate_prefilter_ignores_sign_of_zero_and_nan(spark):
    events_df = make_df(
        spark, [order(value=value) for value in (0.0, -0.0, math.nan, -math.nan)]
    )
    assert events_df.filter(dedupe.may_have_duplicates(events_df)).count() == 4


def test_publish_from_deliveries_avoids_full_shuffle(spark, bulky_data, tmp_path):
    assert_correct_with_small_shuffle(
        spark, "publish_from_deliveries", bulky_data, tmp_path
    )


def test_upsert_delivered_events_avoids_full_shuffle(spark, bulky_data, tmp_path):
    assert_correct_with_small_shuffle(
        spark, "upsert_delivered_events", bulky_data, tmp_path
    )


def test_dedupe_events_avoids_full_shuffle(spark, bulky_data, tmp_path):
    assert_correct_with_small_shuffle(spark, "dedupe_events", bulky_data, tmp_path)


def test_stream_dedupe_events_avoids_full_shuffle(spark, bulky_data, tmp_path):
    assert_correct_with_small_shuffle(
        spark, "stream_dedupe_events", bulky_data, tmp_path
    )
