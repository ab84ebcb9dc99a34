"""Test DataFrame operators against brute-force results on random rows with a hot key and many ties."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from eventlens.operators import joins, ordering, ranking, timeline
from eventlens.operators.components import connected_components
from eventlens.operators.timeline import AsOfLookup, RunningAggregate
from tests.builders import make_df, march, make_rule_book
from tests.comparison import assert_rows
from tests.odd_data import RULES

KEYS = ["hot"] * 3 + ["a", "b", "", None]
ROW_SCHEMA = "key string, time bigint, kind bigint"

parametrize_slice_length = pytest.mark.parametrize("slice_length", [1, 7, 1000])


def random_rows(size: int = 300, keys=KEYS) -> list[tuple]:
    rng = random.Random(size)
    rows = [
        (rng.choice(keys), rng.randrange(-40, 40), rng.randrange(1, 5))
        for _ in range(size)
    ]
    return [*rows, (keys[0], -(2**63), 1), (keys[0], 2**63 - 1, 2)]


def sorted_rows_for_key(rows: list[tuple], key) -> list[tuple]:
    return sorted((time, kind) for row_key, time, kind in rows if row_key == key)


@parametrize_slice_length
def test_compute_running_aggregates(spark, slice_length):
    rows, expected = random_rows(), []
    for (key, row_time), size in Counter(row[:2] for row in rows).items():
        key_rows = sorted_rows_for_key(rows, key)
        last_time = max(
            (time for time, kind in key_rows if kind == 1 and time <= row_time),
            default=None,
        )
        running_sum = sum(kind for time, kind in key_rows if time <= row_time)
        expected.append((key, row_time, size, last_time, running_sum))
    aggregates = {
        "last": RunningAggregate(F.max, when(col("kind") == 1, col("time"))),
        "so_far": RunningAggregate(F.sum, col("kind")),
    }
    options = {"measures": [count("*").alias("size")], "slice_length": slice_length}
    df = make_df(spark, rows, ROW_SCHEMA)
    assert_rows(
        timeline.compute_running_aggregates(df, ["key"], "time", aggregates, **options),
        expected,
    )


@parametrize_slice_length
def test_aggregate_intervals(spark, slice_length):
    rows, intervals = random_rows(), {}
    for key, row_time, _ in rows:
        if starts := [
            time
            for time, kind in sorted_rows_for_key(rows, key)
            if kind == 1 and time <= row_time
        ]:
            intervals.setdefault((key, max(starts)), []).append(row_time)
    latest_start = RunningAggregate(F.max, when(col("kind") == 1, col("time")))
    df = make_df(spark, rows, ROW_SCHEMA)
    measures = {"size": count("*")}
    result_df = timeline.aggregate_intervals(
        df, ["key"], "time", latest_start, measures, slice_length=slice_length
    )
    assert_rows(
        result_df,
        [(*interval, max(times), len(times)) for interval, times in intervals.items()],
    )


@parametrize_slice_length
def test_lookup_as_of_times(spark, slice_length):
    rows, expected = random_rows(), []
    for (key, row_time, row_kind), size in Counter(rows).items():
        key_rows = sorted_rows_for_key(rows, key)
        before = [
            time for time, kind in key_rows if kind == 1 and 0 <= row_time - time <= 5
        ]
        after = [
            time for time, kind in key_rows if kind <= 2 and 0 <= time - row_time <= 2
        ]
        expected.append(
            (key, row_time, row_kind, size, max(before or [None]), min(after or [None]))
        )
    lookups = {
        "before": AsOfLookup(col("kind") == 1, 5),
        "after": AsOfLookup(col("kind") <= 2, 2, ahead=True),
    }
    size = count("*").alias("size")
    options = {"by": ["kind"], "measures": [size], "slice_length": slice_length}
    df = make_df(spark, rows, ROW_SCHEMA)
    assert_rows(
        timeline.lookup_as_of_times(df, ["key"], "time", lookups, **options), expected
    )


@parametrize_slice_length
def test_with_next_row(spark, slice_length):
    rows, expected = random_rows(), []
    for key in set(KEYS):
        key_rows = sorted_rows_for_key(set(rows), key)
        expected += [
            (key, *row, *next_row)
            for row, next_row in zip(key_rows, [*key_rows[1:], (None, None)])
        ]
    df = make_df(spark, rows, ROW_SCHEMA)
    result_df = timeline.with_next_row(
        df, ["key"], "time", ["kind"], slice_length=slice_length
    )
    assert_rows(result_df.select("key", "time", "kind", "next.*"), expected)


@parametrize_slice_length
def test_compute_funnel_depth(spark, slice_length):
    rows = random_rows(500, [str(n) for n in range(50)])
    depths = {}
    for key, _, step in sorted(rows):
        depths[key] = depths.get(key, 0) + (step == depths.get(key, 0) + 1)
    assert set(depths.values()) == {0, 1, 2, 3, 4}
    df = make_df(spark, rows, ROW_SCHEMA)
    result_df = timeline.compute_funnel_depth(
        df, ["key"], "time", "kind", 4, slice_length=slice_length
    )
    assert_rows(result_df, list(depths.items()))


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that a small DataFrame keeps multiple range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("many_ranges")
def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rows = random_rows() + [("hot", 0, 1)] * 200
    expected = [
        (key, *row, row_num)
        for key in set(KEYS)
        for row_num, row in enumerate(sorted_rows_for_key(rows, key), 1)
    ]
    df = make_df(spark, rows, ROW_SCHEMA).repartition(5)
    assert_rows(
        ordering.with_row_number(df, ["time", "kind"], "place", by=["key"]), expected
    )


@pytest.mark.usefixtures("many_ranges")
def test_percentiles_and_medians_are_exact(spark):
    rows = random_rows() + [("single", 3, 1)]
    groups = {
        key: [time for time, _ in sorted_rows_for_key(rows, key)] for key, _, _ in rows
    }
    df = make_df(spark, [*rows, ("a", None, 1), ("no values", None, 1)], ROW_SCHEMA)
    percents = (1, 50, 90, 100)
    positions = {f"p{percent}": ordering.nearest_rank(percent) for percent in percents}
    assert_rows(
        ordering.select_order_statistics(df, ["key"], "time", positions),
        [
            (
                key,
                len(times),
                *(times[-(-percent * len(times) // 100) - 1] for percent in percents),
            )
            for key, times in groups.items()
        ],
    )
    expected_medians = [
        (key, len(times), float(statistics.median(times)))
        for key, times in groups.items()
    ]
    counts_df = df.groupBy("key", "time", "kind").count()
    assert_rows(ordering.compute_exact_medians(df, ["key"], "time"), expected_medians)
    assert_rows(
        ordering.compute_exact_medians(counts_df, ["key"], "time", weight="count"),
        expected_medians,
    )


def test_top_k_per_group(spark):
    rows, expected = random_rows(), []
    for key in set(KEYS):
        top_rows = sorted(
            sorted_rows_for_key(rows, key), key=lambda row: (-row[0], row[1])
        )[:3]
        expected += [(key, *row, rank) for rank, row in enumerate(top_rows, 1)]
    df = make_df(spark, rows, ROW_SCHEMA)
    assert_rows(ranking.top_k_per_group(df, ["key"], "time", 3, ["kind"]), expected)


def test_first_row_per_key_sorts_nulls_last_and_returns_whole_rows(spark):
    rows = [("a", None, 1), ("a", 2, None), ("a", 2, 9), ("a", 3, 0), ("b", None, None)]
    result_df = ranking.first_row_per_key(
        make_df(spark, rows, ROW_SCHEMA), ["key"], ["time", "kind"]
    )
    assert_rows(result_df, [("a", 2, 9), ("b", None, None)])


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 150)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_rows(
        connected_components(make_df(spark, edges * 2, "a int, b int"), "a", "b"),
        expected,
    )


def test_date_range_join(spark):
    day_ranges = [(-40, 45), (3, 3), (9, 2), (0, 1), (400, 500)]
    days = range(-60, 60, 3)
    ranges_df = make_df(
        spark, [(march(a), march(b)) for a, b in day_ranges], "start date, end date"
    )
    days_df = make_df(spark, [(march(day),) for day in days], "day date")
    expected = [
        (march(a), march(b), march(d))
        for a, b in day_ranges
        for d in days
        if a <= d <= b
    ]
    assert_rows(joins.join_date_ranges(ranges_df, days_df, "day"), expected)


@pytest.mark.parametrize("unused", [0, 5000])
def test_first_matching_rule_sets_label_regardless_of_rule_count(spark, unused):
    texts = ["", "north", "northsouth", "50%_", "50%x", "😀", "sou", "a\n折價券", ".*"]
    texts.append("x" * 3000 + "south")

    def expected_label(text: str, rule_set: str) -> str:
        matching_rules = (
            rule for rule in sorted(RULES) if rule[1] == rule_set and rule[2] in text
        )
        return next((rule[3] for rule in matching_rules), "Others")

    rule_book = make_rule_book(
        spark, [*RULES, *((-n, "store", f"unused {n}", "") for n in range(unused))]
    )
    df = make_df(spark, [(text,) for text in [*texts, *texts, None]], "text string")
    store_labels = [(text, expected_label(text, "store")) for text in texts]
    assert_rows(
        rule_book.label(df, "text", "store"),
        [*store_labels, *store_labels, (None, None)],
    )
    all_labels = [
        (t, name, expected_label(t, name))
        for t in texts
        for name in ("store", "offer", "aisle")
    ]
    assert_rows(rule_book.label_under_every_set(df, "text"), all_labels * 2)


def test_every_text_is_unmatched_without_rules(spark):
    rule_book = make_rule_book(spark, [])
    df = make_df(spark, [("north",)], "text string")
    assert_rows(rule_book.label(df, "text", "store"), [("north", "Others")])
    assert_rows(rule_book.label_under_every_set(df, "text"), [])


def test_cumulative_share_accumulates_across_blocks(spark):
    df = spark.range(1, 5).select((col("id") * 60_000).alias("position"), "id")
    shares_df = ordering.with_cumulative_share(df, "position", "id", "share").drop(
        "position"
    )
    assert_rows(shares_df, [(1, 0.1), (2, 0.3), (3, 0.6), (4, 1.0)])
