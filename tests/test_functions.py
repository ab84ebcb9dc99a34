"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, date_add, lit

from eventlens import vocabulary as names
from eventlens.functions import content, dates, labels, numbers, params
from tests.builders import EPOCH, MICROSECOND, entry, event, make_df, order


@pytest.fixture(scope="module")
def value(spark):
    """Return the input column of the expression under test."""
    return col("value")


def evaluate_expression(df, expression) -> list:
    return df.select(expression).toArrow()[0].to_pylist()


def assert_expression_results(spark, data_type: str, expression, cases: dict) -> None:
    """Assert that an expression on the `value` column maps each key in `cases` to its value."""
    df = make_df(spark, [(input_value,) for input_value in cases], f"value {data_type}")
    assert dict(zip(cases, evaluate_expression(df, expression))) == cases


def test_amount_uses_first_valid_value_or_price_field(spark):
    cases = [
        ((10.5, 3, 7.0, 2), 10.5),
        ((0.0, 3, 7.0, 2), 3.0),
        ((None, 0, 7.0, 2), 7.0),
        ((math.nan, None, -0.0, 2), 2.0),
        ((-4.0, 3, None, None), -4.0),
        ((math.inf, 3, None, None), math.inf),
        ((0.0, 0, 0.0, 0), None),
        ((None, None, None, None), None),
    ]
    orders = [
        order(
            price={"double_value": c, "int_value": d},
            value={"double_value": a, "int_value": b},
        )
        for (a, b, c, d), _ in cases
    ]
    assert evaluate_expression(make_df(spark, orders), params.amount()) == [
        amount for _, amount in cases
    ]


def test_amount_ignores_string_values(spark):
    assert evaluate_expression(
        make_df(spark, [order(value="12")]), params.amount()
    ) == [None]


def test_param_lookup_uses_first_match_even_if_value_is_null(spark):
    param_lists = [
        None,
        [],
        [None, entry(None, "x"), entry("content", "found")],
        [entry("content", 1), entry("content", "later")],
        [entry("Content", "other key")],
    ]
    df = make_df(spark, [event("any", event_params=entries) for entries in param_lists])
    assert evaluate_expression(df, params.content()) == [
        None,
        None,
        "found",
        None,
        None,
    ]
    assert evaluate_expression(df, params.param_count()) == [None, 0, 3, 2, 1]


def test_strict_param_lookup_reports_duplicate_key(spark):
    params_with_duplicate = [
        entry("price", 1),
        entry("price", 1),
        entry("content", "once"),
    ]
    df = make_df(spark, [order(event_params=params_with_duplicate)])
    assert evaluate_expression(df, params.content(strict=True)) == ["once"]
    with pytest.raises(SparkRuntimeException, match="'price' occurs more than once"):
        df.select(params.amount(strict=True)).collect()


def test_banner_topic_always_strips_last_character(spark, value):
    cases = {
        "north_Banner@{tea}": "tea",
        "north_Banner@{tea": "te",
        "north_Banner@{tea😀": "tea",
        "north_Banner@{}": "",
        "north_Banner@{": "",
        "north_Banner@{a@{b}": "a@{b",
        "north_banner@tea": "orth_banner@te",
        None: None,
    }
    assert_expression_results(spark, "string", content.banner_topic(value), cases)


def test_marketing_category_uses_first_matching_rule_for_event(spark, value):
    cases = [
        (names.BANNER_CLICK, "折價券f幣", "coin_claim"),
        (names.BANNER_CLICK, "生活提案折價券", "coupon_claim"),
        (names.BANNER_CLICK, "生活提案", "lifestyle_click"),
        (names.BANNER_CLICK, "F幣", "ad_banner_click"),
        (names.BANNER_CLICK, None, None),
        (names.PROMO_CLICK, "喜好", "tag_click"),
        (names.PROMO_CLICK, "f幣", "deal"),
        (names.PRODUCT_CLICK, "大好康", "deal"),
        (names.PRODUCT_CLICK, "喜好", "product_click"),
        (names.SEARCH, "好康", None),
    ]
    df = make_df(spark, cases, "event_name string, value string, category string")
    assert evaluate_expression(
        df, content.marketing_category(value)
    ) == evaluate_expression(df, "category")


def test_search_tag_detection_and_source_classification(spark, value):
    cases = [
        ("search_use_popular_history", True, "history"),
        ("search-use_popular", True, "popular"),
        ("search\nuse_ATT", True, "voice"),
        ("search_use_att", True, "unknown"),
        ("searchuse_history", False, "history"),
    ]
    df = make_df(spark, cases, "value string, is_tag boolean, source string")
    df = df.withColumn("event_name", lit(names.UI_OPERATION))
    assert evaluate_expression(df, content.is_search_tag(value)) == evaluate_expression(
        df, "is_tag"
    )
    assert evaluate_expression(
        df, content.SEARCH_RULES.classify(value)
    ) == evaluate_expression(df, "source")


def test_round_metric_rounds_scaled_double_half_to_even(spark, value):
    cases = {0.125: 0.12, 0.375: 0.38, 0.575: 0.57, -0.125: -0.12, None: None}
    assert_expression_results(spark, "double", numbers.round_metric(value, 2), cases)


def test_floor_rounds_toward_negative_infinity(spark, value):
    assert_expression_results(
        spark, "bigint", numbers.floor_div(value, 10), {-11: -2, -10: -1, 9: 0, 10: 1}
    )
    assert_expression_results(
        spark,
        "double",
        numbers.floor_double(value),
        {-0.5: -1.0, 2.9: 2.0, 1e300: 1e300},
    )


def test_percent_labels(spark, value):
    padded = {7.5: "7.50%", 1234.0: "1234.00%", None: None}
    unpadded = {7.5: "7.5%", 100.0: "100.0%", 0.126: "0.13%"}
    assert_expression_results(spark, "double", labels.percent_label(value, 2), padded)
    assert_expression_results(
        spark, "double", labels.percent_label(value, 2, pad=False), unpadded
    )


def test_date_labels(spark, value):
    day = date(2024, 3, 8)
    period = labels.period_label(value, date_add(value, 30))
    assert_expression_results(spark, "date", labels.shard_key(value), {day: "20240308"})
    assert_expression_results(
        spark, "date", labels.day_label(value), {day: "3/8", None: None}
    )
    assert_expression_results(spark, "date", period, {day: "2024/03/08~2024/04/07"})


def test_parse_shard_key_accepts_only_valid_yyyymmdd_dates(spark, value):
    invalid_keys = [
        "20230229",
        "2024031",
        "202403011",
        "20240301\n",
        "00000101",
        "２０２４０３０１",
        "",
    ]
    cases = {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid_keys)}
    assert_expression_results(spark, "string", labels.parse_shard_key(value), cases)


def test_label_lookup_returns_null_for_unknown_key(spark, value):
    cases = {"a": "x", "b": None, None: None}
    assert_expression_results(spark, "string", labels.lookup(value, {"a": "x"}), cases)


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.integers(-(10**15), 2 * 10**15), min_size=30, max_size=60),
    st.sampled_from(
        ["Asia/Taipei", "Asia/Kathmandu", "Europe/Berlin", "America/New_York"]
    ),
)
def test_local_date_and_hour_match_zoneinfo(spark, value, timestamps, zone):
    df = make_df(spark, [(micros,) for micros in timestamps], "value bigint")
    local_times = [
        (EPOCH + micros * MICROSECOND).astimezone(ZoneInfo(zone))
        for micros in timestamps
    ]
    assert evaluate_expression(df, dates.local_date(value, zone)) == [
        dt.date() for dt in local_times
    ]
    assert evaluate_expression(df, dates.local_hour(value, zone)) == [
        dt.hour for dt in local_times
    ]


def test_timestamp_in_session_time_zone_dst_gap_is_read_as_utc(spark, value):
    cases = {datetime(2024, 3, 10, 2, 30, 0, 1): 1_710_037_800_000_001}
    assert_expression_results(spark, "timestamp_ntz", dates.epoch_micros(value), cases)
