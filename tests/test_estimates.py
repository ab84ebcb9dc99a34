"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

from eventlens.estimates import distributions, queries, sampling
from eventlens.sources import schema
from tests.builders import banner_click, make_df, make_rule_book, session
from tests.comparison import to_sorted_rows, fetch_sql_rows


def user_error(estimate: int, exact: int) -> float:
    """Return the absolute error divided by the tolerance (the larger of 5% and three users)."""
    return abs(estimate - exact) / max(0.05 * exact, 3)


def test_daily_users(spark, any_data):
    exact = fetch_sql_rows(
        any_data,
        """SELECT date, platform, event_name, count(*), count(DISTINCT user_pseudo_id)
           FROM log WHERE date IS NOT NULL GROUP BY ALL""",
    )
    estimated = to_sorted_rows(queries.approx_daily_users(spark, any_data))
    for (*actual, estimate), (*expected, exact_users) in zip(
        estimated, exact, strict=True
    ):
        assert actual == expected
        assert user_error(estimate, exact_users) <= 1 and (estimate == 0) == (
            exact_users == 0
        )


def test_window_reach(spark, any_data):
    exact = fetch_sql_rows(
        any_data,
        """SELECT request_id, count(*) FILTER (is_session),
               count(DISTINCT user_pseudo_id) FILTER (is_session),
               count(DISTINCT user_pseudo_id) FILTER (is_order)
           FROM request_windows LEFT JOIN log ON shard_date BETWEEN first_shard AND last_shard
           GROUP BY ALL""",
    )
    estimated = to_sorted_rows(queries.approx_window_reach(spark, any_data))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        assert max(map(user_error, actual[2:], expected[2:])) <= 1


def test_order_value_quantiles(spark, any_data):
    statement = """SELECT platform, list(amount ORDER BY amount)
                   FROM log WHERE is_order AND amount IS NOT NULL GROUP BY ALL"""
    exact = dict(fetch_sql_rows(any_data, statement))
    estimated = to_sorted_rows(queries.approx_order_value_quantiles(spark, any_data))
    assert len(estimated) == len(exact) * len(distributions.PERCENTILES)
    for platform, percentile, orders, amount in estimated:
        amounts = exact[platform]
        target_rank = percentile * orders / 100
        tolerance = 0.005 * orders + 1
        assert orders == len(amounts) and amount in amounts
        assert bisect_left(amounts, amount) + 1 - tolerance <= target_rank
        assert target_rank <= bisect_right(amounts, amount) + tolerance


def test_frequent_banners(spark, any_data):
    click_counts = fetch_sql_rows(
        any_data, "SELECT topic, store, count(*) FROM banner_clicks GROUP BY ALL"
    )
    exact = {(topic, store): clicks for topic, store, clicks in click_counts}
    total = sum(exact.values())
    estimated = to_sorted_rows(queries.approx_frequent_banners(spark, any_data))
    assert {row[:2] for row in estimated} >= {
        key for key in exact if exact[key] >= 0.003 * total
    }
    for topic, store, clicks, total_clicks in estimated:
        assert total_clicks == total and exact[topic, store] >= 0.002 * total
        assert abs(clicks - exact[topic, store]) <= 0.001 * total


def test_finds_frequent_banners_when_cardinality_exceeds_sketch_capacity(spark):
    clicks = [banner_click(f"one-off {n}" if n % 250 else "tea") for n in range(50_000)]
    events_df = make_df(spark, clicks).repartition(4)
    (row,) = distributions.approx_frequent_banners(
        events_df, make_rule_book(spark)
    ).collect()
    assert (row.topic, row.total_clicks) == ("tea", 50_000) and abs(
        row.clicks - 200
    ) <= 50


def test_sampled_rates(spark, any_data):
    exact = fetch_sql_rows(
        any_data,
        """SELECT event_name, platform, count(*) FROM counted_actions
           WHERE is_session OR event_name IN (SELECT event_name FROM reported_actions)
           GROUP BY ALL""",
    )
    sampled_rates = queries.sampled_operation_rates(spark, any_data).collect()
    estimated_counts = {
        (row.event_name, row.platform): row.events for row in sampled_rates
    }
    for name, platform, count in exact:
        assert abs(
            estimated_counts.get((name, platform), 0) - count
        ) <= 60 + 18 * math.sqrt(count)
    for row in sampled_rates:
        sessions = estimated_counts.get(("session_start", row.platform))
        assert row.events == 10 * row.sampled
        assert row.per_session == (sessions and row.events / sessions)


def test_duplicate_rows_are_sampled_independently(spark, root):
    sample_df = sampling.store_sample(make_df(spark, [session()] * 5000), root, seed=1)
    assert sample_df.columns == schema.EVENTS.names and 400 < sample_df.count() < 600
