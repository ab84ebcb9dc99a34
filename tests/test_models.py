"""Tests that models produce valid output on any input and are accurate on a held-out week."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from eventlens import vocabulary as names
from eventlens.functions.dates import MINUTE, SECOND
from eventlens.models import amounts, automation, campaigns, queries, segments
from eventlens.presets import RUN_DATE
from eventlens.sources.tables import read_events
from tests.builders import (
    at,
    banner_click,
    event,
    make_df,
    order,
    session,
    write_data_dir,
)
from tests.comparison import assert_rows, assert_tables_equal, fetch_sql_rows
from tests.odd_data import generate_edge_case_events

TRAIN_PERIOD_FILTER = "shard_date <= DATE '2024-03-31'"
TEST_PERIOD_FILTER = "shard_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-07'"
HAS_USER_FILTER = "user_pseudo_id IS NOT NULL"


@pytest.mark.parametrize(
    "model",
    [
        queries.purchase_propensity,
        queries.forecast_daily_sessions,
        queries.recommend_banner_topics,
    ],
)
def test_future_data_does_not_leak_into_predictions(spark, odd_data, tmp_path, model):
    history = [
        row for row in generate_edge_case_events() if row["shard_date"] <= RUN_DATE
    ]
    history_dir = write_data_dir(tmp_path, app_events=history)
    assert_tables_equal(model(spark, odd_data), model(spark, history_dir))


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_every_known_user_has_propensity_score(spark, any_data):
    scores_df = queries.purchase_propensity(spark, any_data)
    users_sql = f"""SELECT user_pseudo_id, count(*) FILTER (is_order)
                FROM log WHERE {TRAIN_PERIOD_FILTER} AND {HAS_USER_FILTER} GROUP BY ALL"""
    valid_df = scores_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_rows(valid_df, fetch_sql_rows(any_data, users_sql))


def test_propensity_beats_past_orders_baseline_and_is_calibrated(spark, large_data):
    scores_pdf = queries.purchase_propensity(spark, large_data).toPandas()
    buyers = fetch_sql_rows(
        large_data,
        f"SELECT user_pseudo_id FROM log WHERE is_order AND {TEST_PERIOD_FILTER}",
    )
    is_buyer = scores_pdf.user_pseudo_id.isin([user for (user,) in buyers])
    baseline_auc = area_under_curve(scores_pdf.past_orders, is_buyer)
    assert area_under_curve(scores_pdf.probability, is_buyer) > baseline_auc
    assert 1 / 1.5 < scores_pdf.probability.mean() / is_buyer.mean() < 1.5


def test_forecast_covers_seven_days_on_both_platforms(spark, any_data):
    forecast = queries.forecast_daily_sessions(spark, any_data).collect()
    forecast_keys = sorted(
        ((row.shard_date - RUN_DATE).days, row.platform) for row in forecast
    )
    assert forecast_keys == [
        (day, platform) for day in range(1, 8) for platform in names.MAIN_PLATFORMS
    ]
    assert all(
        0 <= value < math.inf
        for row in forecast
        for value in (row.sessions, row.orders)
    )


@pytest.mark.parametrize("kind", ["session", "order"])
def test_forecast_beats_mean_baseline(spark, large_data, kind):
    forecast = queries.forecast_daily_sessions(spark, large_data).collect()
    for platform in names.MAIN_PLATFORMS:
        daily_counts_sql = f"""SELECT shard_date, count(*) FROM log
                    WHERE is_{kind} AND platform = '{platform}' GROUP BY ALL"""
        actual = dict(fetch_sql_rows(large_data, daily_counts_sql))
        train_mean = np.mean(
            [count for day, count in actual.items() if day <= RUN_DATE]
        )
        platform_forecast = [row for row in forecast if row.platform == platform]
        error = sum(
            abs(row[f"{kind}s"] - actual[row.shard_date]) for row in platform_forecast
        )
        assert error < sum(
            abs(train_mean - actual[row.shard_date]) for row in platform_forecast
        )


def topics_by_user(data_dir: str, period_filter: str) -> dict[str, set[str]]:
    statement = f"""SELECT user_pseudo_id, list(DISTINCT topic) FROM banner_clicks
                    WHERE {period_filter} AND {HAS_USER_FILTER} GROUP BY ALL"""
    return {user: set(topics) for user, topics in fetch_sql_rows(data_dir, statement)}


def test_recommends_only_known_topics_the_user_has_not_clicked(spark, any_data):
    train_topics = topics_by_user(any_data, TRAIN_PERIOD_FILTER)
    known_topics = set().union(*train_topics.values())
    recommendations = defaultdict(list)
    for row in queries.recommend_banner_topics(spark, any_data).collect():
        recommendations[row.user_pseudo_id].append(row)
    assert recommendations.keys() <= train_topics.keys()
    for user, user_topics in train_topics.items():
        expected_count = min(5, len(known_topics - user_topics))
        assert sorted(row.rank for row in recommendations[user]) == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {row.topic for row in recommendations[user]}
                & (known_topics - user_topics)
            )
            == expected_count
        )


def test_recommendations_beat_popularity_baseline(spark, large_data):
    train_topics = topics_by_user(large_data, TRAIN_PERIOD_FILTER)
    test_topics = topics_by_user(large_data, TEST_PERIOD_FILTER)
    user_counts = Counter(topic for topics in train_topics.values() for topic in topics)
    popular_topics = sorted(user_counts, key=lambda topic: (-user_counts[topic], topic))
    baseline_hits = sum(
        len(
            test_topics[user].intersection(
                [topic for topic in popular_topics if topic not in user_topics][:5]
            )
        )
        for user, user_topics in train_topics.items()
        if user in test_topics
    )
    recommendations = queries.recommend_banner_topics(spark, large_data).collect()
    assert (
        sum(
            row.topic in test_topics.get(row.user_pseudo_id, ())
            for row in recommendations
        )
        > baseline_hits
        >= 200
    )


def test_every_held_out_order_has_amount_estimate(spark, any_data):
    orders_df = queries.estimate_order_amounts(spark, any_data)
    orders_sql = f"""SELECT shard_date, event_timestamp, user_pseudo_id, amount
                 FROM log WHERE is_order AND {TEST_PERIOD_FILTER}"""
    valid_df = orders_df.where(
        (orders_df.estimate >= 0) & (orders_df.estimate < math.inf)
    )
    assert_rows(valid_df.drop("estimate"), fetch_sql_rows(any_data, orders_sql))


def test_amount_estimate_ignores_actual_order_amount(spark):
    history = [
        event(names.VIEW_ITEM, item_id=item, price=100.0 * item) for item in (1, 1, 2)
    ]
    history.append(order(item_id=1, quantity=2, value=180))
    orders = [order(item_id=2, quantity=3, value=value) for value in (1, None)] + [
        order(item_id=9)
    ]
    estimates_df = amounts.estimate_order_amounts(
        make_df(spark, history), make_df(spark, orders)
    )
    assert_rows(
        estimates_df.select("amount", "estimate"),
        [(1.0, 540.0), (None, 540.0), (None, 90.0)],
    )


def test_amount_estimates_halve_median_baseline_error(spark, large_data):
    orders_pdf = (
        queries.estimate_order_amounts(spark, large_data).where("amount > 0").toPandas()
    )
    median_sql = f"SELECT median(amount) FROM log WHERE is_order AND amount > 0 AND {TRAIN_PERIOD_FILTER}"
    ((median,),) = fetch_sql_rows(large_data, median_sql)

    def median_relative_error(estimate) -> float:
        return ((estimate - orders_pdf.amount).abs() / orders_pdf.amount).median()

    assert (
        median_relative_error(orders_pdf.estimate) <= median_relative_error(median) / 2
    )


def action_counts(data_dir: str) -> pd.DataFrame:
    count_exprs = ", ".join(
        f"count(*) FILTER (event_name = '{name}')" for name in segments.ACTIONS
    )
    statement = f"""SELECT user_pseudo_id, {count_exprs} FROM log
                    WHERE {HAS_USER_FILTER} AND event_name IN {segments.ACTIONS} GROUP BY ALL"""
    counts_pdf = pd.DataFrame(
        fetch_sql_rows(data_dir, statement), columns=[names.USER_COL, *segments.ACTIONS]
    )
    return counts_pdf.set_index(names.USER_COL)


def test_every_active_user_is_assigned_a_segment(spark, any_data):
    users_df = queries.cluster_user_behaviour(spark, any_data).where(
        "segment BETWEEN 0 AND 3"
    )
    totals = action_counts(any_data).sum(axis=1)
    assert_rows(users_df.drop("segment"), list(totals.items()))


def test_segments_have_low_variance_and_centroids_are_saved(spark, large_data, root):
    users_pdf = segments.cluster_user_behaviour(
        read_events(spark, large_data), root
    ).toPandas()
    counts = action_counts(large_data).loc[users_pdf.user_pseudo_id].to_numpy()
    action_shares = counts / counts.sum(axis=1, keepdims=True)
    labels = users_pdf.segment.to_numpy()
    centroids = np.array(
        [action_shares[labels == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    squared_distances = ((action_shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((action_shares - action_shares.mean(axis=0)) ** 2).sum()
    assert (
        (action_shares - centroids[labels]) ** 2
    ).sum() <= 0.6 * total_sum_of_squares

    centroids_pdf = (
        spark.read.parquet(f"{root}/{segments.CENTROIDS_TABLE}")
        .orderBy("segment")
        .toPandas()
    )
    assert centroids_pdf.users.tolist() == np.bincount(labels).tolist()
    assert np.allclose(centroids_pdf[list(segments.ACTIONS)], centroids)


def test_users_with_identical_features_share_one_segment(spark, root):
    events_df = make_df(spark, [event(names.SEARCH, user=user) for user in "aab"])
    assert_rows(
        segments.cluster_user_behaviour(events_df, root), [("a", 2, 0), ("b", 1, 0)]
    )


def test_groups_topic_variants_into_one_campaign(spark):
    variants = [
        "SPRING SALE",
        " Spring Sale ",
        "Ｓpring_Sale",
        "Spring Sale#47",
        "Spring Sale?a=b",
    ]
    topics = ["Spring Sale"] * 3 + variants + ["Spring", "Spring Sale 2"]
    clicks = [banner_click(topic) for topic in topics]
    clicks.append(event(names.BANNER_CLICK, content="north_Banner@{Spring Sa"))
    grouped_df = campaigns.group_banner_topics(make_df(spark, clicks))
    assert_rows(
        grouped_df.select("topic", "campaign", "campaign_clicks"),
        [(topic, "Spring Sale", 9) for topic in ["Spring Sale", "Spring S", *variants]]
        + [("Spring", "Spring", 1), ("Spring Sale 2", "Spring Sale 2", 1)],
    )


@pytest.mark.parametrize(("shortest_stump", "campaigns_found"), [(3, 1), (7, 2)])
def test_truncated_topic_min_length_is_measured_in_bytes(
    spark, shortest_stump, campaigns_found
):
    clicks = [
        banner_click("春季特賣"),
        event(names.BANNER_CLICK, content="north_Banner@{春季"),
    ]
    grouped_df = campaigns.group_banner_topics(make_df(spark, clicks), shortest_stump)
    assert grouped_df.select("campaign").distinct().count() == campaigns_found


def test_topic_grouping_preserves_all_topics_and_clicks(spark, any_data):
    grouped_df = queries.group_banner_topics(spark, any_data).where(
        "campaign IS NOT NULL"
    )
    expected = fetch_sql_rows(
        any_data, "SELECT topic, count(*) FROM banner_clicks GROUP BY ALL"
    )
    assert_rows(grouped_df.select("topic", "clicks"), expected)


def test_automation_score_separates_synthetic_anomalies_from_human_users(spark):
    human_events = [
        event(name, at(day, 9 + n % 12) + step * MINUTE, f"person{n}")
        for n in range(400)
        for day in range(1, 2 + n % 4)
        for step, name in enumerate(names.SHOPPING_EVENTS[: 1 + n % 7])
    ]
    human_events += [session(at(1, hour), "one busy day") for hour in range(9, 21)]
    kiosk_events = [session(at(1) + n * 20 * MINUTE, "kiosk") for n in range(500)]
    restart_events = [session(at(1, 9, minute), "test device") for minute in range(40)]
    script_events = [
        event(names.VIEW_ITEM, at(2) + n * SECOND // 5, "script") for n in range(250)
    ]
    # The account names are synthetic test data.
    shared_device_events = [
        event(names.LOGIN, at(day), "shared", account=f"account{day}")
        for day in range(40)
    ]
    events_df = make_df(
        spark,
        human_events
        + kiosk_events
        + restart_events
        + script_events
        + shared_device_events,
    )
    assert_rows(
        automation.score_automated_users(events_df)
        .where("score > 0.2")
        .select(names.USER_COL, "reason"),
        [
            ("kiosk", "many_sessions"),
            ("test device", "rapid_restarts"),
            ("script", "bursts"),
            ("shared", "shared_device"),
        ],
    )


def test_every_user_with_timestamped_events_has_automation_score(spark, any_data):
    scores_df = queries.score_automated_users(spark, any_data).where(
        "score BETWEEN 0 AND 1"
    )
    users_sql = f"""SELECT user_pseudo_id, count(*) FROM log
                WHERE {HAS_USER_FILTER} AND event_timestamp IS NOT NULL GROUP BY ALL"""
    assert_rows(
        scores_df.select(names.USER_COL, "events"), fetch_sql_rows(any_data, users_sql)
    )
