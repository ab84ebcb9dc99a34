"""Test the six reports against hand-computed results."""

import pytest
from pyspark.errors import SparkRuntimeException

from eventlens import vocabulary as names
from eventlens.plans.publish import REPORTS
from eventlens.reports.activity import build_activity, preaggregate_activity
from eventlens.reports.banners import top_banners
from eventlens.reports.marketing import home_marketing
from eventlens.reports.operations import operation_rates
from eventlens.reports.purchases import daily_purchases
from eventlens.reports.search import search_sources
from eventlens.reports.sessions import daily_sessions
from eventlens.sources import schema
from eventlens.sources.tables import DataFolder
from eventlens.sources.window import ShardWindow
from tests.builders import (
    at,
    banner_click,
    entry,
    event,
    make_df,
    march,
    order,
    make_rule_book,
    session,
)
from tests.comparison import assert_rows, assert_tables_equal

WEEK = ShardWindow(march(1), march(7))

EIGHT_SESSIONS = [session(platform=p) for p in ["ANDROID"] * 4 + ["IOS"] * 3 + [None]]


def activity(spark, events, **options):
    return build_activity(make_df(spark, events), WEEK, **options)


def test_users_seen_on_skipped_days_are_not_counted_as_new(spark):
    users_by_day = {
        0: ["d"],
        1: ["a"],
        3: ["b"],
        5: ["a", "c", "c"],
        6: ["b", None],
        7: ["d"],
    }
    events = [
        session(at(day), user) for day, users in users_by_day.items() for user in users
    ]
    expected = [(march(5), 1, 3), (march(6), 0, 1), (march(7), 1, 1)]
    assert_rows(daily_sessions(activity(spark, events)), expected)


def test_days_with_only_anonymous_sessions_are_counted(spark):
    events = [session(at(day), None) for day in (1, 2, 3)]
    assert_rows(daily_sessions(activity(spark, events)), [(march(3), 0, 0)])
    assert_rows(daily_sessions(activity(spark, events[:2])), [])


def test_daily_purchases_requires_order_and_session_on_same_day(spark):
    events = [session(at(day)) for day in (1, 1, 1, 1, 2, 2, 3)]
    events += [order(at(1), value=1_500_000), order(at(1)), order(at(3)), order(at(3))]
    events += [order(at(4), value=100)]
    expected = [(march(1), 2, 4, 0.5, 1.5), (march(3), 2, 1, 2.0, 0.0)]
    assert_rows(daily_purchases(activity(spark, events)), expected)


def test_sessions_outside_shard_window_are_counted_unless_bounded(spark):
    early_morning = at(1, hour=3)
    events = [
        session(early_morning),
        order(early_morning),
        session(at(1)),
        order(at(1)),
    ]
    activity_df = activity(spark, events)
    assert_rows(daily_purchases(activity_df), [(march(1), 1, 2, 0.5, 0.0)])
    assert_rows(
        daily_purchases(activity_df, bound_sessions=True), [(march(1), 1, 1, 1.0, 0.0)]
    )


def test_report_date_uses_reporting_time_zone(spark):
    events = [session(at(3, hour=3)), order(at(3, hour=3))]
    assert daily_purchases(activity(spark, events)).first().date == march(3)
    assert daily_purchases(activity(spark, events, zone="UTC")).first().date == march(2)


def test_home_marketing_drops_incomplete_clicks_and_divides_by_all_sessions(spark):
    clicks = [
        event(names.PROMO_CLICK, platform=p, content="x")
        for p in ("ANDROID", "IOS", None)
    ]
    clicks += [event(names.PROMO_CLICK), event(names.PROMO_CLICK, None, content="x")]
    assert_rows(
        home_marketing(activity(spark, EIGHT_SESSIONS + clicks)),
        [
            ("deal", "ANDROID", 1, 2, 25.0),
            ("deal", "IOS", 1, 2, 25.0),
            ("session_start", "ANDROID", 4, 8, None),
            ("session_start", "IOS", 3, 8, None),
            ("session_start", None, 1, 8, None),
        ],
    )


def test_operation_rates_divides_by_sessions_per_platform(spark):
    cart_events = [
        event(names.ADD_TO_CART, platform=p)
        for p in ("ANDROID", "ANDROID", "IOS", "WEB")
    ]
    excluded_events = [event(names.VIEW_ITEM), event(names.SEARCH, event_date=None)]
    events = [*EIGHT_SESSIONS, *cart_events, *excluded_events, event(names.BEGIN_CHECK)]
    assert_rows(
        operation_rates(activity(spark, events)),
        [
            ("add_to_cart", "加入購物車", "ANDROID", 2, 4, 0.5),
            ("add_to_cart", "加入購物車", "IOS", 1, 3, 0.33),
            ("add_to_cart", "加入購物車", "WEB", 1, 0, None),
            ("begin_check", None, "IOS", 1, 3, 0.33),
        ],
    )


def test_keyboard_count_is_total_searches_minus_tagged_searches(spark):
    search_platforms = ["ANDROID"] * 10 + ["IOS"] + ["WEB"] * 5
    tags = [("ANDROID", tag) for tag in ["history"] * 3 + ["popular"] * 2 + ["scan"]]
    tags += [("IOS", "ATT")] * 3 + [("TV", "ATT")] * 2
    events = [event(names.SEARCH, platform=p) for p in search_platforms]
    events += [
        event(names.UI_OPERATION, platform=p, content=f"search_use_{t}")
        for p, t in tags
    ]
    assert_rows(
        search_sources(activity(spark, events)),
        [
            ("ANDROID", "keyboard", 4, 40.0, 1),
            ("ANDROID", "history", 3, 30.0, 2),
            ("ANDROID", "popular", 2, 20.0, 3),
            ("ANDROID", "unknown", 1, 10.0, 4),
            ("IOS", "voice", 3, None, 1),
            ("IOS", "keyboard", -2, None, 2),
            ("WEB", "keyboard", 5, 100.0, 1),
            ("TV", "voice", 2, 100.0, 1),
            ("TV", "keyboard", None, None, 2),
        ],
    )


def test_top_banners_breaks_ties_by_topic_then_store(spark):
    clicks = [banner_click("null")] * 5 + [banner_click("tea", store="outlet")] * 2
    clicks += [
        banner_click("toys"),
        banner_click("books", store="south"),
        banner_click("books"),
    ]
    styles_df = make_df(spark, [("North", "blue")], schema.STORE_STYLES)
    assert_rows(
        top_banners(activity(spark, clicks), make_rule_book(spark), styles_df, k=3),
        [
            (1, "tea", "Others", 2, None),
            (2, "books", "North", 1, "blue"),
            (3, "books", "South", 1, None),
        ],
    )


def test_strict_report_fails_only_on_duplicate_keys_it_reads(spark):
    duplicate_params = [entry("value", 1), entry("value", 2)]
    accepted_events = [
        session(event_params=duplicate_params),
        order(),
        order(at(20), event_params=duplicate_params),
    ]
    assert daily_purchases(activity(spark, accepted_events, strict=True)).count() == 1
    with pytest.raises(SparkRuntimeException, match="'value' occurs more than once"):
        events = [*accepted_events, order(event_params=duplicate_params)]
        daily_purchases(activity(spark, events, strict=True)).collect()


def test_report_handles_timestamps_at_int64_limits(spark):
    events = [session(), order(), session(2**63 - 1), order(-(2**63))]
    assert_rows(daily_purchases(activity(spark, events)), [(march(5), 1, 1, 1.0, 0.0)])


@pytest.mark.parametrize("name", REPORTS)
def test_preaggregation_does_not_change_report(spark, odd_data, name):
    data = DataFolder(spark, odd_data)
    activity_df = build_activity(data.events(), WEEK)
    build = REPORTS[name].build
    assert_tables_equal(
        build(preaggregate_activity(activity_df), data),
        build(activity_df.repartition(5), data),
    )
