"""Tests for named queries against hand-computed results: ties, gaps, boundaries and nulls.

The 4th, 11th, 18th and 25th of March 2024 are Mondays. Events default to March 5th.
"""

import math
from datetime import datetime

import pytest

from eventlens import vocabulary as names
from eventlens.catalog import named_queries
from eventlens.functions.dates import DAY, HOUR, MINUTE, SECOND
from tests.builders import (
    NOON,
    STORE_RULES,
    at,
    banner_click,
    entry,
    event,
    march,
    order,
    session,
    write_data_dir,
)
from tests.comparison import assert_rows

HALF_HOUR = 30 * MINUTE


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given events."""

    def run_query(name: str, events: list[dict], tables: dict | None = None, **options):
        input_tables = {
            "app_events": events,
            "content_rules": STORE_RULES,
            **(tables or {}),
        }
        return named_queries()[name](
            spark, write_data_dir(tmp_path, **input_tables), **options
        )

    return run_query


def search(term: str | None, *args, **kwargs) -> dict:
    return event(names.SEARCH, *args, search_term=term, **kwargs)


def cart(*args, **kwargs) -> dict:
    return event(names.ADD_TO_CART, *args, **kwargs)


def test_scorecard_keeps_null_platform_and_has_null_rate_without_sessions(run):
    orders = [
        order(value=10),
        order(user=None, value=-4),
        order(value=0),
        order(platform=None),
    ]
    events = [
        *orders,
        session(),
        session(user="v"),
        search("a"),
        cart(user="w"),
        session(None),
    ]
    assert_rows(
        run("daily_platform_scorecard", events),
        [
            (march(5), "IOS", 3, 1, 2, 1, 1, 3, 6.0, 1.5, 3.0),
            (march(5), None, 1, 1, 0, 0, 0, 1, 0.0, None, None),
        ],
    )


def test_week_over_week_compares_only_consecutive_calendar_weeks(run):
    orders = [
        order(at(4, 0), value=5),
        order(at(11), value=7),
        order(at(17, 23)),
        order(at(25)),
    ]
    assert_rows(
        run("weekly_purchases", [session(at(3, 23)), *orders, order(platform=None)]),
        [
            (march(-3), "IOS", 1, 0, 0.0, 0.0, None, None, None),
            (march(4), "IOS", 0, 1, 5.0, None, 0, 0.0, None),
            (march(11), "IOS", 0, 2, 7.0, None, 1, 5.0, 1.0),
            (march(25), "IOS", 0, 1, 0.0, None, None, None, None),
        ],
    )


def test_rolling_window_includes_exactly_30_preceding_days(run):
    events = [order(at(1), value=3), session(at(31)), order(at(32), value=4)]
    assert_rows(
        run("rolling_purchase_trend", events),
        [
            (march(1), 1, 0, 1, None, 3.0, 3.0),
            (march(31), 2, 1, 1, 1.0, 3.0, 3.0),
            (march(32), 2, 1, 1, 1.0, 4.0, 7.0),
        ],
    )


def test_daylight_saving_time_shifts_local_date(run):
    # Both orders are at 04:30 UTC; daylight saving time starts in New York on the 10th.
    daily_df = run(
        "daily_purchases_by_zone", [order(at(9, 12, 30)), order(at(12, 12, 30))]
    )
    zones = ["UTC", "Asia/Taipei", "Asia/Kathmandu", "Europe/Berlin"]
    expected = [(zone, march(day), 1) for zone in zones for day in (9, 12)]
    expected += [("America/New_York", march(day), 1) for day in (8, 12)]
    assert_rows(daily_df.select("time_zone", "date", "orders"), expected)


def test_percentiles_use_nearest_rank_method(run):
    orders = [order(value=value) for value in (-1, 2, 2, 9, 30, 0, math.nan)]
    assert_rows(
        run("order_value_percentiles", [*orders, order(platform=None, value=4)]),
        [
            (march(4), "IOS", 5, -1.0, 2.0, 2.0, 30.0, 30.0, 30.0),
            (march(4), None, 1, *[4.0] * 6),
        ],
    )


def test_conversion_change_decomposes_into_mix_and_rate_effects(run):
    previous_week = [session(at(4))] * 2 + [order(at(4))]
    current_week = [
        session(at(11)),
        order(at(11)),
        *[session(at(11), platform=None)] * 3,
    ]
    assert_rows(
        run(
            "explain_conversion_change",
            [*previous_week, *current_week, session(at(25))],
        ),
        [
            (march(11), "IOS", 1.0, 0.25, 0.5, 1.0, -0.375, 0.125),
            (march(11), None, 0.0, 0.75, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_hourly_profile_includes_every_hour_of_week(run):
    events = [
        session(at(4, 0)),
        *[session(at(11, 23, 59))] * 3,
        order(at(3, 23)),
        session(None),
    ]
    profile_df = run("hourly_traffic_profile", [*events, banner_click("a", at(4, 0))])
    assert profile_df.count() == 168
    assert_rows(
        profile_df.filter("sessions + orders > 0"),
        [
            (1, 0, 1, 1, 0, 0.0, 0.25),
            (1, 23, 3, 0, 0, 0.0, 0.75),
            (7, 23, 0, 0, 1, None, None),
        ],
    )


def test_subtotals_count_distinct_users(run):
    clicks = [
        banner_click("a"),
        banner_click("a", platform="WEB"),
        banner_click("a", user=None),
    ]
    assert_rows(
        run("marketing_subtotals", [*clicks, banner_click("a", platform=None)]),
        [
            (category, platform, week, count, 1)
            for category in ("ad_banner_click", None)
            for week in (march(4), None)
            for platform, count in (("IOS", 2), ("WEB", 1), (None, 3))
        ],
    )


def test_search_terms_normalize_only_ascii_case_and_spaces(run):
    searches = [search(term) for term in (" Tea ", "É", "é", "tea\t", " ", None)]
    assert_rows(
        run("top_search_terms", [*searches, search("TEA", user=None)]).drop("platform"),
        [(1, "tea", 2, 1), (2, "tea\t", 1, 1), (3, "É", 1, 1), (4, "é", 1, 1)],
    )


def test_share_denominator_includes_topics_outside_top_three(run):
    clicks = [banner_click(topic) for topic in ("z", "z", "b", "a", "", "null")]
    assert_rows(
        run(
            "daily_top_banners_per_store", [*clicks, banner_click("a", store="outlet")]
        ).drop("date"),
        [
            *[
                ("North", 1, "z", 2, 0.4),
                ("North", 2, "", 1, 0.2),
                ("North", 3, "a", 1, 0.2),
            ],
            ("Others", 1, "a", 1, 1.0),
        ],
    )


def test_rank_movers_report_ranks_outside_top_30(run):
    topics = [f"t{number:02}" for number in range(1, 32)]
    clicks = [banner_click(topic, at(day)) for topic in topics for day in (4, 11)]
    clicks += [
        banner_click("t01", at(11)),
        banner_click("t03", at(11)),
        banner_click("t31", at(11)),
    ]
    movers_df = run(
        "banner_rank_movers", [*clicks, banner_click("after a gap", at(25))]
    )
    assert_rows(
        movers_df.select("topic", "rank", "previous_rank", "movement"),
        [("t01", 1, 1, "same"), ("t03", 2, 3, "up"), ("t31", 3, 31, "entered")]
        + [("t02", 4, 2, "down"), ("t30", 31, 30, "left")]
        + [(f"t{rank:02}", rank + 1, rank, "down") for rank in range(4, 30)],
    )


def test_cart_is_abandoned_unless_purchased_at_or_after_latest_add(run):
    same_timestamp = [cart(item_id=1), order(item_id=1)]
    added_again = [
        cart(at(1), "v", item_id=1),
        order(at(2), "v", item_id=1),
        cart(at(3), "v", item_id=1),
    ]
    unrelated = [order(at(4), "v", item_id=2), cart(user=None, item_id=1), cart()]
    assert_rows(
        run("cart_abandonment", [*same_timestamp, *added_again, *unrelated]),
        [(1, 2, 1, 0.5)],
    )


def test_click_conversion_window_is_30_minutes_inclusive(run):
    clicks = [
        banner_click("a", NOON - gap) for gap in (-1, 0, HALF_HOUR, HALF_HOUR + 1)
    ]
    events = [*clicks, order(platform="WEB"), order(), cart(user="other")]
    assert_rows(
        run("placement_conversion", events), [("ad_banner_click", "IOS", 4, 0, 2, 0.5)]
    )


def test_transitions_break_ties_by_name_and_time_out_after_30_minutes(run):
    later_events = [event("a", NOON + HALF_HOUR), event("c", NOON + HOUR + 1)]
    assert_rows(
        run(
            "event_transitions",
            [event("b"), event("a"), event("a"), event(None), *later_events],
        ),
        [
            *[("a", "b", 1, 0.5, 0.0), ("a", None, 1, 0.5, None)],
            *[("b", "a", 1, 1.0, 1800.0), ("c", None, 1, 1.0, None)],
        ],
    )


def test_session_log_sorts_nulls_last_and_keeps_duplicates_adjacent(run):
    sort_keys = [
        (at(1), "z", "IOS"),
        (NOON, "", "IOS"),
        (NOON, "", "IOS"),
        (NOON, "", None),
    ]
    sort_keys += [(NOON, None, "IOS"), (None, "a", "IOS")]
    numbered_df = run(
        "sort_session_log", [session(*key) for key in reversed(sort_keys)]
    )
    assert_rows(
        numbered_df.drop("shard_date"),
        [(n, *key) for n, key in enumerate(sort_keys, 1)],
    )


def test_first_session_columns_come_from_same_row(run):
    tied_sessions = [
        session(platform="ANDROID", shard_date=march(6)),
        session(platform=None),
    ]
    events = [
        *tied_sessions,
        session(at(9)),
        session(user="", platform=None),
        session(user=""),
    ]
    assert_rows(
        run("first_session_per_user", events),
        [
            ("u", NOON, march(5), march(5), None, 3),
            ("", NOON, march(5), march(5), "IOS", 2),
        ],
    )


def test_late_arriving_session_outside_window_marks_user_as_returning(run):
    earlier_sessions = [
        session(at(0), "old"),
        session(at(2), "late", shard_date=march(32)),
    ]
    events = [
        *earlier_sessions,
        *(session(user=user) for user in ("old", "late", "new", "new")),
    ]
    assert_rows(
        run("new_versus_returning_users", [*events, session(at(31), "old")]),
        [(march(5), 3, 1, 2, 0), (march(31), 1, 0, 0, 1)],
    )


def test_active_user_windows_use_calendar_days(run):
    events = [
        session(at(1)),
        session(at(7), "v"),
        *(event("any", at(day)) for day in (8, 32, 38)),
    ]
    assert_rows(
        run("rolling_active_users", events),
        [
            *[
                (march(1), 1, 1, 1, 1.0),
                (march(7), 1, 2, 2, 0.5),
                (march(8), 0, 1, 2, 0.0),
            ],
            *[(march(32), 0, 0, 1, 0.0), (march(38), 0, 0, 0, None)],
        ],
    )


def test_retention_cohorts_omit_inactive_weeks(run):
    events = [
        session(at(4, 0)),
        session(at(10, 23), "v"),
        session(at(18)),
        session(at(19)),
    ]
    expected = [(march(4), 0, 2, 2, 1.0), (march(4), 2, 1, 2, 0.5)]
    assert_rows(run("retention_cohorts", events), expected)


def test_time_to_first_purchase_has_inclusive_bounds_and_ignores_earlier_orders(run):
    delays = {"a": 0, "b": DAY, "c": 7 * DAY, "d": 7 * DAY + 1, "e": -1}
    events = [
        row
        for user, delay in delays.items()
        for row in (session(user=user), order(NOON + delay, user))
    ]
    assert_rows(run("time_to_first_purchase", events), [(march(5), 5, 4, 2, 3, 96.0)])


def test_time_to_first_purchase_handles_full_int64_range(run):
    result_df = run("time_to_first_purchase", [session(-(2**63)), order(2**63 - 1)])
    assert_rows(result_df.drop("first_date"), [(1, 1, 0, 0, 2**64 / HOUR)])


def test_audience_overlap_includes_store_pairs_without_shared_users(run):
    clicks = [
        banner_click("a"),
        banner_click("a", user="v"),
        banner_click("null", store="south"),
    ]
    assert_rows(
        run(
            "store_audience_overlap",
            [*clicks, banner_click("a", user="w", store="outlet")],
        ),
        [
            ("North", "South", 2, 1, 1, 0.5),
            *[("North", "Others", 2, 1, 0, 0.0), ("Others", "South", 1, 1, 0, 0.0)],
        ],
    )


def test_delay_buckets_include_lower_bounds(run):
    # Noon in Taipei is 04:00 UTC, and the local day ends at 16:00 UTC.
    load_times = [(5, 3), (5, 4), (5, 5), (5, 16), (6, 4), (8, 4)]
    events = [
        session(loaded_at=datetime(2024, 3, day, hour)) for day, hour in load_times
    ]
    expected = (march(5), 6, 1, 1, 2, 1, 1, 3 * DAY, 1, 0.5)
    assert_rows(run("late_arrival_profile", events), [expected])


def test_overflowing_delay_is_clamped_to_int64_max(run):
    profile_df = run("late_arrival_profile", [session(-(2**63)), session(2**63 - 1)])
    expected = [(0, 1, 2**63 - 1), (1, 0, NOON - (2**63 - 1))]
    assert_rows(profile_df.select("early", "later", "max_delay"), expected)


def test_volume_anomaly_must_exceed_both_thresholds(run):
    volumes = {4: 25, 11: 25, 18: 45, 25: 46, 32: 5, 39: 4, 46: 25}
    events = [
        session(at(day)) for day, volume in volumes.items() for _ in range(volume)
    ]
    daily_df = run("daily_volume_anomalies", events)
    assert daily_df.count() == 7 * 7
    assert_rows(
        daily_df.filter("verdict != 'normal'").drop("event_name"),
        [(march(25), 46, 25.0, "high"), (march(39), 4, 25.0, "low")],
    )


def test_repeated_keys_conflict_only_when_value_fields_differ(run):
    identical = [entry("value", math.nan)] * 2 + [
        entry("price", None),
        entry("price", {}),
    ]
    conflicting = [entry("value", value) for value in (3, 3.0, 3)] + [
        entry("content", "")
    ] * 2
    result_df = run(
        "repeated_param_keys",
        [order(event_params=identical), order(event_params=conflicting)],
    )
    expected = [("value", 2, False), ("price", 2, False), ("value", 3, True)]
    assert_rows(result_df.select("param_key", "occurrences", "conflicting"), expected)


def test_param_catalog_counts_entries_events_and_code_points(run):
    values = ["😀😀", "", "", math.nan, None]
    entries = [None, entry(None, 1), *(entry("k", value) for value in values)]
    events = [event(None, event_params=entries), event(None, event_params=None)]
    assert_rows(run("param_catalog", events), [(None, "k", 5, 1, 0.5, 3, 0, 1, 2, 2)])


def test_first_local_day_includes_sessions_from_previous_shard(run):
    events = [
        session(at(1, 7)),
        session(at(1, 8)),
        order(at(1, 8)),
        order(at(1, 7)),
        order(at(2)),
    ]
    assert_rows(
        run("conversion_session_scope", events),
        [(march(1), 1, 1, 2, 1.0, 0.5), (march(2), 1, 0, 0, None, None)],
    )


def test_order_dedupe_keeps_earliest_row_and_breaks_ties_by_highest_value(run):
    duplicate_orders = [
        order(transaction_id="t", value=value) for value in (None, 2, 5)
    ]
    events = [
        *duplicate_orders,
        order(at(6), "v", transaction_id="t", value=9),
        *[order(value=1)] * 2,
    ]
    assert_rows(
        run("duplicate_order_impact", events),
        [(march(5), 5, 3, 9.0, 7.0), (march(6), 1, 0, 9.0, 0.0)],
    )


def test_value_extent_excludes_days_and_platforms_without_sessions(run):
    ios_events = [session(at(1)), session(), order(value=500_000), session(at(32))]
    events = [*ios_events, *[order(at(9), platform="ANDROID", value=10**7)] * 3]
    assert_rows(run("value_extent", events), [(at(1), NOON, 1, 1.0, 0.5, None, 0.5)])


def test_report_window_ends_on_local_request_date_and_keeps_reversed_bounds(run):
    local_midnight = datetime(2024, 3, 30, 16)
    requests = [
        (1, local_midnight, None, None),
        (2, local_midnight, march(9), march(1)),
    ]
    events = [session(at(0)), session(at(1)), order(at(31)), session(at(32))]
    assert_rows(
        run("resolve_report_windows", events, {"report_requests": requests}),
        [
            (1, "20240301", "20240331", "2024/03/01~2024/03/31", 2, 2, 1),
            (2, "20240309", "20240301", "2024/03/09~2024/03/01", 0, 0, 0),
        ],
    )


def test_event_named_all_is_distinct_from_total_row(run):
    counted_events = [
        event("all"),
        event("all", platform="ios"),
        session(platform="ANDROID"),
    ]
    events = [
        *counted_events,
        session(platform=None),
        session(event_date=None),
        event(None),
    ]
    assert_rows(
        run("event_platform_crosstab", events),
        [("all", False, 0, 1, 1, 2), ("session_start", False, 1, 0, 0, 1)]
        + [("all", True, 1, 1, 1, 3)],
    )


def test_complete_day_requires_all_seven_shopping_events(run):
    events = [event(name, user=None) for name in names.SHOPPING_EVENTS]
    assert_rows(
        run("daily_event_crosstab", [*events, order(at(7)), order(None)]),
        [(march(5), *[1] * 7, True), (march(7), *[0] * 6, 1, False)],
    )


def test_sort_rows_orders_by_clicks_then_name(run):
    sorted_df = run(
        "sort_rows",
        [banner_click(topic) for topic in "ccbadd"]
        + [banner_click("a", store="south")],
    )
    actual = [(row.topic, row.store) for row in sorted_df.collect()]
    assert actual == [
        ("a", "North"),
        ("a", "South"),
        *((topic, "North") for topic in "bcd"),
    ]


def test_like_filter_matches_later_entry_of_repeated_key(run):
    entries = [
        entry("content", "menu"),
        None,
        entry("content", None),
        entry("content", "search_use"),
    ]
    events = [
        event("later", event_params=entries),
        event("other key", screen="search_use"),
    ]
    result_df = run("filter_param_like", [*events, event("none", event_params=None)])
    assert_rows(result_df.select("event_name", "text"), [("later", "search_use")])


def test_select_metrics_filters_by_custom_key(run):
    events = [
        event(names.VIEW_ITEM, platform=platform) for platform in ("IOS", "WEB", "TV")
    ]
    result_df = run(
        "select_metrics",
        events,
        key="platform",
        include=["IOS", "WEB"],
        exclude=["WEB"],
    )
    assert_rows(result_df, [("IOS", names.VIEW_ITEM, 1)])


def test_items_tie_on_rounded_cents_and_refunds_push_cumulative_share_above_one(run):
    amounts = {2: 6.004, 1: 5.996, 3: -4.0, None: 100.0}
    events = [order(item_id=item, value=value) for item, value in amounts.items()]
    sales_df = run("item_sales", [*events, order(item_id=1), cart(item_id=4)])
    assert_rows(
        sales_df.select("item_id", "orders", "buyers", "rank", "cumulative_share"),
        [(1, 2, 1, 1, 0.7495), (2, 1, 1, 2, 1.5), (4, 0, 0, 3, 1.5), (3, 1, 1, 4, 1.0)]
        + [(None, 1, 1, None, None)],
    )


def test_related_items_include_high_volume_users(run):
    items_by_user = {
        "kiosk": range(1200),
        "script": range(900),
        "a": (1, 2),
        "b": (2, 1000),
        "c": (1,),
    }
    events = [
        cart(user=user, item_id=item)
        for user, items in items_by_user.items()
        for item in items
    ]
    assert_rows(
        run("related_items", events), [(1, 1, 2, 3, 4, 4, 0.6), (2, 1, 1, 3, 4, 4, 0.6)]
    )


def test_crash_interrupts_checkout_from_preceding_30_minutes(run):
    # Each user's (checkout step, order) time offsets, relative to the crash.
    offsets_by_user = {
        "lost": (-HALF_HOUR, HALF_HOUR + 1),
        "recovered": (0, HALF_HOUR),
        "had bought": (-SECOND, -SECOND),
        "bought before the step": (-SECOND, -MINUTE),
        "long ago": (-HALF_HOUR - 1, DAY),
    }
    events = [event(names.CRASH, platform=None)]
    for user, (checkout_offset, order_offset) in offsets_by_user.items():
        events += [
            event(names.CRASH, NOON, user, trace=f"Oops\n{line}") for line in "ab"
        ]
        events += [
            event(names.BEGIN_CHECK, NOON + checkout_offset, user),
            order(NOON + order_offset, user),
        ]
    assert_rows(
        run("crash_impact", events),
        [("IOS", "Oops", 5, 5, NOON, NOON, 3, 2), (None, None, 1, 1, NOON, NOON, 0, 0)],
    )
