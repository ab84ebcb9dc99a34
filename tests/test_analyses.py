"""Boundary tests for the journey, audience and quality analyses, with hand-computed results."""

from datetime import datetime, timedelta

from eventlens import vocabulary as names
from eventlens.audience import buyers, shoppers, visitors
from eventlens.functions.dates import DAY, HOUR, MINUTE
from eventlens.journeys import attribution, checkout, paths, sessions
from eventlens.quality import lateness, rules
from eventlens.quality.queries import project_incomplete_days
from eventlens.sources import schema
from tests.builders import (
    NOON,
    at,
    banner_click,
    event,
    make_df,
    march,
    order,
    make_rule_book,
    session,
)
from tests.comparison import assert_rows, fetch_sql_rows


def search(timestamp: int, user: str = "u", **kwargs) -> dict:
    return event(names.SEARCH, timestamp, user, **kwargs)


def test_order_is_attributed_to_last_banner_click_within_24_hours(spark):
    events = [
        banner_click("older", NOON - 1),
        banner_click("b"),
        banner_click("a"),
        banner_click("null", NOON + 1),
    ]
    events += [
        order(NOON, value=1),
        order(NOON + DAY, value=2),
        order(NOON + DAY + 1, value=4),
    ]
    events += [
        order(None, value=8),
        order(NOON, None, value=16),
        banner_click("anonymous", NOON, None),
    ]
    attributed_df = attribution.banner_attribution(
        make_df(spark, events), make_rule_book(spark)
    )
    assert_rows(attributed_df, [("a", "North", 2, 3.0), (None, None, 3, 28.0)])


def test_search_is_attributed_to_source_tag_within_one_minute(spark):
    events = [
        event(names.UI_OPERATION, content=f"search_use_{tag}")
        for tag in ("ATT", "popular")
    ]
    events += [search(NOON + delay) for delay in (0, MINUTE, MINUTE + 1)]
    events += [
        search(NOON, platform="WEB"),
        event(names.ADD_TO_CART, NOON + 11 * MINUTE),
    ]
    assert_rows(
        attribution.search_source_conversion(make_df(spark, events)).drop("cart_rate"),
        [
            ("IOS", "popular", 2, 1),
            ("IOS", "keyboard", 1, 1),
            ("WEB", "keyboard", 1, 0),
        ],
    )


def test_funnel_allows_timestamp_ties_but_not_skipped_or_cross_day_steps(spark):
    view, cart, _, progress, purchase = names.CHECKOUT_STEPS
    events = [event(step, NOON, "at once") for step in names.CHECKOUT_STEPS]
    events += [event(step, NOON, "skips") for step in (view, cart, progress, purchase)]
    events += [
        event(view, at(5, 23, 59), "overnight"),
        event(cart, at(6, 0), "overnight"),
    ]
    funnel_df = checkout.checkout_funnel(make_df(spark, events)).select(
        "step", "journeys"
    )
    assert_rows(funnel_df, [(1, 3), (2, 2), (3, 1), (4, 1), (5, 1)])


def test_session_lasts_until_next_session_start(spark):
    next_start = NOON + 20 * DAY
    events = [
        order(NOON - 1),
        session(entry="push"),
        session(),
        order(next_start - 1, value=5),
    ]
    events_df = make_df(
        spark, [*events, session(next_start, entry="icon"), search(next_start)]
    )
    assert_rows(
        sessions.session_summaries(events_df),
        [
            ("u", NOON, next_start - 1, 3, 0, 0, 1, 5.0),
            ("u", next_start, next_start, 2, 1, 0, 0, 0.0),
        ],
    )
    assert_rows(
        sessions.session_entry_conversion(events_df),
        [("IOS", "push", 1, 0, 1, 5.0, 1.0), ("IOS", "icon", 1, 0, 0, 0.0, 0.0)],
    )


def test_searches_are_classified_as_viewed_refined_or_abandoned(spark):
    events = [search(NOON, user, search_term=" TAE") for user in "abc"]
    events += [search(NOON + MINUTE, user, search_term="tea") for user in "ab"]
    events += [event(names.VIEW_ITEM, NOON + 6 * MINUTE, user) for user in "ac"]
    outcomes_df = paths.search_term_outcomes(make_df(spark, events))
    assert_rows(outcomes_df, [("tae", 3, 0, 2, 1, "tea"), ("tea", 2, 1, 0, 1, None)])


def test_purchase_reach_probability_is_limited_to_ten_steps(spark):
    screen_events = [
        event("screen", NOON - steps, content=str(steps)) for steps in range(1, 12)
    ]
    probabilities_df = paths.purchase_reach_probability(
        make_df(spark, [*screen_events, order()])
    )
    expected = [
        (None, 1.0),
        *((str(steps), float(steps <= 10)) for steps in range(1, 12)),
    ]
    assert_rows(probabilities_df.select("content", "probability"), expected)


def test_removal_effect_when_half_of_orders_depend_on_channel(spark):
    events = [
        search(NOON, "buys"),
        order(NOON, "buys"),
        banner_click("afterwards", NOON + 1, "buys"),
    ]
    events += [search(NOON, "leaves"), order(NOON, "direct")]
    unused_channel_rows = [(channel, 0, 0.0, 0.0) for channel in names.HOME_CLICKS]
    effects_df = paths.placement_removal_effect(make_df(spark, events))
    assert_rows(effects_df, [("search", 2, 0.5, 2.0), *unused_channel_rows])


def test_peak_hour_window_end_is_exclusive(spark):
    timestamps = [NOON + 1] * 4 + [NOON + HOUR] * 3 + [NOON + HOUR + 1] * 3
    events_df = make_df(
        spark, [*map(session, timestamps), *[session(user="light")] * 6]
    )
    assert_rows(visitors.heavy_user_days(events_df), [(march(5), "u", 10, 0.625, 7)])


def test_tied_buyers_get_equal_scores(spark):
    spend_by_user = {"a": -0.5, "b": 7.9, "c": 7.1, "d": 7, "e": 100}
    events_df = make_df(
        spark, [order(user=user, value=spend) for user, spend in spend_by_user.items()]
    )
    scores_df = buyers.buyer_value_segments(events_df).select(
        "spend", "spend_score", "frequency_score"
    )
    assert_rows(scores_df, [(-1.0, 1, 1), *[(7.0, 2, 1)] * 3, (100.0, 5, 1)])


def test_account_ids_do_not_collide_with_user_ids(spark):
    # The account names are synthetic test data.
    logins = [("c", "x"), ("b", "x"), ("b", "a"), ("d", "a"), ("a", ""), ("e", "")]
    events = [
        event(names.LOGIN, user=user, account=account) for user, account in logins
    ]
    assert_rows(
        shoppers.link_devices_to_shoppers(make_df(spark, [*events, session(user="d")])),
        [(user, "b", 3, 2, NOON) for user in "bcd"]
        + [(user, user, 1, 0, None) for user in "ae"],
    )


def test_rule_audit_identifies_shadowing_rule(spark):
    content_rules = [
        (1, "store", "vale", "A"),
        (2, "store", "valentine", "B"),
        (3, "store", "zoo", "C"),
    ]
    content_rules = make_df(
        spark, [*content_rules, (4, "offer", "tine", "D")], schema.CONTENT_RULES
    )
    events_df = make_df(
        spark,
        [
            banner_click("valentine"),
            banner_click("valentine"),
            banner_click("vale"),
            session(),
        ],
    )
    assert_rows(
        rules.audit_content_rules(events_df, content_rules).drop(
            "rule_set", "needle", "label"
        ),
        [
            (1, 3, 3, None, "active"),
            (2, 2, 0, 1, "shadowed"),
            (3, 0, 0, None, "unused"),
            (4, 2, 2, None, "active"),
        ],
    )


def test_incomplete_day_is_scaled_by_historical_completeness_at_same_age(spark):
    def make_sessions(day: int, on_time_count: int, late_count: int) -> list[dict]:
        row = session(at(day))
        return [row] * on_time_count + [
            row | {"loaded_at": row["loaded_at"] + timedelta(days=3)}
        ] * late_count

    events_df = make_df(spark, make_sessions(1, 3, 1) + make_sessions(24, 6, 2))
    projected_df = lateness.project_incomplete_days(events_df, datetime(2024, 3, 25))
    assert_rows(projected_df, [(march(24), "session_start", 1, 6, 0.75, 8.0)])


def test_projections_are_more_accurate_than_partial_counts(spark, large_data):
    counts_sql = "SELECT date, count(*) FROM log WHERE is_session GROUP BY ALL"
    final_counts = dict(fetch_sql_rows(large_data, counts_sql))
    projected_df = project_incomplete_days(spark, large_data)
    past_days = projected_df.filter(
        "event_name = 'session_start' AND age > 0"
    ).collect()
    missing_count = sum(final_counts[day.date] - day.events for day in past_days)
    assert (
        sum(abs(final_counts[day.date] - day.projected) for day in past_days)
        < missing_count / 2
    )
