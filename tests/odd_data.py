"""A small synthetic dataset in which nearly every row is an edge case.

Timestamps come from a coarse grid, so ties and gaps exactly at a job's threshold are common. The
data is skewed: one user ID has a third of the rows, and one event is duplicated hundreds of times.
"""

import json
import math
import random
from datetime import datetime, time, timedelta

from eventlens import vocabulary as names
from eventlens.functions.dates import DAY, HOUR, MINUTE
from tests.builders import at, entry, event, march

DAYS = (-9, 0, 1, 2, 3, 4, 9, 10, 11, 24, 25, 26, 31, 32, 33)
HOURS = (0, 0, 8, 10, 23)
EVENT_GAPS = (
    0,
    0,
    1,
    MINUTE,
    MINUTE + 1,
    10 * MINUTE,
    30 * MINUTE,
    30 * MINUTE + 1,
    HOUR,
    DAY,
)
INVALID_TIMESTAMPS = (None, None, -1, 0, at(5) - 366 * DAY, at(5) + 365 * DAY)

# The full-width letter sorts before the emoji by code point, but after it by UTF-16 code unit.
TEXTS = (
    "",
    " ",
    "a",
    "A",
    "a ",
    "ｚ",
    "😀",
    "é",
    "e\u0301",
    'say "hi", \\',
    "two\nlines",
    "007",
)

USERS = (None, None, *TEXTS, *(f"u{n}" for n in range(12)), *["kiosk"] * 13)
PLATFORMS = (None, "", "ios", "WEB", *names.MAIN_PLATFORMS * 3)
EVENT_NAMES = (
    *(
        None,
        "",
        "all",
        "Session_Start",
        "search ",
        "begin_checkout",
        names.LOGIN,
        names.LOGIN,
    ),
    *(*names.SHOPPING_EVENTS, *names.CONTENT_EVENTS) * 2,
    *(names.BANNER_CLICK, names.PURCHASE, names.SESSION_START, names.SEARCH) * 2,
)

TOPICS = (
    *TEXTS,
    "null",
    "NULL",
    "f幣",
    "折價券",
    "生活提案",
    "a@{b",
    "\\N",
    "cr\r\nlf",
    "x" * 5000,
)
BANNER_TEMPLATES = (
    *["{}_Banner@{{{}}}"] * 2,
    "{}_banner@{{{}",
    "{}_Banner@{}",
    "{}_icon_{}",
)
STORES = ("north", "south", "southnorth", "50%_", "outlet")
OTHER_CONTENTS = (
    "",
    "喜好",
    "大好康",
    "search_use_history",
    "search-use_popular",
    "search_use_ATT",
)
EDGE_CASE_TAGS = (
    "search😀use",
    "search\nuse_popular_history",
    "searchuse_history",
    "menu",
)
AMOUNTS = (0, 0.0, -0.0, math.nan, -7.5, -0.25, 3, 3.0, 19.99, 250, 1e12, "12", None)

RULES = [
    (7, "store", "north", "North"),
    (3, "store", "south", "South"),
    (5, "store", "50%_", "two\nlines"),
    (9, "store", "😀", "North"),
    (1, "offer", "折價券", "coupon"),
    (8, "offer", "", "anything"),
    (2, "aisle", ".*", "never"),
    (4, "aisle", "a@{", "Others"),
]

REQUESTS = [
    (1, datetime(2024, 3, 31, 15, 59, 59), None, None),
    (2, datetime(2024, 3, 31, 16), None, None),
    (3, datetime(2024, 3, 10, 2, 30), march(-30), None),
    (4, datetime(2024, 4, 9), march(1), march(31)),
    (5, datetime(2024, 4, 9), march(11), march(3)),
    (6, datetime(2024, 4, 9), None, march(-400)),
    (-7, datetime(2024, 4, 9), march(-900), march(900)),
]

# Synthetic payloads, deliberately malformed for the tests.
MALFORMED_PAYLOADS = (
    "",
    "null",
    "[]",
    '{"event_name": "search"',
    '{"event_name": "search", "event_timestamp": 1} {}',
    '{"event_name": "search", "event_timestamp": "1"}',
    '{"event_name": "search", "event_timestamp": 1.5}',
    '{"event_name": 5, "event_timestamp": 1}',
    '{"event_name": "search", "event_timestamp": 1, "event_params": {}}',
    '{"event_name": "search", "event_timestamp": 1, "event_params": [{"key": 1}]}',
    '{"Event_Name": "search", "event_timestamp": 1}',
    '{"event_name": "search", "event_timestamp": null}',
)
OTHER_SUFFIXES = ("intraday_20240305", "20240230", "2024031", "20240305\n", "20250101")


def _random_content(choice, event_name: str | None) -> str:
    if event_name == names.BANNER_CLICK:
        return choice(BANNER_TEMPLATES).format(choice(STORES), choice(TOPICS))
    return choice(OTHER_CONTENTS + EDGE_CASE_TAGS)


def _random_params(rng: random.Random, event_name: str | None) -> list | None:
    choice = rng.choice
    standard_params = [
        entry("content", _random_content(choice, event_name)),
        entry("value", choice(AMOUNTS)),
        entry("price", choice(AMOUNTS)),
        entry("item_id", rng.randrange(4)),
        entry("quantity", rng.randrange(-1, 3)),
        entry("transaction_id", choice(["", f"t{rng.randrange(150)}"])),
        entry("search_term", choice([*TEXTS, " TEA ", "tea", "\tÉ"])),
        entry("account", choice([*TEXTS, *[f"account{rng.randrange(400)}"] * 80])),
    ]
    invalid_params = [
        None,
        entry(None, "no key"),
        entry("content", None),
        entry("content", 7),
        entry("content", _random_content(choice, event_name)),
        entry("value", {"int_value": 4, "double_value": choice([math.nan, 0.0, 2.5])}),
        entry("price", choice(AMOUNTS)),
    ]
    params = [e for e in standard_params if rng.random() < 0.9] + [
        e for e in invalid_params if rng.random() < 0.05
    ]
    rng.shuffle(params)
    return choice([None, []]) if rng.random() < 0.06 else params


def _random_visit(rng: random.Random) -> list[dict]:
    choice = rng.choice
    day = choice(DAYS)
    user = choice(USERS)
    platform = choice(PLATFORMS)
    shard_date = march(day + choice([-1, 0, 0, 0, 1, 7]))
    event_names = rng.choices(EVENT_NAMES, k=rng.randrange(1, 12))
    event_names = (
        choice([[], [names.SESSION_START]])
        + event_names
        + choice([[], [], list(names.CHECKOUT_STEPS)])
    )
    timestamp, rows = at(day, choice(HOURS)), []
    for name in event_names:
        row = event(
            name,
            timestamp,
            user,
            platform,
            shard_date=shard_date,
            event_params=_random_params(rng, name),
        )
        row["loaded_at"] = datetime.combine(shard_date, time()) + timedelta(
            hours=choice([0, 2, 16, 40])
        )
        if rng.random() < 0.04:
            row["event_timestamp"] = choice(INVALID_TIMESTAMPS)
        if rng.random() < 0.06:
            row["event_date"] = choice([None, ""])
        rows.append(row)
        timestamp += choice(EVENT_GAPS)
    return rows


def generate_edge_case_events(seed: int = 0, visits: int = 400) -> list[dict]:
    """Generate shuffled edge-case events, including redelivered duplicates."""
    rng = random.Random(seed)
    rows = [row for _ in range(visits) for row in _random_visit(rng)]
    for row in rng.sample(rows, len(rows) // 10):
        delay = timedelta(days=rng.choice([0, 0, 1]))
        rows.append(
            row
            | {column: row[column] + delay for column in ("shard_date", "loaded_at")}
        )
    rows += [event(names.SESSION_START, at(3), "kiosk")] * visits
    rng.shuffle(rows)
    return rows


def payload_of(row: dict) -> str:
    """Serialize an event as an export payload. NaN becomes null because JSON does not support it."""
    exported = {
        key: value
        for key, value in row.items()
        if key not in ("shard_date", "loaded_at")
    }
    return json.dumps(exported).replace("NaN", "null")


def generate_edge_case_export_lines(
    existing_events: list[dict], seed: int = 0
) -> list[tuple]:
    """Generate export lines: new events, duplicates and updates of existing ones, and invalid lines."""
    rng = random.Random(seed)
    duplicates = rng.sample(existing_events, 60)
    delivered = (
        generate_edge_case_events(seed + 1, 20)
        + duplicates
        + [{**row, "platform": "TV"} for row in duplicates[:30]]
    )
    lines = [
        (f"events_{row['shard_date']:%Y%m%d}", payload_of(row)) for row in delivered
    ]
    lines += [("events_20240305", payload) for payload in MALFORMED_PAYLOADS]
    lines += [
        (f"events_{suffix}", payload_of(event(names.SEARCH)))
        for suffix in OTHER_SUFFIXES
    ]
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines, start=-5)]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    events = generate_edge_case_events(seed)
    latest_shard_events = [
        {**row, "shard_date": march(50)}
        for row in generate_edge_case_events(seed + 3, 5)
    ]
    return {
        "app_events": events,
        "intraday_events": generate_edge_case_events(seed + 2, 10)
        + latest_shard_events,
        "export_lines": generate_edge_case_export_lines(events, seed),
        "content_rules": RULES,
        "store_styles": [("North", "#112233"), ("two\nlines", ""), ("Closed", "grey")],
        "report_requests": REQUESTS,
    }
