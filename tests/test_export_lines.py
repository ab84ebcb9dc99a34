"""Tests for export line validation, using hand-written cases and fuzzing against `json.loads`."""

import json
import random
from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StructType

from eventlens.sources import schema
from eventlens.sources.export_lines import EVENT_FIELDS, parse_export_lines
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.odd_data import generate_edge_case_events, payload_of

# Values and strings used to deliberately corrupt payloads in the fuzz test.
FUZZ_VALUES = (
    None,
    1,
    1.5,
    2**70,
    True,
    "",
    "1",
    "NaN",
    [],
    [1],
    [[]],
    [{}],
    {},
    {"key": 5},
)
FUZZ_STRINGS = ("", *'"\\,{}] 0-e\0\n\f\ufeff', "/* note */")


def get_rejection_reasons(spark, payloads: Iterable[str]) -> dict[str, str | None]:
    lines = [
        (line_id, "events_20240229", payload)
        for line_id, payload in enumerate(payloads)
    ]
    parsed_df = parse_export_lines(make_df(spark, lines, schema.EXPORT_LINES))
    return dict(parsed_df.select("payload", "reason").collect())


def test_assigns_first_matching_rejection_reason(spark):
    def make_payload(fields: str = "") -> str:
        return f'{{"event_name": "search", "event_timestamp": 1{fields}}}'

    def make_param_payload(value_json: str) -> str:
        return make_payload(
            f', "event_params": [{{"key": "k", "value": {value_json}}}]'
        )

    # The invalid payloads are synthetic test data.
    payloads_by_reason = {
        None: [
            make_payload(),
            f" \t{make_payload()}\r\n",
            make_payload(
                ', "Platform": 5, "extra": {"platform": []}, "platform": null'
            ),
            make_payload(', "_misfit": "an unknown field"'),
            make_payload(', "event_params": [null, {}, {"key": null, "value": null}]'),
            make_param_payload(
                '{"double_value": 3, "int_value": -9223372036854775808, "other": true}'
            ),
            '{"event_\\u006eame": "", "event_timestamp": -0}',
        ],
        "malformed": [
            *[
                "",
                " ",
                "null",
                "7",
                '"text"',
                f"[{make_payload()}]",
                make_payload()[:-1],
                make_payload().replace('"', "'"),
            ],
            *[
                make_payload() + suffix
                for suffix in (make_payload(), ",", ", 1", "]", "}", " x", "] [1")
            ],
            *[
                make_payload(","),
                make_payload(', "x": NaN'),
                make_payload(', "x": 01'),
                make_payload(', "x": "a\nb"'),
            ],
            '{"event_name": 5, "event_timestamp": 1',
        ],
        "wrong_type": [
            make_payload(', "pl\\u0061tform": 5'),
            make_payload(', "platform"\t:\r\n false'),
            *[
                make_payload(f', "platform": {value}')
                for value in ("5", "true", "{}", "[]", "1.5")
            ],
            *[
                make_payload(f', "event_params": {value}')
                for value in ("{}", '""', "[1]", "[[]]", '[""]')
            ],
            *[
                f'{{"event_timestamp": {value}}}'
                for value in ('"1"', '""', "1.0", "1e3", 2**63)
            ],
            *[
                make_param_payload(f'{{"double_value": {value}}}')
                for value in ('"1.5"', '"NaN"', "true")
            ],
            *map(
                make_param_payload,
                ["5", '"text"', "[]", '{"string_value": 5}', '{"int_value": 1.5}'],
            ),
        ],
        "incomplete": [
            "{}",
            '{"event_name": "a"}',
            '{"event_name": null, "event_timestamp": 1}',
        ],
    }
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    assert get_rejection_reasons(spark, expected) == expected


def test_only_final_daily_tables_are_loaded(spark):
    tables = [
        "events_intraday_20240305",
        "events_20240305_backup",
        "Events_20240305",
        "20240305",
    ]
    lines_df = make_df(
        spark,
        [(line_id, table, "") for line_id, table in enumerate(tables)],
        schema.EXPORT_LINES,
    )
    assert_rows(
        parse_export_lines(lines_df).select("reason"), [("not_daily",)] * len(tables)
    )


def matches_type(value, data_type: DataType) -> bool:
    match value, data_type:
        case None, _:
            return True
        case dict(), StructType():
            return all(
                matches_type(value.get(field.name), field.dataType)
                for field in data_type
            )
        case list(), ArrayType():
            return all(matches_type(item, data_type.elementType) for item in value)
        case bool(), _:
            return False
        case int(), LongType():
            return -(2**63) <= value < 2**63
        case int() | float(), DoubleType():
            return True
    return isinstance(value, str) and data_type.typeName() == "string"


def expected_rejection_reason(payload: str) -> str | None:
    try:
        event = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(event, dict):
        return "malformed"
    if not all(
        matches_type(event.get(name), schema.EVENTS[name].dataType)
        for name in EVENT_FIELDS
    ):
        return "wrong_type"
    return (
        "incomplete"
        if None in (event.get("event_name"), event.get("event_timestamp"))
        else None
    )


def inject_fuzz_value(rng: random.Random, value):
    if not value or not isinstance(value, dict | list) or rng.random() < 0.1:
        return rng.choice(FUZZ_VALUES)
    keys = list(value) if isinstance(value, dict) else range(len(value))
    key = rng.choice(keys)
    if "event_params" in keys and rng.random() < 0.6:
        key = "event_params"
    mutated = value.copy()
    mutated[key] = inject_fuzz_value(rng, value[key])
    return mutated


def inject_fuzz_string(rng: random.Random, payload: str) -> str:
    offset = rng.choice([0, rng.randrange(len(payload)), len(payload)])
    return (
        payload[:offset]
        + rng.choice(FUZZ_STRINGS)
        + payload[offset + rng.choice([0, 1, 9999]) :]
    )


def test_fuzzed_line_rejection_reasons_match_strict_parser(spark):
    rng, payloads = random.Random(3), []
    for payload in map(payload_of, generate_edge_case_events(visits=200)):
        mutated_payload = json.dumps(inject_fuzz_value(rng, json.loads(payload)))
        payloads += [
            mutated_payload,
            inject_fuzz_string(rng, rng.choice([payload, mutated_payload])),
        ]
    expected = {payload: expected_rejection_reason(payload) for payload in payloads}
    assert set(expected.values()) == {None, "malformed", "wrong_type", "incomplete"}
    assert get_rejection_reasons(spark, expected) == expected
