"""Test PII detection against reference regexes. All addresses and numbers here are synthetic."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, inline

from eventlens.llm.expressions import running_totals
from eventlens.llm.pii import CARD, EMAIL, IP, PHONE, detect_pii
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import make_docs_df, make_edge_case_docs


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

FRAGMENTS = [
    *"@.-+ _()%\n😀é٣a07",
    *[
        "  ",
        "x@example.org",
        "@b.c",
        "10.0.0.1",
        "256",
        "255.",
        "0000000000001.",
        "order ",
    ],
    *[
        "4111111111111111",
        "4111 1111-1111 1111",
        "4222222222222",
        "+1 (202) 555-0143",
        "+49",
    ],
]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    docs = make_edge_case_docs(
        *("".join(rng.choices(FRAGMENTS, k=25)) for _ in range(1500))
    )
    result_df = detect_pii(make_docs_df(spark, docs), (EMAIL, IP, CARD, PHONE))
    expected = [
        (doc_id, kind, *match.span())
        for doc_id, text in docs
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    assert {kind for _, kind, *_ in expected} == set(
        REFERENCE_DETECTORS
    ) and result_df.count() == len(docs)
    assert_rows(result_df.select("doc_id", inline("spans")).drop("score"), expected)


MASKING_CASES = {
    "😀 write to a.b@example.org, é": "😀 write to <EMAIL>, é",
    "10.0.0.1\ufeffand 10.0.0.2": "<IP>\ufeffand <IP>",
    "\ufeff4111 1111 1111 1111 or 4111 1111 1111 1112": "\ufeff<CARD> or 4111 1111 1111 1112",
    "overlap 4111111111111111@10.0.0.1 end": "overlap <EMAIL> end",
    "10.0.0.1+1 202 555 0143": "<IP><PHONE>",
    "GB82 WEST 1234 5698 7654 32 EUR": "<IBAN> EUR",
    "DE89370400440532013000 not DE89370400440532013001": "<IBAN> not DE89370400440532013001",
    "SSN: 078-05-1120": "SSN: <SSN>",
    "ssn 000-05-1120": "ssn 000-05-1120",
    "part 078-05-1120": "part 078-05-1120",
    "(202) 555-0143 is my phone": "<LOCAL_PHONE> is my phone",
    "call about order 202-555-0143": "call about order 202-555-0143",
    "microphone 202-555-0143": "microphone 202-555-0143",
    "nothing here": "nothing here",
    "": "",
    None: None,
}


def test_masking_respects_validators_and_context(spark):
    result_df = detect_pii(make_docs_df(spark, list(enumerate(MASKING_CASES))))
    assert_rows(
        result_df.select("doc_id", "masked"), list(enumerate(MASKING_CASES.values()))
    )


def test_context_words_adjust_score(spark):
    texts = [
        "version 1.2.3.4",
        "see 1.2.3.4",
        "Host 1.2.3.4",
        f"host {'x' * 50} 1.2.3.4",
    ]
    result_df = detect_pii(make_docs_df(spark, list(enumerate(texts))))
    scores_df = result_df.select("doc_id", result_df.spans[0].score)
    assert_rows(scores_df, [(0, 0.55), (1, 0.75), (2, 1.0), (3, 0.75)])


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 150_000, "é 10.0.0.1, " * 30_000]
    masked_df = detect_pii(make_docs_df(spark, list(enumerate(texts)))).drop("spans")
    assert_rows(
        masked_df, list(enumerate([*long_runs, "<EMAIL>", "é <IP>, " * 30_000]))
    )


@pytest.mark.parametrize("size", [1, 128, 129, 700])
def test_running_totals_carry_across_block_boundaries(spark, size):
    df = make_df(spark, [(list(range(size)),)], "values array<int>")
    assert df.select(running_totals(col("values"))).first()[0] == list(
        accumulate(range(size))
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(detect_pii(make_docs_df(spark, [])), [])
