"""Test quality signals against reference counts and the label model against known accuracies."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import array_contains, avg

from eventlens.llm.documents import WORD_PATTERN, read_table
from eventlens.llm.quality.label_model import BAD, fit_label_model
from eventlens.llm.quality.rules import assess_quality
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import make_docs_df, make_edge_case_docs, generate_text

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_counts_match_reference(spark):
    rng, alphabet = random.Random(1), [*"aAb#&<😀", *"    \n\n\t\r\u00a0"]
    unique_words = [f"w{n}" for n in range(75)]
    borderline = [
        unique_words[:49],
        unique_words[:50],
        unique_words + unique_words[:25],
        unique_words + unique_words[:26],
    ]
    random_texts = ["".join(rng.choices(alphabet, k=size)) for size in range(400)]
    docs = make_edge_case_docs(
        *random_texts, *map(" ".join, borderline), "a a a a", "a a a", "x\n \n \nx\r\nx"
    )
    result_df = assess_quality(make_docs_df(spark, docs))
    expected = [
        (doc_id, *reference_quality_counts(text or "")) for doc_id, text in docs
    ]
    assert_rows(result_df.select("doc_id", *BASE_COLUMNS), expected)
    assert result_df.filter(result_df.base_failed & result_df.kept).isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng, n_docs = np.random.default_rng(1), 30_000
    accuracy_on_good, accuracy_on_bad = np.array(
        [[0.99, 0.95, 0.9, 0.8, 0.6], [0.7, 0.9, 0.5, 0.85, 0.4]]
    )
    is_good = rng.random((n_docs, 1)) < 0.7
    is_correct = rng.random((n_docs, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((n_docs, 5)) < 0.8)
    votes_df = make_df(spark, [(row,) for row in votes.tolist()], "votes array<int>")
    model = fit_label_model(votes_df, 5)
    assert abs(model.good_share - 0.7) < 0.02
    assert np.abs(model.accuracy_on_good - accuracy_on_good).max() < 0.03
    assert np.abs(model.accuracy_on_bad - accuracy_on_bad).max() < 0.03
    spark_posteriors = (
        votes_df.select(model.probability(votes_df.votes)).toArrow()[0].to_numpy()
    )
    assert np.allclose(spark_posteriors, model.posteriors(votes))


def test_keeps_docs_failing_one_rule_and_drops_docs_failing_several(spark):
    clean = [generate_text(n, 200) for n in range(200)]
    unterminated = [text.replace(".\n", "\n").rstrip(".") for text in clean[:10]]
    # Deliberately corrupted for the test.
    corrupted = [
        separator.join(text.split())
        for text in clean[:15]
        for separator in ("$$$ ", " | ")
    ]
    result_df = assess_quality(
        make_docs_df(spark, list(enumerate([*corrupted, *unterminated, *clean])))
    )
    assert_rows(
        result_df.filter(~result_df.kept).select("doc_id"),
        [(n,) for n in range(len(corrupted))],
    )
    assert result_df.filter(
        result_df.kept & array_contains("votes", BAD)
    ).count() >= len(unterminated)


def test_keeps_all_docs_in_clean_corpus(spark):
    result_df = assess_quality(
        make_docs_df(spark, [(n, generate_text(n, 50 + n)) for n in range(200)])
    )
    assert result_df.filter(~result_df.kept).isEmpty()


def test_predictions_agree_with_held_out_labels(spark, medium_data):
    docs_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    result_df = (
        assess_quality(docs_df)
        .filter("NOT base_failed")
        .drop("quality")
        .join(labels_df, "doc_id")
    )
    keep_rate_by_label = dict(
        result_df.groupBy("quality").agg(avg(result_df.kept.cast("int"))).collect()
    )
    assert keep_rate_by_label[0] < 0.05 and keep_rate_by_label[1] > 0.99


def test_empty_input_returns_no_rows(spark):
    assert_rows(assess_quality(make_docs_df(spark, [])), [])
