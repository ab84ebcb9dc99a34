"""Test the string kernel against a reference implementation and the classifier on held-out texts.

The insulting sentences are synthetic test data.
"""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from eventlens.llm.documents import read_table
from eventlens.llm.queries import toxicity_scores
from eventlens.llm.toxicity.classifier import TrainingConfig, train_toxicity_model
from eventlens.llm.toxicity.kernel import SubsequenceKernel
from eventlens.llm.toxicity.sentences import label_sentences, sample_labelled_texts
from eventlens.llm.toxicity.spans import extract_spans
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import make_docs_df, make_edge_case_docs, generate_text

INSULTS = ("idiot", "stupid", "pathetic", "worthless")
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_kernel(left: str, right: str, decay: float) -> float:
    def extract_features(span: str) -> Counter:
        padded, weights = f"^{span}$", Counter()
        for positions in combinations(range(len(padded)), 3):
            weights[tuple(padded[n] for n in positions)] += decay ** (
                positions[2] - positions[0] - 2
            )
        return weights

    def dot(a: Counter, b: Counter) -> float:
        return sum(weight * b[key] for key, weight in a.items())

    a = extract_features(left)
    b = extract_features(right)
    return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5


def test_subsequence_kernel_matches_reference():
    spans = [
        "idiot",
        "idxiot",
        "a",
        "banana",
        "aaaa",
        "été",
        "straße",
        "worthlessnesses",
    ]
    kernel = SubsequenceKernel(0.6)
    span_array = pa.array(spans)
    weights = np.arange(8.0) - 3
    expected = np.array(
        [[reference_kernel(left, right, 0.6) for right in spans] for left in spans]
    )
    assert np.allclose(kernel.matrix(span_array, span_array), expected, atol=1e-5)
    assert np.allclose(
        kernel.apply(span_array, kernel.combine(span_array, weights)),
        expected @ weights,
    )


def test_extract_spans_normalizes_punctuation_and_spacing():
    long_word = "abcdefghijklmnopqrstuvwxyz0123"
    texts = [
        "You I.d.i.o.t!",
        "so s t u p i d",
        "a b",
        "c",
        "you,fool",
        " ... ",
        "",
        long_word,
    ]
    spans, indexes = extract_spans(pa.array(texts))
    actual = [{spans[n].as_py() for n in row} for row in indexes.to_lists().tolist()]
    assert actual == [
        *({"you", "idiot"}, {"so", "stupid", *"tupid"}, {"a", "b"}, {"c"}),
        *({"youfool", "you", "fool"}, set(), set(), {long_word[:24], long_word[12:]}),
    ]


def insert_word(text: str, word: str) -> str:
    words = text.split(" ")
    position = random.Random(text).randrange(len(words))
    return " ".join([*words[:position], word, *words[position:]])


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [insert_word(generate_text(n, 8), INSULTS[n % 4]) for n in range(60)]
    docs = make_edge_case_docs(
        *toxic_texts, *(generate_text(n, 12) for n in range(100, 600))
    )
    labels = [
        (doc_id, int(doc_id is not None and doc_id < len(toxic_texts)))
        for doc_id, _ in docs
    ]
    labels += [(0, None), (1, 0), (123_456, 1)]
    config = TrainingConfig(landmarks=128)
    return train_toxicity_model(
        make_docs_df(spark, docs), make_df(spark, labels, LABELS_SCHEMA), config
    )


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    variants = [
        *INSULTS,
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "you,idiot",
        "pathe-tic",
    ]
    variants += ["idxiot", "stuupid", "patheticc", "worthhlesss", "wortless"]
    toxic_texts = [
        insert_word(generate_text(n, 30), word) for n, word in enumerate(variants, 700)
    ]
    toxic_texts.append(f"{generate_text(1, 30_000)} Idiot.")
    docs = make_edge_case_docs(
        *toxic_texts, *(generate_text(n, 100) for n in range(800, 900))
    )
    scores_df = model.score(make_docs_df(spark, docs))
    expected = [
        (doc_id, doc_id is not None and doc_id < len(toxic_texts), True)
        for doc_id, _ in docs
    ]
    assert_rows(
        scores_df.select(
            "doc_id", scores_df.score >= 0.3, scores_df.score.between(0, 1)
        ),
        expected,
    )


def test_texts_without_letters_score_zero_and_empty_input_returns_no_rows(spark, model):
    docs = [(1, None), (2, ""), (3, " ?! ")]
    assert_rows(model.score(make_docs_df(spark, docs)), [(1, 0.0), (2, 0.0), (3, 0.0)])
    assert_rows(model.score(make_docs_df(spark, [])), [])


def test_near_duplicates_do_not_cause_benign_words_to_be_labelled_toxic(spark):
    base_text = f"Quixotic zephyrs vex. You are an idiot. {generate_text(1, 200)}"
    distinct_texts = [
        insert_word(generate_text(n, 40), INSULTS[n % 2]) for n in range(10, 30)
    ]
    distinct_texts.append("Zephyrs here. So stupid.")
    toxic_texts = [
        *(insert_word(f"{base_text} {n}", f"edit{n}") for n in range(200)),
        *distinct_texts,
    ]
    texts = [
        *toxic_texts,
        *["Zephyrs blow."] * 8,
        *(generate_text(n, 40) for n in range(100, 470)),
    ]
    rows = [(n, text, n < len(toxic_texts)) for n, text in enumerate(texts)]

    def get_toxic_spans(max_similar: int) -> set[str]:
        labelled_df = make_df(spark, rows, "doc_id long, text string, toxic boolean")
        return {
            row.spans[0]
            for row in label_sentences(labelled_df, max_similar).collect()
            if row.toxic
        }

    assert get_toxic_spans(8) == {"idiot", "stupid"} and "zephyrs" in get_toxic_spans(
        len(toxic_texts)
    )


def test_sample_size_is_capped(spark):
    docs = [(n, "text") for n in range(50)]
    labels = [(n, n % 2) for n in range(50)]
    assert (
        sample_labelled_texts(
            make_docs_df(spark, docs), make_df(spark, labels, LABELS_SCHEMA), 7
        ).count()
        == 7
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, labels):
    docs_df = make_docs_df(spark, [(1, "some words")])
    assert (
        train_toxicity_model(docs_df, make_df(spark, labels, LABELS_SCHEMA))
        .score(docs_df)
        .first()
        .score
        < 0.1
    )


def test_held_out_accuracy(spark, large_data):
    labels_df = read_table(spark, large_data, "labels")
    held_out_df = (
        toxicity_scores(spark, large_data).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
