"""Test the n-gram language model against an in-memory reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eventlens.llm.ngrams import mixture
from eventlens.llm.ngrams.counts import pack_counts, unpack_counts
from eventlens.llm.ngrams.scoring import score_documents
from eventlens.llm.ragged import Ragged
from tests.comparison import assert_rows, assert_tables_equal
from tests.llm.corpus import make_docs_df, make_edge_case_docs, reference_words


def chain_text(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(rng.randint(5, 120)):
        likely_word = (3 * words[-2] + words[-1] + 1) % 23
        words.append(likely_word if rng.random() < 0.8 else rng.randrange(23))
    return " ".join(f"W{word}" for word in words[2:])


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    words = reference_words(text)
    padded = [*[" start"] * (order - 1), *words, " end"]
    return [tuple(padded[n : n + order]) for n in range(len(words) + 1)]


class ReferenceNgramCounts:
    def __init__(self, texts: list, order: int) -> None:
        max_order_ngrams = [
            ngram for text in texts for ngram in extract_ngrams(text, order)
        ]
        ngrams = [ngram[start:] for ngram in max_order_ngrams for start in range(order)]
        self.order, self.counts = order, Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    def estimates(
        self, ngrams: list[tuple], vocab_size: int
    ) -> mixture.ComponentEstimates:
        orders = range(1, self.order + 1)
        counts = np.array(
            [[self.counts[ngram[-n:]] for ngram in ngrams] for n in orders]
        )
        context_counts = np.array(
            [[self.contexts[ngram[-n:-1]] for ngram in ngrams] for n in orders]
        )
        digits = np.vectorize(lambda count: len(np.base_repr(count, 4).lstrip("0")))(
            context_counts
        )
        uniform = np.full(len(ngrams), 1 / (vocab_size + 1))
        digits[0] = digits[0] > 0
        buckets = mixture.BUCKET_RADIX ** np.arange(self.order)[::-1] @ digits
        return mixture.ComponentEstimates(
            buckets, np.vstack([uniform, counts / np.maximum(context_counts, 1)])
        )


def score_with_folds(docs_df, **options):
    fold = col("doc_id") % 5
    return score_documents(docs_df, fold != 1, fold == 2, **options)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, monkeypatch, order):
    captured_weights = []
    original_fit = mixture.fit_weights
    monkeypatch.setattr(
        mixture,
        "fit_weights",
        lambda *a: captured_weights.append(original_fit(*a)) or captured_weights[0],
    )
    docs = make_edge_case_docs(*map(chain_text, range(302)))
    result_df, [weights] = (
        score_with_folds(make_docs_df(spark, docs), order=order, shard_tokens=7000),
        captured_weights,
    )

    folds = [(1 if doc_id is None else doc_id % 5, text) for doc_id, text in docs]
    train_model = ReferenceNgramCounts(
        [text for fold, text in folds if fold != 1], order
    )
    n_tokens = train_model.contexts[()]
    vocab_size = train_model.vocabulary
    expected = []
    for (doc_id, text), (fold, _) in zip(docs, folds):
        counts = [train_model.counts[token] for token in extract_ngrams(text, 1)]
        base_score = sum(
            math.log10((c + 0.1) / (n_tokens + 0.1 * (vocab_size + 1))) for c in counts
        )
        probabilities = mixture.mix(
            train_model.estimates(extract_ngrams(text, order), vocab_size), weights
        )
        n_known = sum(map(bool, counts))
        score = float(np.log10(probabilities).sum())
        expected.append(
            (doc_id, fold == 1, len(counts), n_known, n_tokens, base_score, score)
        )
    assert_rows(result_df, expected)

    all_unigrams = [
        *(ngram for ngram in train_model.counts if len(ngram) == 1),
        ("unknown",),
    ]
    for context in [
        ("w1", "w2"),
        ("never", "w2"),
        ("w1", "never"),
        (" start", " start"),
    ]:
        estimates = train_model.estimates(
            [context + token for token in all_unigrams], vocab_size
        )
        assert mixture.mix(estimates, weights).sum() == pytest.approx(1)

    retained_model = ReferenceNgramCounts(
        [text for fold, text in folds if fold not in (1, 2)], order
    )
    validation_ngrams = [
        ngram
        for fold, text in folds
        if fold == 2
        for ngram in extract_ngrams(text, order)
    ]
    estimates = retained_model.estimates(validation_ngrams, vocab_size)
    reference_weights = original_fit(estimates, np.ones(len(validation_ngrams)))
    best_loglik, actual_loglik = (
        np.log(mixture.mix(estimates, w)).mean() for w in (reference_weights, weights)
    )
    assert actual_loglik > best_loglik - 0.005


def test_held_out_scores_beat_unigram_baseline_regardless_of_partitioning(spark):
    docs_df = make_docs_df(spark, [(n, chain_text(n)) for n in range(400)])
    scores = score_with_folds(docs_df).toArrow()
    assert_tables_equal(
        score_with_folds(docs_df.repartition(5), shard_tokens=3000), scores
    )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert held_out.score.sum() > 0.5 * held_out.base_score.sum()


def test_fit_recovers_known_mixture_weights():
    rng = np.random.default_rng(1)
    components = np.vstack([np.full(50, 1 / 50), rng.dirichlet(np.full(50, 0.2), 2)])
    tokens = rng.choice(50, 40_000, p=[0.2, 0.3, 0.5] @ components)
    unseen_bucket, fitted_bucket, higher_count_bucket = (
        mixture.BUCKET_RADIX + digit for digit in (0, 5, 6)
    )
    estimates = mixture.ComponentEstimates(
        np.full(len(tokens), fitted_bucket), components[:, tokens]
    )
    _, cell_counts, cells = mixture.aggregate_estimates(estimates)
    weights = mixture.fit_weights(cells, cell_counts).T.tolist()
    assert (
        weights[higher_count_bucket]
        == weights[fitted_bucket]
        == pytest.approx([0.2, 0.3, 0.5], abs=0.02)
    )
    assert weights[0] == [1, 0, 0] and weights[unseen_bucket] == [0.5, 0.5, 0]


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)))
def test_packed_counts_round_trip(counts):
    ragged_counts = Ragged(
        np.array(counts, np.int64), np.array([0, len(counts) // 2, len(counts)])
    )
    assert unpack_counts(pack_counts(ragged_counts)).tolist() == counts


def test_scores_are_zero_without_training_rows(spark):
    assert_rows(
        score_with_folds(make_docs_df(spark, [(1, "a b")])),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(score_with_folds(make_docs_df(spark, [])), [])
