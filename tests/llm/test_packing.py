"""Test the sequence packing solver, the packing plan and the lossless token round trip."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.packing.plan import integer_partitions, plan_packing, solve_repeats
from eventlens.llm.packing.sequences import (
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from eventlens.llm.tokens.vocabulary import TokenizerFile
from tests.builders import make_df
from tests.comparison import assert_rows, assert_tables_equal
from tests.llm.corpus import (
    make_docs_df,
    reference_token_ids,
    load_reference_tokenizer,
    make_edge_case_docs,
    generate_text,
)

BYTE_BPE = TokenizerFile.read("byte_bpe_50k.json")
PIECES_SCHEMA = "doc_id long, start long, length long"
END, PAD = 1, 70_000


def test_integer_partitions_up_to_max_depth_are_listed_once():
    partitions = sorted(integer_partitions(6, 3))
    assert partitions == [(1, 1, 4), (1, 2, 3), (1, 5), (2, 2, 2), (2, 4), (3, 3), (6,)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=24, max_size=24))
def test_solve_repeats_satisfies_nnls_optimality_conditions(counts):
    combinations = np.array(
        [(0,) * (3 - len(c)) + c for c in integer_partitions(24, 3)]
    )
    matrix = np.array([np.bincount(row, minlength=25)[1:] for row in combinations]).T
    repeats = solve_repeats(combinations, np.array([0, *counts], float))
    neg_gradient = matrix.T @ (counts - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and np.abs(neg_gradient * repeats).max() < 0.01
    )


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 30) | st.integers(1, 10**12)),
    st.integers(1, 4),
    st.sampled_from([7, 25, 64]),
)
def test_plan_uses_each_piece_exactly_once(histogram, depth, length_classes):
    packed_counts = Counter()
    for padding, runs, n_sequences in plan_packing(
        histogram, 50, depth, length_classes
    ):
        assert (
            n_sequences > 0
            and 0 <= padding == 50 - sum(length * n for length, n in runs) < 50
        )
        for length, n_pieces in runs:
            packed_counts[length] += n_pieces * n_sequences
    assert packed_counts == histogram


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    least_squares, greedy = (
        plan_packing(histogram, 100, depth, 100) for depth in (4, 1)
    )
    assert sum(pattern.sequences for pattern in least_squares) == 900
    assert sum(pattern.sequences for pattern in greedy) == 1100


@pytest.mark.parametrize("typical_length", [60, 300, 700])
def test_padding_stays_under_one_percent(typical_length):
    lengths = (
        np.random.default_rng(1)
        .lognormal(np.log(typical_length), 1, 50_000)
        .astype(int)
    )
    patterns = plan_packing(Counter((lengths % 2048 + 1).tolist()), 2048, 3, 256)
    total_padding = sum(pattern.room * pattern.sequences for pattern in patterns)
    assert total_padding < 0.01 * 2048 * sum(pattern.sequences for pattern in patterns)


def test_packed_sequences_preserve_all_token_ids(spark):
    window, tokenizer = 96, load_reference_tokenizer()
    docs = make_edge_case_docs(
        *(generate_text(n, n) for n in range(1, 90)), " a" * (window - 1), " a" * window
    )
    packed_df = pack_pieces(
        split_documents(make_docs_df(spark, docs), BYTE_BPE, END, window), window
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, PAD, window).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual_pieces = Counter()
    lengths = defaultdict(list)
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        assert piece.offset == sum(lengths[piece.sequence_id])
        lengths[piece.sequence_id].append(piece.length)
        ids = np.frombuffer(
            sequences[piece.sequence_id].ids, "<u4", piece.length, 4 * piece.offset
        )
        actual_pieces[piece.doc_id, piece.doc_tokens, piece.start, *ids.tolist()] += 1
    tokenized_docs = [
        (doc_id, [*reference_token_ids(tokenizer, text), END]) for doc_id, text in docs
    ]
    assert actual_pieces == Counter(
        (doc_id, len(ids), start, *ids[start : start + window])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), window)
    )
    for sequence_id, sequence in sequences.items():
        n_tokens = sum(sequence.lengths)
        padding = [] if n_tokens.bit_count() == 1 else [PAD] * (window - n_tokens)
        assert sequence.lengths == lengths[sequence_id] and n_tokens <= window
        assert np.frombuffer(sequence.ids, "<u4")[n_tokens:].tolist() == padding


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    rng = random.Random(1)
    rows = [
        (n, 0, rng.choice([32, 32, rng.randint(1, 32)]), "mine", "old")
        for n in range(900)
    ]
    pieces_df = make_df(spark, rows, f"{PIECES_SCHEMA}, rank string, offset string")
    single_partition_df, multi_partition_df = (
        pack_pieces(pieces_df.repartition(n), 32) for n in (1, 7)
    )
    assert_tables_equal(single_partition_df, multi_partition_df)
    assert_rows(single_partition_df.select("rank").distinct(), [("mine",)])
    assert single_partition_df.select(
        "sequence_id", "offset"
    ).distinct().count() == len(rows)


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 32"):
        pack_pieces(make_df(spark, [(1, 0, length)], PIECES_SCHEMA), 32)


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        pack_pieces(split_documents(make_docs_df(spark, []), BYTE_BPE, END)), []
    )
