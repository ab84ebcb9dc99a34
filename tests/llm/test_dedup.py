"""Test near-duplicate detection against brute-force pairwise comparison."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, shiftleft, xxhash64

from eventlens.llm.dedup import embeddings, simhash
from eventlens.llm.dedup.embeddings import embedding_components
from eventlens.llm.dedup.quantised import Tile, iter_candidate_pairs
from eventlens.llm.dedup.simhash import (
    AnchorCode,
    group_fingerprints,
    simhash_components,
)
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_docs_df,
    reference_connected_components,
    make_edge_case_docs,
    reference_fingerprint,
    generate_text,
    signed,
    make_near_threshold_vectors,
    with_conflicting_columns,
)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def random_walk_fingerprints(steps: int, bit_positions: range = range(64)) -> set[int]:
    """Generate fingerprints 1 to 5 bits from an earlier one, so many pairs are near the threshold."""
    rng = random.Random(steps)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(steps):
        flipped_bits = rng.sample(bit_positions, rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return set(map(signed, fingerprints))


def test_simhash_fingerprints_and_components_match_reference(spark):
    words = generate_text(1, 400).split(" ")
    edited = [
        " ".join([*words[:n], "EDIT", *words[n + 1 :]]) for n in range(0, 400, 10)
    ]
    docs = make_edge_case_docs(
        *edited,
        edited[0].upper(),
        "a b c d",
        generate_text(9001, 90),
        generate_text(9002, 70),
    )
    fingerprints = [reference_fingerprint(text, 3) for _, text in docs]
    component_ids = reference_connected_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= 3
    )
    expected = [
        (doc[0], fp, docs[root_idx][0])
        for doc, fp, root_idx in zip(docs, fingerprints, component_ids)
    ]
    assert_rows(simhash_components(make_docs_df(spark, docs)), expected)
    assert len(set(component_ids[:40])) < len(set(fingerprints[:40]))


@pytest.mark.parametrize(
    ("max_distance", "sections", "block_rows"),
    [(3, 2, 2048), (3, 2, 5), (3, 1, 2048), (4, 4, 40)],
)
def test_anchor_blocking_matches_brute_force(spark, max_distance, sections, block_rows):
    fingerprints = sorted(
        random_walk_fingerprints(150) | random_walk_fingerprints(80, range(32))
    )
    component_ids = reference_connected_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= max_distance
    )
    df = make_df(spark, [(fp,) for fp in fingerprints * 2], "fingerprint long")
    expected = [
        (fp, fingerprints[n])
        for fp, n in zip(fingerprints, component_ids)
        if fp != fingerprints[n]
    ]
    assert_rows(group_fingerprints(df, max_distance, sections, block_rows), expected)


def test_each_section_has_one_home_anchor_within_covering_radius(spark):
    code = AnchorCode(2, 3)
    fingerprints_df = spark.range(500).select(xxhash64("id").alias("fingerprint"))
    replicas = code.replicate(
        fingerprints_df.select(code.split(fingerprints_df.fingerprint))
    ).collect()
    assert all(
        hamming_distance(row.value, row.anchor) <= (1 if row.at_home else 2)
        for row in replicas
    )
    assert sum(row.at_home for row in replicas) == 1000 and len(replicas) < 500 * 20


def test_skewed_anchor_is_split_into_small_cells(spark):
    code = AnchorCode(2, 3)
    fingerprints_df = spark.range(3000).select(
        shiftleft(xxhash64("id"), 32).alias("fingerprint")
    )
    sections_df = fingerprints_df.select(
        "fingerprint", code.split(fingerprints_df.fingerprint)
    )
    cells_df = simhash._assign_cells(
        code.replicate(sections_df),
        simhash._find_skewed_anchors(sections_df, code, 200),
    )
    assert cells_df.groupBy("cell").count().agg(F.max("count")).first()[0] < 3 * 200


def is_valid_vector(vector: list | None) -> bool:
    return any(vector or ()) and all(x is not None and math.isfinite(x) for x in vector)


def reference_cosine(left: list | None, right: list | None) -> float:
    if not (is_valid_vector(left) and is_valid_vector(right)) or len(left) != len(
        right
    ):
        return -math.inf
    norms = math.hypot(*left), math.hypot(*right)
    return math.fsum(a / norms[0] * (b / norms[1]) for a, b in zip(left, right))


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_quantisation_error_bounds_hold_with_few_uncertain_pairs(dimensions):
    vectors = make_near_threshold_vectors(400, dimensions)
    vectors[:20, 0] *= 500
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit_vectors @ unit_vectors.T >= 0.9
    candidates, confirmed = np.zeros((2, 400, 400), bool)
    for left, right, is_confirmed in iter_candidate_pairs(
        Tile.of(vectors), Tile.of(vectors), 0.9
    ):
        candidates[left, right], confirmed[left, right] = True, is_confirmed
    assert (confirmed <= linked).all() and (linked <= candidates).all()
    assert (candidates & ~confirmed).mean() < 0.15


@pytest.mark.parametrize("tile_rows", [4096, 30])
def test_embedding_components_match_double_precision_reference(spark, tile_rows):
    angles = [0, math.acos(0.9 + 1e-12), -math.acos(0.9 - 1e-12)]
    borderline = [[math.cos(angle), math.sin(angle)] for angle in angles]
    extreme = [[1e300, 2e300, 0], [1e-300, 2e-300, 0], [1, 2, 0]]
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    near_threshold = make_near_threshold_vectors(150, 16).tolist()
    vectors = [
        *near_threshold,
        *[near_threshold[0]] * 70,
        *borderline,
        *extreme,
        *invalid,
        *invalid,
    ]

    def is_linked(left: int, right: int) -> bool:
        return left != right and reference_cosine(vectors[left], vectors[right]) >= 0.9

    ids = list(range(len(vectors)))
    expected = [
        (n, sum(is_linked(n, other) for other in ids), component_id, n == component_id)
        for n, component_id in zip(ids, reference_connected_components(ids, is_linked))
    ]
    rows = [*enumerate(vectors), (3, vectors[3]), (3, None), (None, near_threshold[0])]
    df = with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )
    result_df = embedding_components(df, 0.9, tile_rows)
    assert_rows(result_df, [*expected, expected[3], expected[3], (None, 0, None, True)])
    assert [n_links for _, n_links, *_ in expected[220:226]] == [1, 1, 0, 2, 2, 2]


def test_many_duplicate_vectors_are_counted_without_pairwise_comparison(spark):
    directions = lit([[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [-0.0, 1.0]])
    vector = directions[(col("id") % 4).cast("int")]
    df = spark.range(400_000).select("id", vector).toDF("vec_id", "embedding")
    result_df = embedding_components(df)
    counts_df = result_df.groupBy("component_id", "n_links").agg(
        count("*"), count_if("kept")
    )
    assert_rows(counts_df, [(0, 199_999, 200_000, 1), (2, 199_999, 200_000, 1)])


def test_near_duplicates_are_linked_using_only_quantised_codes(spark):
    vectors = 1 + np.random.default_rng(1).normal(size=(90, 32)) * 0.05
    rows = [(n, vector, 1, n % 3) for n, vector in enumerate(vectors.tolist())]
    tiled_df = make_df(
        spark, rows, "vec_id long, embedding array<double>, copies long, tile int"
    )
    screened_df = (
        embeddings._screen_all_tile_pairs(tiled_df, 3, 0.9)
        .groupBy("vec_id", "doubtful")
        .sum("n_links")
    )
    assert_rows(screened_df, [(n, False, 89) for n in range(90)])


def test_rejects_cosine_threshold_above_one(spark):
    with pytest.raises(ValueError, match="threshold"):
        embedding_components(
            make_df(spark, [], "vec_id long, embedding array<float>"), 1.1
        )


def test_empty_input_returns_no_rows(spark):
    assert_rows(simhash_components(make_docs_df(spark, [])), [])
    assert_rows(
        embedding_components(make_df(spark, [], "vec_id long, embedding array<float>")),
        [],
    )
