"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products.

Identical vectors are deduplicated before the search. The distinct vectors are hash-partitioned into
tiles by id, which spreads a cluster of near duplicates across all tiles. Each pair of tiles is
compared once as int8 codes, and the quantisation error bounds resolve nearly all vector pairs. Only
vectors in uncertain pairs are shuffled for verification in full precision. Tasks return link counts
and a spanning forest instead of the matching pairs.

Every pair is screened, so the work is quadratic in the number of distinct vectors, while task
memory depends only on the tile size.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from eventlens.llm.dedup.forest import UnionFind
from eventlens.llm.dedup.quantised import (
    MAX_PRODUCTS_PER_BATCH,
    Tile,
    exact_cosines,
    iter_candidate_pairs,
)
from eventlens.llm.documents import configure_workers
from eventlens.operators.components import connected_components
from eventlens.operators.joins import join_skewed
from eventlens.sources.workspace import ScratchTable, materialize

TILE_ROWS = 4096
TILE_PAIR_KEYS = ("dimensions", "low", "high")

PACKED_TILE_SCHEMA = """dimensions int, tile int,
ids binary, copies binary, codes binary, scales binary, errors binary"""
LINKS_SCHEMA = "vec_id long, n_links long, root long"
SCREENED_SCHEMA = f"{LINKS_SCHEMA}, doubtful boolean, dimensions int, low int, high int"


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    vec_id = col("vec_id").cast("long").alias("vec_id")
    return (
        embeddings.filter(is_valid)
        .groupBy(vec_id)
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _pack_tile(rows: pa.Table) -> pa.Table:
    arrays = {"ids": rows["vec_id"].to_numpy(), "copies": rows["copies"].to_numpy()}
    arrays |= Tile.of(_to_matrix(rows))._asdict()
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table(
        {"dimensions": rows["dimensions"][:1], "tile": rows["tile"][:1], **packed}
    )


def _unpack_tile(row: dict) -> Tile:
    codes = np.frombuffer(row["codes"], np.int8).reshape(-1, row["dimensions"])
    return Tile(codes, np.frombuffer(row["scales"]), np.frombuffer(row["errors"]))


def _find_candidate_pairs(
    tiles: Sequence[Tile], threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidate pairs within one tile or between two, as indices into their concatenation."""
    right_offset = len(tiles[0].codes) * (len(tiles) - 1)
    for left_idx, right_idx, is_certain in iter_candidate_pairs(
        tiles[0], tiles[-1], threshold
    ):
        yield left_idx, right_idx + right_offset, is_certain


def _summarise_links(
    ids: np.ndarray, copy_counts: np.ndarray, links: Iterable[tuple]
) -> dict[str, np.ndarray]:
    """Return each vector's link count, including its neighbours' duplicates, and union-find root."""
    union_find = UnionFind(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for left_idx, right_idx in links:
        np.add.at(link_counts, left_idx, copy_counts[right_idx])
        np.add.at(link_counts, right_idx, copy_counts[left_idx])
        union_find.link(left_idx, right_idx)
    return {"vec_id": ids, "n_links": link_counts, "root": ids[union_find.roots]}


def _screen_tile_pair(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Flag vectors in uncertain pairs and count all links except those between two flagged vectors."""
    packed_tiles = tile_pair.to_pylist()
    tiles = [_unpack_tile(packed) for packed in packed_tiles]
    ids, copy_counts = (
        np.frombuffer(b"".join(packed[name] for packed in packed_tiles), np.int64)
        for name in ("ids", "copies")
    )
    is_linked, is_uncertain = np.zeros((2, len(ids)), bool)
    for left_idx, right_idx, is_certain in _find_candidate_pairs(tiles, threshold):
        is_linked[left_idx[is_certain]] = is_linked[right_idx[is_certain]] = True
        is_uncertain[left_idx[~is_certain]] = is_uncertain[right_idx[~is_certain]] = (
            True
        )

    def iter_certain_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        linked_rows = np.flatnonzero(is_linked)
        linked_tiles = list(
            map(Tile.take, tiles, np.split(is_linked, [len(tiles[0].codes)]))
        )
        for left_idx, right_idx, is_certain in _find_candidate_pairs(
            linked_tiles, threshold
        ):
            is_certain &= ~(
                is_uncertain[linked_rows[left_idx]]
                & is_uncertain[linked_rows[right_idx]]
            )
            yield linked_rows[left_idx[is_certain]], linked_rows[right_idx[is_certain]]

    link_summary = _summarise_links(
        ids, copy_counts, iter_certain_links() if is_linked.any() else ()
    )
    key_columns = {
        name: pa.repeat(tile_pair[name][0], len(ids)) for name in TILE_PAIR_KEYS
    }
    return pa.table({**link_summary, "doubtful": is_uncertain, **key_columns}).filter(
        is_linked | is_uncertain
    )


def _verify_uncertain_pairs(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Count the links among one tile pair's flagged vectors, using exact cosines where needed."""
    tile_pair = tile_pair.sort_by([("tile", "ascending"), ("vec_id", "ascending")])
    vectors = _to_matrix(tile_pair)
    tile_matrices = np.split(
        vectors, np.flatnonzero(np.diff(tile_pair["tile"].to_numpy())) + 1
    )

    def iter_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for left_idx, right_idx, is_linked in _find_candidate_pairs(
            [Tile.of(matrix) for matrix in tile_matrices], threshold
        ):
            uncertain_idx = np.flatnonzero(~is_linked)
            num_batches = (
                1 + len(uncertain_idx) * vectors.shape[1] // MAX_PRODUCTS_PER_BATCH
            )
            for batch in np.array_split(uncertain_idx, num_batches):
                is_linked[batch] = (
                    exact_cosines(vectors[left_idx[batch]], vectors[right_idx[batch]])
                    >= threshold
                )
            yield left_idx[is_linked], right_idx[is_linked]

    link_summary = _summarise_links(
        tile_pair["vec_id"].to_numpy(), tile_pair["copies"].to_numpy(), iter_links()
    )
    return pa.table(link_summary).filter(link_summary["n_links"] > 0)


def _screen_all_tile_pairs(
    tiled_vectors: DataFrame, num_tiles: int, threshold: float
) -> DataFrame:
    def screen(tile_pair: pa.Table) -> pa.Table:
        return _screen_tile_pair(tile_pair, threshold)

    return (
        tiled_vectors.withColumn("dimensions", size("embedding"))
        .groupBy("dimensions", "tile")
        .applyInArrow(_pack_tile, PACKED_TILE_SCHEMA)
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .groupBy(*TILE_PAIR_KEYS)
        .applyInArrow(screen, SCREENED_SCHEMA)
    )


def _find_similarity_links(
    distinct_vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Compare all tile pairs and return their materialised link counts and roots."""

    def verify(tile_pair: pa.Table) -> pa.Table:
        return _verify_uncertain_pairs(tile_pair, threshold)

    num_tiles = distinct_vectors.count() // tile_rows + 1
    tiled_vectors = distinct_vectors.withColumn(
        "tile", pmod(xxhash64("vec_id"), lit(num_tiles)).cast("int")
    )
    screened = materialize(
        _screen_all_tile_pairs(tiled_vectors, num_tiles, threshold), "screened"
    )
    uncertain_vectors = (
        screened.filter("doubtful")
        .select("vec_id", *TILE_PAIR_KEYS)
        .join(tiled_vectors, "vec_id")
    )
    verified = materialize(
        uncertain_vectors.groupBy(*TILE_PAIR_KEYS).applyInArrow(verify, LINKS_SCHEMA),
        "settled",
    )
    return verified.unionByName(screened.select(*verified.columns))


def embedding_components(
    embeddings: DataFrame, threshold: float = 0.9, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components by cosine similarity.

    Takes `vec_id` and `embedding`, and returns `vec_id`, `n_links`, `component_id` and `kept` for
    every input row. Two vectors are linked if their double-precision cosine similarity is at least
    `threshold`. `n_links` counts direct links, `component_id` is the smallest id in the connected
    component, and `kept` is true for the row with that id.

    A vector that is null, empty or zero, has a null or non-finite element, or has a null id has no
    links and is kept. Vectors of different dimensions are never linked. Rows with a duplicate id are
    treated as one vector, the minimum of their valid embeddings, and all get that vector's result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be from -1 to 1")
    configure_workers(embeddings.sparkSession)
    with ScratchTable(_filter_valid_vectors(embeddings), "vectors") as vectors:
        deduplicated = vectors.groupBy("embedding").agg(F.min("vec_id"), count("*"))
        with ScratchTable(
            deduplicated.toDF("embedding", "vec_id", "copies"), "distinct"
        ) as distinct_vectors:
            duplicate_groups = distinct_vectors.filter(
                col("copies") > 1
            ).withColumnRenamed("vec_id", "node")
            exact_duplicates = join_skewed(
                vectors, duplicate_groups, ["embedding"]
            ).drop("embedding")
            exact_duplicates, links = materialize(
                exact_duplicates, "twins"
            ), _find_similarity_links(distinct_vectors, threshold, tile_rows)

    link_counts = links.groupBy(col("vec_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    nodes = link_counts.join(
        connected_components(links, "vec_id", "root"), "node", "left"
    )
    id_to_node = join_skewed(
        embeddings.select(col("vec_id").cast("long")),
        exact_duplicates,
        ["vec_id"],
        "left",
    )
    id_to_node = id_to_node.withColumn("node", coalesce("node", "vec_id"))
    component_id = coalesce("root", "node")
    return join_skewed(id_to_node, nodes, ["node"], "left").select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
