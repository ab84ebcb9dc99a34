"""Near-duplicate text detection using SimHash and an anchor-points similarity join.

The algorithm follows Afrati et al., "Fuzzy Joins Using MapReduce" (2012). Anchors are the codewords
of a covering code, so every bit string has a home anchor within the covering radius. Each string is
replicated to the anchors within that radius plus the distance threshold. These include the home
anchors of all its neighbours, so comparing the strings at each anchor finds every matching pair.

The code is the Hamming code, with covering radius 1. Over all 64 bits at threshold 3, about 10,000
anchors are in range of each fingerprint, so by default each half is searched separately.
Fingerprints within Hamming distance 3 are within distance 1 in at least one half, and a half has
only 17 of the 2^27 anchors in range.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from eventlens.llm.dedup.fingerprints import FINGERPRINT_BITS, fingerprint_documents
from eventlens.llm.dedup.forest import UnionFind
from eventlens.llm.documents import configure_workers
from eventlens.llm.ragged import Ragged, balanced_slices
from eventlens.operators.components import connected_components
from eventlens.operators.joins import join_skewed
from eventlens.sources.workspace import ScratchTable, materialize

COVERING_RADIUS = 1
BLOCK_ROWS = 2048
COPIES_PER_CALL = 50_000
MAX_PAIRS_PER_BATCH = 1 << 19


def _bit_mask(positions: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in positions
    )


@dataclass(frozen=True)
class AnchorCode:
    """Covering code for fingerprint sections; anchors are values whose set-bit positions XOR to 0.

    That XOR is a value's syndrome, and flipping the bit at that position gives its home anchor.
    """

    sections: int
    max_distance: int

    @property
    def width(self) -> int:
        """The number of bits per section."""
        return FINGERPRINT_BITS // self.sections

    @cached_property
    def flips(self) -> list[tuple[int, ...]]:
        """All sets of bit positions no larger than the covering radius plus a section's threshold."""
        search_radius = COVERING_RADIUS + self.max_distance // self.sections
        return [
            bits
            for size in range(search_radius + 1)
            for bits in combinations(range(self.width), size)
        ]

    def split(self, fingerprint: Column) -> Column:
        """Explode a fingerprint into one (`section`, `value`) row per section."""
        mask = _bit_mask(range(self.width))
        bit_offsets = range(0, FINGERPRINT_BITS, self.width)
        values = [
            shiftright(fingerprint, offset).bitwiseAND(mask) for offset in bit_offsets
        ]
        return posexplode(array(*values)).alias("section", "value")

    def _syndrome(self, value: Column) -> Column:
        syndrome = lit(0)
        for parity_bit in range(self.width.bit_length() - 1):
            parity_mask = _bit_mask(
                bit for bit in range(self.width) if bit >> parity_bit & 1
            )
            syndrome += bit_count(value.bitwiseAND(parity_mask)) % 2 * (1 << parity_bit)
        return syndrome

    def replicate(self, section_values: DataFrame) -> DataFrame:
        """Replicate each row to the anchors in range of its `value`, adding `anchor` and `at_home`.

        Two neighbours are each in range of the other's home anchor but only need to be compared
        once, so anchors that sort before a value's own home anchor are skipped.
        """
        flip_lookup = {
            "syndrome": [reduce(xor, bits, 0) for bits in self.flips],
            "flip": [_bit_mask(bits) for bits in self.flips],
        }
        value = col("value")
        home_anchor = value.bitwiseXOR(
            expr("if(syndrome = 0, 0L, shiftleft(1L, int(syndrome)))")
        )
        anchor = value.bitwiseXOR(col("flip"))
        return (
            section_values.withColumn("syndrome", self._syndrome(value))
            .join(
                broadcast(
                    section_values.sparkSession.createDataFrame(pa.table(flip_lookup))
                ),
                "syndrome",
            )
            .filter(anchor >= home_anchor)
            .select(
                *section_values.columns,
                anchor.alias("anchor"),
                (anchor == home_anchor).alias("at_home"),
            )
        )


def _find_skewed_anchors(
    section_values: DataFrame, code: AnchorCode, block_rows: int
) -> DataFrame:
    """Return the number of blocks needed for each side of the join at each skewed anchor.

    `resident_blocks` covers the rows with that home anchor, and `visitor_blocks` all rows replicated
    to it. A value is ignored if it is too rare to fill a block even if every value in range of the
    anchor were equally frequent.
    """
    frequent_values = section_values.groupBy("section", "value").count()
    frequent_values = frequent_values.filter(
        col("count") > block_rows // len(code.flips)
    )
    home_count = F.sum(when(col("at_home"), col("count")))
    return (
        code.replicate(frequent_values)
        .groupBy("section", "anchor")
        .agg(
            ceil(home_count / block_rows).alias("resident_blocks"),
            ceil(F.sum("count") / block_rows).alias("visitor_blocks"),
        )
        .filter(col("visitor_blocks") > 1)
    )


def _assign_cells(replicas: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Partition replicas into cells, each pairing a block of home rows with a block of replicas."""
    num_home_blocks = coalesce("resident_blocks", lit(1))
    num_replica_blocks = coalesce("visitor_blocks", lit(1))
    salt = xxhash64("fingerprint")

    def build_cell(is_home: bool, home_block: Column, replica_block: Column) -> Column:
        blocks = pmod(home_block, num_home_blocks), pmod(
            replica_block, num_replica_blocks
        )
        cell_key = xxhash64("section", "anchor", *blocks)
        return struct(cell_key.alias("cell"), lit(is_home).alias("resident"))

    replica_cells = transform(
        sequence(lit(1), num_home_blocks), lambda block: build_cell(False, block, salt)
    )
    home_cells = transform(
        sequence(lit(1), num_replica_blocks),
        lambda block: build_cell(True, salt, block),
    )
    cells = when(col("at_home"), concat(replica_cells, home_cells)).otherwise(
        replica_cells
    )
    with_block_counts = join_skewed(
        replicas, skewed_anchors, ["section", "anchor"], "left"
    )
    return with_block_counts.select("fingerprint", inline(cells))


def _compare_within_cells(cells: pa.Table, max_distance: int) -> pa.Table:
    """Compare home rows with the replicas in their cell and return a spanning forest of the links."""
    distinct_fingerprints, nodes = np.unique(
        cells["fingerprint"].to_numpy(), return_inverse=True
    )
    cell_keys = cells["cell"].to_numpy()
    is_home = cells["resident"].to_numpy()
    sort_order = np.argsort(cell_keys[~is_home])
    replica_cell_keys = cell_keys[~is_home][sort_order]
    replica_nodes = nodes[~is_home][sort_order]
    home_nodes = nodes[is_home]
    starts, ends = (
        np.searchsorted(replica_cell_keys, cell_keys[is_home], side)
        for side in ("left", "right")
    )

    union_find = UnionFind(len(distinct_fingerprints))
    bits = distinct_fingerprints.view(np.uint64)
    for batch in balanced_slices(ends - starts, MAX_PAIRS_PER_BATCH):
        candidates = Ragged.from_ranges(replica_nodes, starts[batch], ends[batch])
        query_nodes = np.repeat(home_nodes[batch], candidates.lengths)
        is_match = (
            np.bitwise_count(bits[query_nodes] ^ bits[candidates.values])
            <= max_distance
        )
        union_find.link(query_nodes[is_match], candidates.values[is_match])
    links = pa.table(
        {
            "fingerprint": distinct_fingerprints,
            "neighbour": distinct_fingerprints[union_find.roots],
        }
    )
    return links.filter(
        distinct_fingerprints != distinct_fingerprints[union_find.roots]
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    sections: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Map each `fingerprint` to `group`, the smallest fingerprint in its connected component.

    The smallest fingerprint itself is omitted. `sections` (1, 2, 4 or 8) trades replication against
    comparisons, and an anchor with more than `block_rows` fingerprints is split into blocks.
    Neither affects the result.
    """
    if sections not in (1, 2, 4, 8):
        raise ValueError("sections must be 1, 2, 4 or 8")
    code = AnchorCode(sections, max_distance)

    def compare(cells: pa.Table) -> pa.Table:
        return _compare_within_cells(cells, max_distance)

    configure_workers(fingerprints.sparkSession)
    with ScratchTable(
        fingerprints.select("fingerprint").distinct(), "distinct"
    ) as distinct_fingerprints:
        section_values = distinct_fingerprints.select(
            "fingerprint", code.split(col("fingerprint"))
        )
        skewed_anchors = materialize(
            _find_skewed_anchors(section_values, code, block_rows), "crowded"
        )
        estimated_replicas = (
            distinct_fingerprints.count()
            * sections
            * len(code.flips)
            // (2 * code.width)
        )
        links = (
            _assign_cells(code.replicate(section_values), skewed_anchors)
            .withColumn(
                "call", pmod("cell", lit(estimated_replicas // COPIES_PER_CALL + 1))
            )
            .groupBy("call")
            .applyInArrow(compare, "fingerprint long, neighbour long")
        )
        return connected_components(links, "fingerprint", "neighbour").toDF(
            "fingerprint", "group"
        )


def simhash_components(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3, sections: int = 2
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `fingerprint` and `component_id` for every row.

    Rows are linked if the Hamming distance between their fingerprints is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. Fingerprints are deduplicated before
    the search and each task returns only a spanning forest, so clusters never expand into all pairs.

    A text with no words has fingerprint 0 and is linked like any other. Duplicate rows are preserved.
    Rows with a null id still link others; `component_id` is null only if all ids in the component are.
    """
    doc_fingerprints = materialize(
        fingerprint_documents(docs, shingle_size), "fingerprints"
    )
    groups = group_fingerprints(doc_fingerprints, max_distance, sections)
    grouped_docs = join_skewed(doc_fingerprints, groups, ["fingerprint"], "left")
    grouped_docs = grouped_docs.withColumn("group", coalesce("group", "fingerprint"))
    component_ids = grouped_docs.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_skewed(grouped_docs, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )
