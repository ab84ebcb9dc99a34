"""Look up corpus-wide counts for each block's n-grams, using one shuffle per n-gram order.

Each block sends its distinct n-grams and their local counts to the shards that own their hash
ranges. A shard sums the counts and responds in request order, so responses omit the n-grams.
Even a very frequent n-gram adds only one entry per block to its shard, which limits skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.ngrams.blocks import Block, DocumentRole
from eventlens.llm.ragged import Ragged, lengths_to_offsets

REQUEST_SCHEMA = "shard long, block long, role long, ngrams binary, counts binary"
RESPONSE_SCHEMA = (
    "shard long, block long, order long, counts binary, retained binary, distinct long"
)


def pack_counts(counts: Ragged) -> pa.Array:
    """Encode each row as LEB128 varints: seven data bits per byte plus a high continuation bit."""
    widths = 1 + np.searchsorted(1 << np.arange(7, 63, 7), counts.values, "right")
    byte_offsets = lengths_to_offsets(widths)
    packed = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = counts.values
    while len(remaining):
        has_more = remaining > 127
        packed[positions] = remaining & 127 | has_more << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return Ragged(packed, byte_offsets[counts.offsets]).to_binary()


def unpack_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the rows produced by `pack_counts` into one flat array."""
    packed = Ragged.from_binary(column).values
    positions = np.flatnonzero(np.roll(packed, 1) < 128)
    counts = np.zeros(len(positions), np.int64)
    indices = np.arange(len(positions))
    shift = 0
    while len(indices):
        counts[indices] |= (packed[positions] & 127).astype(np.int64) << shift
        has_more = packed[positions] > 127
        positions = positions[has_more] + 1
        indices = indices[has_more]
        shift = shift + 7
    return counts


def _build_requests(row: pa.RecordBatch, order: int, num_shards: int) -> pa.RecordBatch:
    ngrams, counts = np.unique(Block.unpack(row).ngrams(order), return_counts=True)
    shard_ids = ((ngrams >> 32) * num_shards >> 32).astype(np.int64)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
    block_metadata = row.select(["block", "role"]).take(np.zeros(len(offsets) - 1, int))
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "block": block_metadata["block"],
            "role": block_metadata["role"],
            "ngrams": Ragged(ngrams, offsets).to_binary(),
            "counts": pack_counts(Ragged(counts, offsets)),
        }
    )


def _build_responses(requests: pa.Table, order: int) -> pa.Table:
    requested = Ragged.from_binary(requests["ngrams"], np.uint64)
    local_counts = unpack_counts(requests["counts"])
    ngrams, inverse = np.unique(requested.values, return_inverse=True)
    roles = np.repeat(requests["role"].to_numpy().astype(np.int8), requested.lengths)
    train_counts, retained_counts = (
        np.bincount(inverse, local_counts * mask, len(ngrams)).astype(np.int64)
        for mask in (roles != DocumentRole.UNSEEN, roles == DocumentRole.RETAINED)
    )
    deleted_offsets = lengths_to_offsets(
        requested.lengths * (requests["role"].to_numpy() == DocumentRole.DELETED)
    )
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "order": np.full(len(requested), order),
            "counts": pack_counts(Ragged(train_counts[inverse], requested.offsets)),
            "retained": pack_counts(
                Ragged(
                    retained_counts[inverse[roles == DocumentRole.DELETED]],
                    deleted_offsets,
                )
            ),
            "distinct": np.count_nonzero(train_counts)
            * (np.arange(len(requested)) == 0),
        }
    )


def look_up_counts(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Return one response per block and shard. Shard order matches the block's sorted n-grams.

    `counts` covers all training documents. `retained` excludes the deleted documents and is only
    populated for deleted blocks. `distinct` sums to the number of distinct training n-grams.
    """

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield _build_requests(batch.slice(row_index, 1), order, num_shards)

    def handle_requests(requests: pa.Table) -> pa.Table:
        return _build_responses(requests, order)

    requests = blocks.drop("doc_ids").mapInArrow(emit_requests, REQUEST_SCHEMA)
    return requests.groupBy("shard").applyInArrow(handle_requests, RESPONSE_SCHEMA)


def counts_by_token(
    block: Block, responses: pa.Table, order: int, column: str
) -> np.ndarray:
    """Return the count of the n-gram ending at each token, read from the block's responses."""
    order_responses = responses.filter(responses["order"].to_numpy() == order).sort_by(
        "shard"
    )
    return unpack_counts(order_responses[column])[
        np.unique(block.ngrams(order), return_inverse=True)[1]
    ]
