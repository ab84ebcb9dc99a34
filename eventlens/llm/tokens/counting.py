"""Token counting with an Arrow UDF that returns only the counts to Spark."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.documents import map_texts, select_texts
from eventlens.llm.ragged import BATCH_BYTES, Ragged, balanced_slices
from eventlens.llm.tokens.vocabulary import (
    ENDS_WHITE_SPACE,
    Encoder,
    TokenizerFile,
    encoder_of,
)

PIECE_BYTES = 64 << 10

# Matches a single space between two words.
SAFE_BOUNDARY = re.compile(
    rb"(?<![%s]) (?=\S)" % re.escape(bytes(np.flatnonzero(ENDS_WHITE_SPACE).tolist()))
)


def split_long_texts(
    texts: Ragged, piece_bytes: int, separator_bytes: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return piece start and end offsets, splitting at the first safe boundary past `piece_bytes`."""
    cuts = []
    if separator_bytes is not None:
        for row in np.flatnonzero(texts.lengths > piece_bytes):
            start, end = texts.offsets[row : row + 2]
            while boundary := SAFE_BOUNDARY.search(
                texts.values.data, start + piece_bytes, end
            ):
                cuts.append(start := boundary.start())
    cuts = np.array(cuts, np.int64)
    non_empty = texts.lengths > 0
    starts = np.concatenate(
        [texts.offsets[:-1][non_empty], cuts + (separator_bytes or 0)]
    )
    return np.sort(starts), np.sort(
        np.concatenate([texts.offsets[1:][non_empty], cuts])
    )


def _count_tokens_per_text(
    texts: Ragged, encoder: Encoder, piece_bytes: int, batch_bytes: int
) -> np.ndarray:
    starts, ends = split_long_texts(texts, piece_bytes, encoder.bytes_lost_at_cut)
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    counts = np.zeros(len(texts), np.int64)
    for batch in balanced_slices(ends - starts, batch_bytes):
        pieces = Ragged.from_ranges(texts.values, starts[batch], ends[batch])
        np.add.at(counts, row_indices[batch], encoder.encode(pieces).lengths)
    return counts


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    piece_bytes: int = PIECE_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, matching the tokenizer's own library.

    Texts longer than `piece_bytes` are split at boundaries that no token can cross, and the pieces
    are encoded in batches of about `batch_bytes`, so tokenizer memory does not grow with the
    longest text. A span with no safe boundary is not split. Neither size affects the counts, and
    no shuffle is needed.

    Null and empty texts have zero bytes and tokens. Rows with a null or duplicate id are counted
    like any other.
    """

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        text_bytes = Ragged.from_binary(texts)
        counts = _count_tokens_per_text(
            text_bytes, encoder_of(tokenizer), piece_bytes, batch_bytes
        )
        return [pa.array(text_bytes.lengths), pa.array(counts)]

    return map_texts(
        select_texts(docs), count_batch, "n_bytes long, n_tokens long", batch_bytes
    )
