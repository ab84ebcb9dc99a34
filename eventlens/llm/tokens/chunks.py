"""Content-defined chunking, and token repair at the boundaries of separately encoded chunks."""

import numpy as np
import xxhash

from eventlens.llm.ragged import Ragged
from eventlens.llm.tokens.vocabulary import ENDS_WHITE_SPACE, ByteBpeEncoder

# The gear hash adds a fixed random number per byte and shifts by one bit, so its 16 bits depend
# only on the last 16 bytes.
HASH_WINDOW_BYTES = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


def split_into_chunks(texts: Ragged, chunk_bytes: int) -> tuple[Ragged, np.ndarray]:
    """Split texts into chunks averaging about `chunk_bytes`; return them and their row indices.

    A cut point depends only on the bytes just before it, so a passage is chunked the same way
    wherever it appears. Multi-byte characters are never split, and an empty text has no chunks.
    """
    rolling_hash = GEAR_TABLE[texts.values]
    for width in (1 << step for step in range(HASH_WINDOW_BYTES.bit_length() - 1)):
        rolling_hash[width:] += rolling_hash[:-width] << width
    cuts = (
        np.flatnonzero(rolling_hash[:-1] < (1 << HASH_WINDOW_BYTES) // chunk_bytes) + 1
    )
    text_starts = texts.offsets[np.searchsorted(texts.offsets, cuts, "right") - 1]
    cuts = cuts[
        (cuts - text_starts >= HASH_WINDOW_BYTES) & (texts.values[cuts] & 0xC0 != 0x80)
    ]
    cuts = cuts[np.diff(cuts, prepend=0) >= HASH_WINDOW_BYTES]
    chunk_offsets = np.union1d(texts.offsets, cuts)
    return (
        Ragged(texts.values, chunk_offsets),
        np.searchsorted(texts.offsets, chunk_offsets[:-1], "right") - 1,
    )


def hash_chunks(chunks: Ragged) -> np.ndarray:
    """Return a signed 64-bit hash of each chunk."""
    hashes = map(xxhash.xxh3_64_intdigest, chunks.to_binary().to_pylist())
    return np.fromiter(hashes, np.uint64, len(chunks)).view(np.int64)


def _word_starts(text: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to `len(text)` that is true where a space follows a word."""
    is_start = np.zeros(len(text) + 1, bool)
    spaces = np.flatnonzero(text[1:] == ord(" "))
    is_start[spaces[~ENDS_WHITE_SPACE[text[spaces]]] + 1] = True
    return is_start


def _splice(
    ids: Ragged, starts: np.ndarray, ends: np.ndarray, replacements: Ragged
) -> Ragged:
    """Replace the given ascending ranges of `ids` with the rows of `replacements`."""
    source_starts, source_ends = np.empty((2, 2 * len(replacements) + 1), np.int64)
    source_starts[::2], source_ends[::2] = np.append(0, ends), np.append(
        starts, len(ids.values)
    )
    replacement_offsets = replacements.offsets + len(ids.values)
    source_starts[1::2], source_ends[1::2] = (
        replacement_offsets[:-1],
        replacement_offsets[1:],
    )
    spliced = Ragged.from_ranges(
        ids.append(replacements).values, source_starts, source_ends
    )
    offset_shifts = np.append(0, np.cumsum(replacements.lengths - (ends - starts)))
    return Ragged(
        spliced.values,
        ids.offsets + offset_shifts[np.searchsorted(ends, ids.offsets, "right")],
    )


def repair_boundaries(
    ids: Ragged, boundaries: np.ndarray, encoder: ByteBpeEncoder
) -> Ragged:
    """Correct the ids of texts encoded in parts so that they match encoding each text whole.

    `boundaries` are the ascending offsets inside rows at which a new part starts. A window of words
    around each is re-encoded, doubling in size until its first and last tokens match the existing
    ones or it reaches the ends of its text. Every pair of adjacent tokens has then appeared in some
    valid encoding, a property that only the correct encoding of the whole text has.
    """
    if not len(boundaries):
        return ids
    token_bytes = encoder.spellings.take(ids.values)
    is_word_start = _word_starts(token_bytes.values)[token_bytes.offsets]
    is_word_start[ids.offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    row_indices = np.searchsorted(ids.offsets, boundaries, "right") - 1
    min_word, max_word = (
        np.searchsorted(word_offsets, ids.offsets[idx])
        for idx in (row_indices, row_indices + 1)
    )
    ceil_word = np.searchsorted(word_offsets, boundaries)
    floor_word = np.searchsorted(word_offsets, boundaries, "right") - 1

    radius = np.ones(len(boundaries), np.int64)
    while True:
        lows = word_offsets[np.maximum(ceil_word - radius, min_word)]
        highs = np.maximum.accumulate(
            word_offsets[np.minimum(floor_word + radius, max_word)]
        )
        lows = np.minimum.accumulate(lows[::-1])[::-1]
        is_new_window = np.append(
            True, (lows[1:] > highs[:-1]) | (row_indices[1:] != row_indices[:-1])
        )
        starts = lows[is_new_window]
        ends = highs[np.append(is_new_window[1:], True)]
        window_rows = row_indices[is_new_window]

        windows = Ragged.from_ranges(
            token_bytes.values, token_bytes.offsets[starts], token_bytes.offsets[ends]
        )
        reencoded = encoder.encode(windows)
        first_ids = reencoded.values[reencoded.offsets[:-1]]
        last_ids = reencoded.values[reencoded.offsets[1:] - 1]
        converged = (starts == ids.offsets[window_rows]) | (
            first_ids == ids.values[starts]
        )
        converged &= (ends == ids.offsets[window_rows + 1]) | (
            last_ids == ids.values[ends - 1]
        )
        if converged.all():
            return _splice(ids, starts, ends, reencoded)
        radius[~converged[np.cumsum(is_new_window) - 1]] *= 2
