"""64-bit SimHash fingerprints of word shingles (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from eventlens.llm.documents import lower_case_words, map_texts, select_texts
from eventlens.llm.ragged import Ragged

FINGERPRINT_BITS = 64
SEED = 42

# Small enough for a batch's hashes to stay in the CPU cache across the 64 per-bit passes.
BATCH_BYTES = 512 << 10


def _shingle_hashes(texts: pa.Array, shingle_size: int) -> Ragged:
    words, doc_offsets = lower_case_words(texts)
    delimited_words = Ragged.from_binary(pc.binary_join_element_wise(words, "", " "))
    word_counts = np.diff(doc_offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    shingle_starts = Ragged.from_ranges(
        np.arange(len(words)), doc_offsets[:-1], doc_offsets[:-1] + shingle_counts
    )
    shingle_ends = shingle_starts.values + np.repeat(
        np.minimum(word_counts, shingle_size), shingle_counts
    )

    text_bytes = delimited_words.values.tobytes()
    byte_ranges = zip(
        delimited_words.offsets[shingle_starts.values].data,
        (delimited_words.offsets[shingle_ends] - 1).data,
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        (text_bytes[start:end] for start, end in byte_ranges),
        repeat(SEED),
    )
    return Ragged(
        np.fromiter(hashes, np.uint64, len(shingle_ends)), shingle_starts.offsets
    )


def _majority_bits(hashes: Ragged) -> np.ndarray:
    fingerprints = np.zeros(len(hashes), np.uint64)
    for bit in range(FINGERPRINT_BITS):
        set_bit_counts = Ragged(hashes.values >> bit & 1, hashes.offsets).reduce(
            np.add, 0
        )
        fingerprints |= (2 * set_bit_counts > hashes.lengths).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def fingerprint_documents(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return `doc_id` and the SimHash `fingerprint` (a long) for every row.

    Text is split on ASCII whitespace and ASCII-lowercased. A shingle is `shingle_size` consecutive
    words joined by spaces, or all the words if there are fewer. Duplicate shingles count each time.
    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes, so a tie gives 0, as
    does a text with no words.
    """

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(_majority_bits(_shingle_hashes(texts, shingle_size)))]

    return map_texts(
        select_texts(docs), compute_fingerprints, "fingerprint long", BATCH_BYTES
    )
