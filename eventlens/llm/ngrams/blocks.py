"""Pack documents into token blocks of a few megabytes each and compute their n-grams.

A token is either a word with A-Z lowercased or the end-of-text marker. Tokens and n-grams are
identified by 64-bit hashes, so there is no vocabulary to collect or broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, monotonically_increasing_id

from eventlens.llm.documents import lower_case_words, extend_schema
from eventlens.llm.ragged import Ragged, lengths_to_offsets, text_batches

# Words never contain spaces, so these markers are distinct from every word.
START, END = (
    np.uint64(xxhash.xxh3_64_intdigest(marker)) for marker in (" start", " end")
)

# Odd multiplier that mixes the bits of the context hash before the next token is added.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class DocumentRole(IntEnum):
    """How a document is used in training. Documents are scored regardless of role."""

    UNSEEN = 0
    RETAINED = 1
    DELETED = 2


def _pack_block(docs: pa.RecordBatch) -> list:
    words, word_offsets = lower_case_words(docs["text"])
    encoded = words.dictionary_encode()
    hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()
    )
    vocabulary = np.append(END, np.fromiter(hashes, np.uint64))
    tokens = np.insert(encoded.indices.to_numpy() + 1, word_offsets[1:], 0).astype(
        "<u4"
    )
    # Byte shuffle: grouping bytes of equal significance compresses much better.
    compressed = pa.compress(
        tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )
    lengths = np.diff(word_offsets) + 1
    metadata = [docs["role"][0].as_py(), len(docs), len(tokens)]
    values = [*metadata, lengths.tobytes(), vocabulary.tobytes(), compressed]
    doc_ids = pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"])
    return [doc_ids, *(pa.array([value]) for value in values)]


def to_blocks(texts: DataFrame) -> DataFrame:
    """Pack rows with `doc_id`, `role` and `text` into single-role blocks without a shuffle.

    The ids in `block` can change on recomputation, so the result must be materialized.
    """
    schema = extend_schema(
        texts.select(array("doc_id").alias("doc_ids")),
        ["doc_ids"],
        "role long, n_docs long, n_tokens long, lengths binary, vocabulary binary, tokens binary",
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = batch["role"].to_numpy()
            for docs in text_batches(
                batch.filter(roles == role) for role in DocumentRole
            ):
                yield pa.record_batch(_pack_block(docs), schema.names)

    return texts.mapInArrow(pack_batches, schema).withColumn(
        "block", monotonically_increasing_id()
    )


@dataclass(frozen=True)
class Block:
    """Token hashes for each document in a block."""

    tokens: Ragged

    @classmethod
    def unpack(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialize a block from one output row of `to_blocks`."""
        [packed] = row.select(
            ["n_tokens", "lengths", "vocabulary", "tokens"]
        ).to_pylist()
        byte_planes = pa.decompress(packed["tokens"], 4 * packed["n_tokens"], "zstd")
        token_ids = (
            np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.ravel().view("<u4")
        )
        hashes = np.frombuffer(packed["vocabulary"], np.uint64)[token_ids]
        return cls(
            Ragged(
                hashes, lengths_to_offsets(np.frombuffer(packed["lengths"], np.int64))
            )
        )

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag per-token values by one, using `fill_value` for each document's first token."""
        shifted = np.roll(values, 1)
        shifted[self.tokens.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token. N-grams are shorter at the start of a document."""
        hashes = self.tokens.values
        for _ in range(order - 1):
            context = self.before(hashes, START)
            hashes = (context ^ context >> 29) * GOLDEN_RATIO + self.tokens.values
        return hashes

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, self.tokens.offsets[:-1])
