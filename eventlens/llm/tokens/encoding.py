"""BPE encoding and decoding. Text shared between documents is deduplicated and encoded once.

1. Each text is split into content-defined chunks, and only their hashes are shuffled to find
   duplicates. The duplicate hashes go into a Bloom filter of bounded size.
2. Documents with no chunk in the filter are encoded map-side and never shuffled.
3. The rest are split into shared chunks and the spans between them. Each distinct shared chunk is
   encoded once and joined back to its occurrences. The parts are then concatenated and the tokens
   at their boundaries are repaired.

A Bloom filter false positive sends a chunk down the slower path but does not affect the result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    collect_list,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
)

from eventlens.llm.documents import (
    map_texts,
    configure_workers,
    extend_schema,
    select_texts,
)
from eventlens.llm.ragged import (
    BATCH_BYTES,
    Ragged,
    balanced_slices,
    lengths_to_offsets,
    text_batches,
)
from eventlens.llm.tokens.bloom import BloomFilter
from eventlens.llm.tokens.chunks import (
    split_into_chunks,
    hash_chunks,
    repair_boundaries,
)
from eventlens.llm.tokens.vocabulary import TokenizerFile, encoder_of
from eventlens.operators.joins import join_skewed
from eventlens.sources.workspace import materialize, releasing_shuffles

CHUNK_BYTES = 256
BLOOM_FILTER_BYTES = 64 << 20

Batches = Iterable[pa.RecordBatch]


def _repeated_chunk_hashes(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    def hash_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            chunks, _ = split_into_chunks(
                Ragged.from_binary(batch["text"]), chunk_bytes
            )
            yield pa.record_batch({"hash": hash_chunks(chunks)})

    counts_df = (
        texts_df.select("text")
        .mapInArrow(hash_batches, "hash long")
        .groupBy("hash")
        .count()
    )
    return counts_df.filter(col("count") > 1).select("hash")


def _split_into_parts(
    texts_df: DataFrame, bloom_broadcast: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Return the shared chunks and the spans between them, for documents with a shared chunk."""
    indexed_df = texts_df.withColumn("row", monotonically_increasing_id())
    schema = extend_schema(
        indexed_df, ["doc_id", "row"], "position long, shared boolean, text string"
    )

    def split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            chunks, row_indices = split_into_chunks(
                Ragged.from_binary(batch["text"]), chunk_bytes
            )
            is_shared = bloom_broadcast.value.may_hold(hash_chunks(chunks))
            part_starts = np.flatnonzero(
                is_shared
                | np.roll(is_shared, 1)
                | (np.diff(row_indices, prepend=-1) > 0)
            )
            text = (
                chunks.merge(np.append(part_starts, len(chunks)))
                .to_binary()
                .view(pa.string())
            )
            key_columns = (
                batch.select(["doc_id", "row"]).take(row_indices[part_starts]).columns
            )
            parts = pa.record_batch(
                [*key_columns, part_starts, is_shared[part_starts], text], schema.names
            )
            yield parts.filter(
                np.isin(row_indices[part_starts], row_indices[is_shared])
            )

    return indexed_df.mapInArrow(split_batches, schema)


def _min_id_dtype(tokenizer: TokenizerFile) -> np.dtype:
    return np.min_scalar_type(len(encoder_of(tokenizer).spellings) - 1)


def _encode_parts(parts_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return one row per document: `doc_id` and `parts`, each part's packed token ids in order."""

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder_of(tokenizer).encode(Ragged.from_binary(texts))
        return [
            Ragged(ids.values.astype(_min_id_dtype(tokenizer)), ids.offsets).to_binary()
        ]

    shared_df = parts_df.filter("shared").withColumn("chunk", unhex(sha2("text", 256)))
    with releasing_shuffles(parts_df.sparkSession):
        distinct_df = shared_df.select("chunk", "text").distinct()
        encoded_chunks_df = materialize(
            map_texts(distinct_df, encode, "ids binary"), "chunks"
        )
    encoded_shared_df = join_skewed(
        shared_df.drop("text"), encoded_chunks_df, ["chunk"]
    ).drop("chunk")
    encoded_df = map_texts(
        parts_df.filter(~col("shared")), encode, "ids binary"
    ).unionByName(encoded_shared_df)
    ordered_ids = sort_array(collect_list(struct("position", "ids")))["ids"]
    return (
        encoded_df.groupBy("row", "doc_id").agg(ordered_ids.alias("parts")).drop("row")
    )


def _merge_encoded_parts(
    batches: Batches, tokenizer: TokenizerFile
) -> Iterator[tuple[pa.Array, Ragged]]:
    for batch in batches:
        parts = Ragged.from_binary(batch["parts"].flatten(), _min_id_dtype(tokenizer))
        doc_offsets = lengths_to_offsets(batch["parts"].value_lengths().to_numpy())
        for row_slice in balanced_slices(
            parts.merge(doc_offsets).lengths, BATCH_BYTES // 4
        ):
            slice_offsets = doc_offsets[row_slice.start : row_slice.stop + 1]
            slice_parts = parts.take(np.arange(slice_offsets[0], slice_offsets[-1]))
            ids = Ragged(
                slice_parts.values.astype(np.int32),
                slice_parts.offsets[slice_offsets - slice_offsets[0]],
            )
            boundaries = np.setdiff1d(slice_parts.offsets, ids.offsets)
            yield batch["doc_id"][row_slice], repair_boundaries(
                ids, boundaries, encoder_of(tokenizer)
            )


def _encode_unshared_documents(
    batches: Batches,
    tokenizer: TokenizerFile,
    bloom_filter: BloomFilter,
    chunk_bytes: int,
) -> Iterator[tuple[pa.Array, Ragged]]:
    for batch in text_batches(batches):
        chunks, row_indices = split_into_chunks(
            Ragged.from_binary(batch["text"]), chunk_bytes
        )
        shared_rows = row_indices[bloom_filter.may_hold(hash_chunks(chunks))]
        unshared_batch = batch.filter(~np.isin(np.arange(len(batch)), shared_rows))
        yield unshared_batch["doc_id"], encoder_of(tokenizer).encode(
            Ragged.from_binary(unshared_batch["text"])
        )


def encode_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    with_decoded: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    filter_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and `ids`, exactly as the tokenizers library encodes the full text.

    No special tokens are added, but special token strings in a text are encoded to their ids.
    `with_decoded` adds a `decoded` column with the text decoded from the ids. The tokenizer must be
    a byte-level BPE. `filter_bytes` caps the Bloom filter, the only broadcast besides the tokenizer.

    Null and empty texts have no ids. Rows with a null or duplicate id are encoded like any other.
    """
    tokenizer.require_byte_bpe()
    spark = docs.sparkSession
    texts_df = select_texts(docs)
    with releasing_shuffles(spark):
        hashes_df = _repeated_chunk_hashes(texts_df, chunk_bytes)
        bloom_broadcast = spark.sparkContext.broadcast(
            BloomFilter.of(hashes_df, filter_bytes)
        )
    parts_df = materialize(
        _split_into_parts(texts_df, bloom_broadcast, chunk_bytes), "parts"
    )
    schema = extend_schema(
        texts_df, ["doc_id"], "ids array<int>" + ", decoded string" * with_decoded
    )

    def to_record_batches(
        encoded: Iterable[tuple[pa.Array, Ragged]],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encoded:
            decoded = [encoder_of(tokenizer).decode(ids)] if with_decoded else []
            yield pa.record_batch([doc_ids, ids.to_lists(), *decoded], schema.names)

    unshared_df = texts_df.mapInArrow(
        lambda batches: to_record_batches(
            _encode_unshared_documents(
                batches, tokenizer, bloom_broadcast.value, chunk_bytes
            )
        ),
        schema,
    )
    merged_df = _encode_parts(parts_df, tokenizer).mapInArrow(
        lambda batches: to_record_batches(_merge_encoded_parts(batches, tokenizer)),
        schema,
    )
    return unshared_df.unionByName(merged_df)


def decode_ids(ids: Column, tokenizer: TokenizerFile) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    becomes U+FFFD.
    """
    tokenizer.require_byte_bpe()
    configure_workers(SparkSession.active())

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        row_slices = balanced_slices(
            Ragged.from_lists(id_lists).lengths, BATCH_BYTES // 4
        )
        texts = [
            encoder_of(tokenizer).decode(Ragged.from_lists(id_lists[row_slice]))
            for row_slice in row_slices
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return decode(array_compact(ids))
