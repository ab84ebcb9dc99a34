"""Split documents into pieces, assign each piece a position, and assemble training sequences.

Token ids are stored as little-endian 4-byte integers, the format that trainers memory-map.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventlens.llm.documents import extend_schema, select_texts
from eventlens.llm.packing.plan import PackingPattern, plan_packing
from eventlens.llm.ragged import Ragged, lengths_to_offsets, text_batches
from eventlens.llm.tokens.vocabulary import TokenizerFile, encoder_of
from eventlens.sources.workspace import materialize

CONTEXT_WINDOW = 2048
ID_TYPE = np.dtype("<u4")


def split_documents(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into full windows plus a remainder.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `ids` and
    `doc_tokens`. A document that fits in one window is never split. Null or empty text yields one
    piece containing only `end_id`. Rows with null or duplicate ids are processed normally.
    """
    tokenizer.require_byte_bpe()
    texts = select_texts(docs)
    schema = extend_schema(
        texts, ["doc_id"], "start long, length long, ids binary, doc_tokens long"
    )

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids = encoder_of(tokenizer).encode(Ragged.from_binary(batch["text"]))
            terminated_ids = np.insert(
                ids.values.astype(ID_TYPE), ids.offsets[1:], end_id
            )
            doc_lengths = ids.lengths + 1
            piece_counts = -(-doc_lengths // window)
            doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            ) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            piece_bytes = Ragged(
                terminated_ids, lengths_to_offsets(lengths)
            ).to_binary()
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                piece_bytes,
                doc_lengths[doc_indices],
            ]
            yield pa.record_batch(columns, schema.names)

    return texts.mapInArrow(split_batches, schema)


def _broadcast_table(
    spark: SparkSession, rows: Iterable[tuple], *column_names: str
) -> DataFrame:
    """Build an integer DataFrame with a broadcast hint. The window size bounds its row count."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(list(columns), list(column_names))))


def _rank_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return `piece`, `length` and `rank`, a zero-based index among pieces of the same length.

    The n pieces of each length are salted into about sqrt(n) groups by a hash of id and start, so
    no window partition sorts more than about sqrt(n) rows. Ranks do not depend on input partitioning.
    """
    groups_per_length = [
        (length, math.isqrt(count)) for length, count in histogram.items()
    ]
    salted_df = (
        pieces.select(struct("*").alias("piece"), "length")
        .join(
            _broadcast_table(
                pieces.sparkSession, groups_per_length, "length", "groups"
            ),
            "length",
        )
        .withColumn("group", pmod(xxhash64("piece.doc_id", "piece.start"), "groups"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    )
    group_sizes = salted_df.groupBy("length", "group").count()
    group_offsets = group_sizes.select(
        "length", "group", (cumulative_count - col("count")).alias("earlier")
    )
    group_window = Window.partitionBy("length", "group").orderBy(xxhash64("piece"))
    rank = col("earlier") + row_number().over(group_window) - 1
    return salted_df.join(group_offsets, ["length", "group"]).select(
        "piece", "length", rank.alias("rank")
    )


def _build_slot_table(
    spark: SparkSession, patterns: list[PackingPattern], window: int
) -> DataFrame:
    """Build one row per pattern run, mapping a length and rank range to sequence positions."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for free_tokens, runs, num_sequences in patterns:
        offset = 0
        for length, num_pieces in runs:
            rank_range = (
                next_rank[length],
                next_rank[length] + num_pieces * num_sequences - 1,
            )
            rows.append(
                (
                    length,
                    *rank_range,
                    num_pieces,
                    sequence_id,
                    offset,
                    window - free_tokens,
                )
            )
            next_rank[length] += num_pieces * num_sequences
            offset += num_pieces * length
        sequence_id += num_sequences
    column_names = (
        "length",
        "first_rank",
        "last_rank",
        "pieces",
        "sequence",
        "offset",
        "tokens",
    )
    return _broadcast_table(spark, rows, *column_names)


def pack_pieces(
    pieces: DataFrame,
    window: int = CONTEXT_WINDOW,
    depth: int = 3,
    length_classes: int = 512,
) -> DataFrame:
    """Add `sequence_id`, `offset` and `sequence_tokens` to rows with `doc_id`, `start`, `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. They follow plan order, so
    shuffle them before training. Only the length histogram is collected to the driver. See
    `plan_packing` for `depth` and `length_classes`.

    Other columns pass through, and existing columns with the three output names are overwritten.
    Duplicate rows each get their own position. Raises ValueError if any length is null or outside
    the range 1 to `window`.
    """
    materialized_df = materialize(
        pieces.drop("sequence_id", "offset", "sequence_tokens"), "pieces"
    )
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}")

    patterns = plan_packing(histogram, window, depth, length_classes)
    relative_rank = col("rank") - col("first_rank")
    return (
        _rank_pieces(materialized_df, histogram)
        .join(_build_slot_table(pieces.sparkSession, patterns, window), "length")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .select(
            "piece.*",
            (col("sequence") + call_function("div", relative_rank, "pieces")).alias(
                "sequence_id"
            ),
            (col("offset") + relative_rank % col("pieces") * col("length")).alias(
                "offset"
            ),
            col("tokens").alias("sequence_tokens"),
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `ids` and the ordered piece `lengths`.

    `ids` is padded to the window size unless its token count is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id", "sequence_tokens").agg(
        parts.alias("parts")
    )
    num_tokens = col("sequence_tokens")
    num_bytes = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(window)
        * ID_TYPE.itemsize
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, num_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    lengths = col("parts.length").alias("lengths")
    return sequences.select("sequence_id", padded.alias("ids"), lengths)
