"""Corpus table reader and text-processing helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8
from pyspark.sql.types import StructType

from eventlens.llm.ragged import BATCH_BYTES, lengths_to_offsets, text_batches
from eventlens.session import is_conf_set, configure_worker_pythonpath
from eventlens.sources.tables import DataFolder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 15 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table from a data directory."""
    return spark.read.parquet(DataFolder(spark, data_dir).table_path(name))


def assign_fold(num_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its id as a string, modulo `num_folds`."""
    return crc32(col("doc_id").cast("string")) % num_folds


def sanitise_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def configure_workers(spark: SparkSession) -> None:
    """Add this package to the workers' Python path and lower the Arrow batch size unless it is set.

    Text data fills Spark's default 64 MB batches, and each task holds several copies off-heap.
    """
    configure_worker_pythonpath(spark)
    if not is_conf_set(spark, ARROW_BATCH_SETTING):
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, the extra columns and a sanitised, non-null `text`."""
    configure_workers(docs.sparkSession)
    return docs.select("doc_id", *extra_cols, sanitise_text(col("text")).alias("text"))


def extend_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added: str
) -> StructType:
    """Return the schema of `passthrough_cols` followed by the fields in the DDL string `added`."""
    return StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(added)]
    )


def map_texts(
    texts: DataFrame,
    function: Callable[[pa.Array], Sequence[pa.Array]],
    added: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace `text` with the columns `function` derives from it, in batches of about `batch_bytes`."""
    passthrough_cols = [name for name in texts.columns if name != "text"]
    schema = extend_schema(texts, passthrough_cols, added)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, batch_bytes):
            columns = [
                *(batch[name] for name in passthrough_cols),
                *function(batch["text"]),
            ]
            yield pa.record_batch(columns, schema.names)

    return texts.mapInArrow(process_batches, schema)


def lower_case_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts into a flat array of ASCII-lowercased words and each text's offset into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
