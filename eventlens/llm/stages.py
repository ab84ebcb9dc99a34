"""Corpus pipeline stages. Each takes a Spark session, the documents and a data directory.

Every stage except `pack` returns rows of its input and preserves all columns, regardless of name.
Rows are keyed by id and text hash, so rows with a null or duplicate id are each evaluated on their
own text. A stage that filters rows shuffles the texts at most once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, xxhash64

from eventlens.llm import settings
from eventlens.llm.dedup.simhash import simhash_components
from eventlens.llm.packing.sequences import pack_pieces
from eventlens.llm.pii import mask_spans, find_pii_spans
from eventlens.llm.quality.rules import assess_quality
from eventlens.sources import files
from eventlens.sources.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _row_key() -> Column:
    """Build a composite key of id and text hash that sorts by id, nulls last."""
    is_null_id = col("doc_id").isNull().alias("no_id")
    return struct(is_null_id, "doc_id", xxhash64("text").alias("text_hash"))


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key().alias("doc_id"), "text")


def _keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key().alias("key"), struct("*").alias("row"))


def _drop_rejected(keyed_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on the rejected keys, materialized first so Spark can broadcast them if small."""
    return keyed_df.join(
        materialize(rejected_df.select("doc_id").toDF("key"), "rejected"), "key", "anti"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality rows, including null and empty texts. Duplicate rows get the same result."""
    rejected_df = assess_quality(_keyed_texts(docs)).filter(~col("kept"))
    return _drop_rejected(_keyed_rows(docs), rejected_df).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows scoring 0.3 or higher under a model trained on the labeled documents in `data_dir`.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    scores_df = settings.toxicity_model(spark, data_dir).score(_keyed_texts(docs))
    rejected_df = scores_df.filter(col("score") >= settings.TOXICITY_THRESHOLD)
    return _drop_rejected(_keyed_rows(docs), rejected_df).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each cluster of near-duplicates.

    Texts with no words form one cluster. Among rows with the same id and text, an arbitrary one is
    kept.
    """
    texts_df = _keyed_texts(docs)
    components_df = simhash_components(
        texts_df, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )
    rejected_df = components_df.filter(col("doc_id") != col("component_id"))
    return _drop_rejected(
        _keyed_rows(docs).dropDuplicates(["key"]), rejected_df
    ).select("row.*")


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and set `n_chars` to the length of the masked text.

    Null texts and texts without PII are unchanged.
    """
    masked_df = docs.withColumn(
        "text", mask_spans(col("text"), find_pii_spans(col("text")))
    )
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each piece with its position and token ids.

    A null or empty text yields only the end token. Duplicate rows are each packed.
    """
    packed_df = pack_pieces(settings.build_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, output_dir: str
) -> DataFrame:
    """Run the stages in order, checkpointing each result to `<output_dir>/<number>_<name>`.

    Stages with a complete checkpoint are skipped, so an interrupted run can resume. Use a new
    `output_dir` for new input.
    """
    spark = docs.sparkSession
    for number, (name, stage) in enumerate(stages, start=1):
        path = files.join(output_dir, f"{number}_{name}")
        if not files.exists(spark, path):
            staging_path = files.join(
                files.TempFolder(spark, output_dir, "_unfinished").path, name
            )
            stage(spark, docs, data_dir).write.parquet(staging_path)
            files.rename(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs
