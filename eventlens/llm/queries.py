"""Named queries that run the corpus operators over full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from eventlens.llm import settings
from eventlens.llm.dedup.embeddings import embedding_components
from eventlens.llm.dedup.simhash import simhash_components
from eventlens.llm.documents import assign_fold, read_table
from eventlens.llm.ngrams.scoring import score_documents
from eventlens.llm.packing.sequences import pack_pieces
from eventlens.llm.pii import detect_pii
from eventlens.llm.quality.rules import assess_quality
from eventlens.llm.tokens.counting import count_tokens
from eventlens.llm.tokens.encoding import encode_documents

BASE_KINDS = ("email", "ip", "card", "phone")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its component and its keep flag."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), settings.COSINE_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout's labels."""
    model = settings.toxicity_model(spark, data_dir)
    return model.score(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        settings.is_held_out().alias("held_out"),
        "score",
        (col("score") >= settings.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    docs = read_table(spark, data_dir, "documents")
    components_df = simhash_components(
        docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences and its checksum."""
    return pack_pieces(
        settings.build_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signal counts, its quality probability and whether it is kept."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = assess_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(
        docs, training=assign_fold(10) != 0, deleted=assign_fold(10) == 1
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), settings.load_tokenizer()
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > settings.TOKEN_LIMIT)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of their decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, settings.load_tokenizer(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
