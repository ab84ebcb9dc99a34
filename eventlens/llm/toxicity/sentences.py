"""Derive sentence labels from sentence-level or document-level labels.

All sentences of a clean text are labelled clean. In a toxic text, a sentence is labelled toxic if
it contains a span that is strongly associated with the toxic label; the one with the highest lift
is the sentence's witness. The text's other sentences stay unlabelled. A span's lift is the ratio of
its frequency in toxic texts to its frequency in clean texts.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    least,
    left,
    lit,
    median,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from eventlens.llm.documents import map_texts, select_texts
from eventlens.llm.toxicity.spans import extract_spans
from eventlens.operators.joins import join_skewed
from eventlens.operators.ranking import top_k_per_group
from eventlens.sources.workspace import materialize

SENTENCE_BOUNDARY_PATTERN = r"\n|\x20(?<=\S\S[.!?]\x20)"

# Pseudocount added to each span's clean text count so that rare spans do not get an inflated lift.
CLEAN_PRIOR_COUNT = 2
MIN_STEM_LENGTH = 4
WITNESS_LIFT, COMPANION_LIFT = 16, 24

# Number of MinHash values over three-span shingles. Texts sharing any value are near-duplicates.
MIN_HASHES = 3


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Return `doc_id`, `text` and boolean `toxic` for at most `max_texts` ids, sampled by hash.

    Labels with a null id or value are ignored. An id with conflicting labels is treated as toxic.
    """
    sampled_labels_df = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_texts)
    )
    return select_texts(docs).join(broadcast(sampled_labels_df), "doc_id")


def _split_sentences(labelled_df: DataFrame) -> DataFrame:
    def extract_span_lists(texts: pa.Array) -> list[pa.Array]:
        spans, indices = extract_spans(texts)
        return [pa.ListArray.from_arrays(indices.offsets, spans.take(indices.values))]

    exploded = posexplode(split("text", SENTENCE_BOUNDARY_PATTERN)).alias(
        "sentence", "text"
    )
    sentences_df = select_texts(labelled_df, col("toxic").cast("boolean")).select(
        "doc_id", "toxic", exploded
    )
    return map_texts(sentences_df, extract_span_lists, "spans array<string>")


def _cap_toxic_near_duplicates(
    sentences_df: DataFrame, max_duplicates: int
) -> DataFrame:
    """Keep a toxic text only if it is among the first `max_duplicates` in all its MinHash buckets.

    Otherwise, every word of a text with thousands of duplicates would appear toxic.
    """
    toxic_df = sentences_df.filter("toxic")
    num_shingles = greatest(size("spans") - 2, lit(1))

    def min_hash(seed: int) -> Column:
        def hash_shingle(span: Column, index: Column) -> Column:
            return xxhash64(
                lit(seed), span, get("spans", index + 1), get("spans", index + 2)
            )

        return F.min(
            array_min(transform(F.slice("spans", 1, num_shingles), hash_shingle))
        )

    signature = array(*map(min_hash, range(MIN_HASHES)))
    buckets_df = toxic_df.groupBy("doc_id").agg(explode(signature).alias("bucket"))
    top_k_counts_df = (
        top_k_per_group(buckets_df, ["bucket"], "doc_id", max_duplicates, ())
        .groupBy("doc_id")
        .count()
    )
    retained_ids_df = materialize(
        top_k_counts_df.filter(col("count") == MIN_HASHES).select("doc_id"), "kept"
    )
    return toxic_df.join(retained_ids_df, "doc_id", "semi").unionByName(
        sentences_df.filter(~col("toxic"))
    )


def _lift(toxic_count: Column, clean_count: Column, clean_per_toxic: float) -> Column:
    return toxic_count / (clean_count + CLEAN_PRIOR_COUNT) * clean_per_toxic


def _compute_span_lifts(doc_spans_df: DataFrame, clean_per_toxic: float) -> DataFrame:
    """Return `span`, `clean` (its clean text count) and `lift` for each span found in toxic texts.

    A rare form such as "idiots" takes the highest lift among its stems, capped at its own
    unsmoothed lift.
    """
    toxic, clean = col("toxic"), col("clean")
    counts_df = doc_spans_df.groupBy("span").agg(count_if(toxic), count_if(~toxic))
    terminated_span = concat("span", lit(" "))
    stems = transform(
        sequence(
            least(lit(MIN_STEM_LENGTH), F.length(terminated_span)),
            F.length(terminated_span),
        ),
        lambda length: left(terminated_span, length),
    )
    stems_df = counts_df.toDF("span", "toxic", "clean").withColumn(
        "stem", explode(stems)
    )
    pooled_lift = _lift(F.sum(toxic), F.sum(clean), clean_per_toxic).alias("pooled")
    unsmoothed_lift = try_divide(toxic, clean) * clean_per_toxic
    return (
        join_skewed(
            stems_df.filter(toxic > 0),
            stems_df.groupBy("stem").agg(pooled_lift),
            ["stem"],
        )
        .groupBy("span", "toxic", "clean")
        .agg(least(F.max("pooled"), unsmoothed_lift).alias("lift"))
        .drop("toxic")
    )


def _select_toxic_spans(candidates_df: DataFrame, clean_per_toxic: float) -> DataFrame:
    """Return `span` and `lift` for the spans that mark a sentence as toxic.

    Selects each toxic text's top span by lift, unless the lift is low enough to suggest label noise,
    plus the spans that co-occur with many distinct top spans. Counting distinct top spans rather
    than texts prevents rare words in a duplicated toxic text from being selected.
    """
    top_span = F.max(struct("lift", "span")).alias("strongest")
    top_spans_df = materialize(candidates_df.groupBy("doc_id").agg(top_span), "leaders")
    median_lift = top_spans_df.agg(median("strongest.lift")).first()[0] or 0
    high_lift_df = top_spans_df.select("strongest.*").filter(
        col("lift") >= min(WITNESS_LIFT, median_lift / 2)
    )

    cooccurrence_lift = _lift(
        count_distinct("strongest.span"), col("clean"), clean_per_toxic
    )
    cooccurring_df = (
        candidates_df.join(top_spans_df, "doc_id")
        .groupBy("span", "lift", "clean")
        .agg(cooccurrence_lift.alias("company"))
        .filter(col("company") >= COMPANION_LIFT)
    )
    return high_lift_df.unionByName(cooccurring_df.select("span", "lift")).distinct()


def label_sentences(labelled_df: DataFrame, max_duplicates: int) -> DataFrame:
    """Return one row per labelled sentence, given texts with `doc_id`, `text` and `toxic`.

    The output columns are `toxic` and `spans`: all spans of a clean sentence, or the witness of a
    toxic one. About `max_duplicates` texts are used from each group of exact or near-duplicate
    toxic texts.
    """
    sentences_df = _cap_toxic_near_duplicates(
        materialize(_split_sentences(labelled_df), "sentences"), max_duplicates
    )
    class_counts = dict(
        sentences_df.filter(col("sentence") == 0).groupBy("toxic").count().collect()
    )
    clean_per_toxic = class_counts.get(False, 0) / class_counts.get(True, 1)

    occurrences_df = sentences_df.withColumn("span", explode("spans"))
    doc_spans_df = occurrences_df.select("doc_id", "toxic", "span").distinct()
    candidates_df = join_skewed(
        doc_spans_df.filter("toxic"),
        _compute_span_lifts(doc_spans_df, clean_per_toxic),
        ["span"],
    )
    toxic_spans_df = _select_toxic_spans(
        materialize(candidates_df, "suspects"), clean_per_toxic
    )
    witnesses_df = (
        join_skewed(occurrences_df.filter("toxic"), toxic_spans_df, ["span"])
        .groupBy("doc_id", "sentence", "toxic")
        .agg(array(F.max(struct("lift", "span"))["span"]).alias("spans"))
    )
    return witnesses_df.unionByName(sentences_df.filter(~col("toxic"))).select(
        "toxic", "spans"
    )
