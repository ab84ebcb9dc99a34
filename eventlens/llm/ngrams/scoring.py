"""Score a corpus with a deleted-interpolation n-gram model trained on a subset of it."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from eventlens.llm.documents import extend_schema, select_texts
from eventlens.llm.ngrams import mixture
from eventlens.llm.ngrams.blocks import Block, DocumentRole, to_blocks
from eventlens.llm.ngrams.counts import counts_by_token, look_up_counts
from eventlens.sources.workspace import materialize, releasing_shuffles

SHARD_TOKENS = 500_000
MAX_ORDER = 4

# Pseudocount added to every count in the unigram baseline.
ADDITIVE_SMOOTHING = 0.1


@dataclass(frozen=True)
class _CountSource:
    """A response column of n-gram counts, with size statistics for the documents it covers."""

    column: str
    docs: int
    tokens: int
    vocabulary: int

    def estimates(
        self, block: Block, responses: pa.Table, order: int
    ) -> mixture.ComponentEstimates:
        num_tokens = len(block.tokens.values)
        buckets = np.zeros(num_tokens, np.int64)
        probabilities = np.empty((order + 1, num_tokens))
        probabilities[0] = 1 / (self.vocabulary + 1)
        context_counts = np.full(num_tokens, self.tokens)
        for n in range(1, order + 1):
            counts = counts_by_token(block, responses, n, self.column)
            probabilities[n] = counts / np.maximum(context_counts, 1)
            digit = (
                mixture.bucket_digit(context_counts) if n > 1 else context_counts > 0
            )
            buckets = buckets * mixture.BUCKET_RADIX + digit
            # Every non-final n-gram is followed by a token, so its count is also its context count.
            context_counts = block.before(counts, self.docs)
        return mixture.ComponentEstimates(buckets, probabilities)


def _cogroup_with_responses(
    blocks: DataFrame, responses: DataFrame
) -> PandasCogroupedOps:
    return blocks.groupBy("block").cogroup(responses.groupBy("block"))


def _fit_weights(
    blocks: DataFrame, responses: DataFrame, retained_source: _CountSource, order: int
) -> np.ndarray:
    """Fit the mixture weights under which the retained counts best predict the deleted documents."""
    component_cols = [f"component_{index}" for index in range(order + 1)]

    def aggregate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        estimates = retained_source.estimates(Block.unpack(block), responses, order)
        cells, sizes, aggregated = mixture.aggregate_estimates(estimates)
        columns = [cells, aggregated.buckets, sizes, *aggregated.probabilities]
        return pa.table(columns, ["cell", "bucket", "size", *component_cols])

    schema = ", ".join(
        ["cell long, bucket long, size long", *(f"{c} double" for c in component_cols)]
    )
    deleted_blocks = blocks.where(col("role") == DocumentRole.DELETED.value).drop(
        "doc_ids"
    )
    summary = (
        _cogroup_with_responses(
            deleted_blocks, responses.where(length("retained") > 0).drop("counts")
        )
        .applyInArrow(aggregate_block, schema)
        .groupBy("cell", "bucket")
        .sum("size", *component_cols)
    )
    _, buckets, sizes, *sums = (
        column.to_numpy() for column in summary.toArrow().sort_by("cell")
    )
    return mixture.fit_weights(
        mixture.ComponentEstimates(buckets, np.array(sums)), sizes
    )


def score_documents(
    docs: DataFrame,
    training: Column,
    deleted: Column,
    order: int = 3,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows where `training` is true and score all rows.

    Training rows where `deleted` is also true are excluded from the counts while the mixture
    weights are fitted to them, then included for scoring. N-grams are not pruned, and the counts
    stay distributed across shards of at most about `shard_tokens` entries.

    Returns `doc_id`, `held_out` (not a training row), `n_tokens` (words plus the end token),
    `n_known` (tokens seen in training), `train_tokens`, and two log10 probabilities of the text:
    `base_score` from a unigram model with add-0.1 smoothing, and `score` from the interpolated
    model. All out-of-vocabulary words share one extra vocabulary entry.

    Null or empty text contains only the end token. Null conditions are treated as false. Rows with
    null or duplicate ids are counted and scored normally. With no training rows, all scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    role = when(training & deleted, DocumentRole.DELETED.value).when(
        training, DocumentRole.RETAINED.value
    )
    texts = select_texts(docs, role.otherwise(DocumentRole.UNSEEN.value).alias("role"))
    blocks = materialize(to_blocks(texts), "blocks")
    role_totals = np.zeros((len(DocumentRole), 2), np.int64)
    for role_id, *totals in blocks.groupBy("role").sum("n_docs", "n_tokens").collect():
        role_totals[role_id] = totals
    num_shards = int(role_totals[:, 1].sum()) // shard_tokens + 1

    with releasing_shuffles(docs.sparkSession):
        orders = range(order, 0, -1)
        responses_by_order = [
            materialize(look_up_counts(blocks, n, num_shards), "counts") for n in orders
        ]
        responses = reduce(DataFrame.unionByName, responses_by_order)
        vocab_size = responses_by_order[-1].agg(F.sum("distinct")).first()[0] or 0
        retained_source = _CountSource(
            "retained", *role_totals[DocumentRole.RETAINED].tolist(), vocab_size
        )
        weights = _fit_weights(blocks, responses, retained_source, order)
    train_source = _CountSource(
        "counts",
        *(
            role_totals[DocumentRole.RETAINED] + role_totals[DocumentRole.DELETED]
        ).tolist(),
        vocab_size,
    )

    def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block.unpack(row)
        estimates = train_source.estimates(block, responses, order)
        unigram_counts = np.rint(estimates.probabilities[1] * train_source.tokens)
        smoothed_probs = (unigram_counts + ADDITIVE_SMOOTHING) / (
            train_source.tokens + ADDITIVE_SMOOTHING * (vocab_size + 1)
        )
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "held_out": np.full(
                    len(block.tokens), row["role"][0].as_py() == DocumentRole.UNSEEN
                ),
                "n_tokens": block.tokens.lengths,
                "n_known": block.totals((unigram_counts > 0).astype(np.int64)),
                "train_tokens": np.full(len(block.tokens), train_source.tokens),
                "base_score": block.totals(np.log10(smoothed_probs)),
                "score": block.totals(np.log10(mixture.mix(estimates, weights))),
            }
        )

    extra_fields = "held_out boolean, n_tokens long, n_known long, train_tokens long"
    schema = extend_schema(
        texts, ["doc_id"], f"{extra_fields}, base_score double, score double"
    )
    return _cogroup_with_responses(blocks, responses.drop("retained")).applyInArrow(
        score_block, schema
    )
