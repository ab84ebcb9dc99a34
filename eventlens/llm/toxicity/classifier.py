"""A subsequence-kernel support vector machine (SVM), approximated with Nyström landmarks.

A sentence's toxicity is the maximum over its spans, and a text's is the maximum over its sentences.
Training therefore follows Andrews et al., "Support Vector Machines for Multiple-Instance Learning"
(2002): the witness span of each toxic sentence must lie on one side of the margin, and every span
of every clean sentence on the other. Spark mines the clean sentences for hard negatives (spans that
violate the margin); only those, the witnesses and the most frequent spans are collected to the
driver for the solver.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, col, count, desc, explode

from eventlens.llm.documents import map_texts, select_texts
from eventlens.llm.ragged import Ragged
from eventlens.llm.toxicity.kernel import SubsequenceKernel
from eventlens.llm.toxicity.sentences import label_sentences, sample_labelled_texts
from eventlens.llm.toxicity.spans import extract_spans
from eventlens.sources.workspace import ScratchTable, releasing_shuffles

# Slope of the sigmoid that converts margins to scores. Margins of -1 and 1 score 0.02 and 0.98.
SCORE_SLOPE = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    `max_texts` caps the number of labelled training texts, and `max_alike` caps the near-duplicates
    of any one toxic text among them. The solver receives at most `witnesses` toxic spans, plus up
    to `spans_per_search` clean spans for the initial fit and for each of at most `searches` rounds
    of hard negative mining. `penalty` is the cost of a margin violation.
    """

    max_texts: int = 20_000
    max_alike: int = 8
    decay: float = 0.7
    landmarks: int = 512
    penalty: float = 10.0
    witnesses: int = 2000
    spans_per_search: int = 1000
    searches: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A span's margin is the bias plus a weighted sum of its landmark kernel values."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    @cached_property
    def _table(self) -> np.ndarray:
        return self.kernel.combine(self.landmarks, self.coefficients)

    def margins(self, spans: pa.Array) -> np.ndarray:
        """Return the margin of each span. The cost is independent of the number of landmarks."""
        return self.kernel.apply(spans, self._table) + self.bias

    def with_margins(self, spans_df: DataFrame) -> DataFrame:
        """Add a `margin` column computed from the `span` column."""
        texts_df = spans_df.withColumn("text", col("span"))
        return map_texts(
            texts_df, lambda batch: [pa.array(self.margins(batch))], "margin double"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for every row, without a shuffle.

        The score is the maximum over the text's spans, so longer texts do not dilute an insult. A
        text without letters or digits scores 0. Rows with null or duplicate ids are scored normally.
        """

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            spans, indices = extract_spans(texts)
            span_scores = (1 + np.tanh(SCORE_SLOPE * self.margins(spans) / 2)) / 2
            max_scores = Ragged(span_scores[indices.values], indices.offsets).reduce(
                np.maximum, 0
            )
            return [pa.array(max_scores)]

        return map_texts(select_texts(docs), score_batch, "score double")


def _fit_squared_hinge_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using damped Newton steps and return its weights."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(0, 1 - labels * (features @ weights)) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        weighted_active = features.T * (costs * (labels * (features @ weights) < 1))
        target = np.linalg.solve(
            np.eye(len(weights)) + weighted_active @ features, weighted_active @ labels
        )
        candidate = min(
            (weights + (target - weights) / 2**n for n in range(12)), key=objective
        )
        if objective(candidate) >= objective(weights) * (1 - 1e-9):
            return weights
        weights = candidate


def _fit_span_model(
    toxic_spans: pa.Table, clean_spans: pa.Table, config: TrainingConfig
) -> ToxicityModel:
    """Fit a model to the spans. Landmarks are the first rows of each table, at most half toxic."""
    kernel = SubsequenceKernel(config.decay)
    examples = pa.concat_tables([toxic_spans, clean_spans])
    landmark_rows = pa.concat_tables(
        [toxic_spans[: config.landmarks // 2], clean_spans]
    )[: config.landmarks]
    landmarks = landmark_rows["span"].combine_chunks()

    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = kernel.matrix(examples["span"].combine_chunks(), landmarks) @ whitening
    labels = np.repeat([1.0, -1.0], [len(toxic_spans), len(clean_spans)])
    # Weight each span by the log of its sentence count so that words like "the" do not dominate.
    costs = config.penalty * (1 + np.log2(examples["sentences"].to_numpy()))
    *weights, bias = _fit_squared_hinge_svm(
        np.column_stack([features, np.ones(len(labels))]), labels, costs
    )
    return ToxicityModel(kernel, landmarks, whitening @ weights, float(bias))


def _collect_top_spans(spans_df: DataFrame, by: str, limit: int) -> pa.Table:
    return (
        spans_df.orderBy(desc(by), "span")
        .limit(limit)
        .select("span", "sentences")
        .toArrow()
    )


def fit_sentence_classifier(
    sentences_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the output of `label_sentences`.

    If either class is missing, the returned model classifies every text as clean.
    """
    occurrences_df = sentences_df.select(
        "toxic", explode(array_distinct("spans")).alias("span")
    )
    counts_df = occurrences_df.groupBy("span").agg(F.max("toxic"), count("*"))
    with ScratchTable(
        counts_df.toDF("span", "toxic", "sentences"), "spans"
    ) as spans_df:
        clean_df = spans_df.filter(~col("toxic"))
        toxic_spans = _collect_top_spans(
            spans_df.filter("toxic"), "sentences", config.witnesses
        )
        clean_spans = _collect_top_spans(clean_df, "sentences", config.spans_per_search)
        if not (len(toxic_spans) and len(clean_spans)):
            empty_landmarks = pa.array([], pa.string())
            return ToxicityModel(
                SubsequenceKernel(config.decay), empty_landmarks, np.empty(0), -1.0
            )

        frequent_negatives, hard_negatives = clean_spans, clean_spans[:0]
        model = _fit_span_model(toxic_spans, clean_spans, config)
        for _ in range(config.searches):
            seen_df = broadcast(spans_df.sparkSession.createDataFrame(clean_spans))
            violations_df = model.with_margins(clean_df).filter(col("margin") > -1)
            mined = _collect_top_spans(
                violations_df.join(seen_df, "span", "anti"),
                "margin",
                config.spans_per_search,
            )
            if not len(mined):
                break
            hard_negatives = pa.concat_tables(
                [hard_negatives, mined.cast(hard_negatives.schema)]
            )
            clean_spans = pa.concat_tables([hard_negatives, frequent_negatives])
            model = _fit_span_model(toxic_spans, clean_spans, config)
    return model


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents or sentences listed in `labels` (`doc_id`, `toxic`).

    Features come from the text only; ids are used to join the labels and to draw the sample.
    """
    with releasing_shuffles(docs.sparkSession):
        sample_df = sample_labelled_texts(docs, labels, config.max_texts)
        return fit_sentence_classifier(
            label_sentences(sample_df, config.max_alike), config
        )
