"""Weakly supervised quality filtering: rules vote or abstain, and a label model combines them."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from eventlens.llm.quality.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from eventlens.llm.quality.signals import text_signals
from eventlens.sources.workspace import materialize

# Ratios are unreliable for texts with fewer words than this, so every rule abstains.
MIN_WORDS_TO_VOTE = 20


@dataclass(frozen=True)
class Rule:
    """A labeling function: a SQL metric over the `text_signals` columns and two inclusive ranges.

    The rule votes GOOD if `measure` is within `good` and BAD if it is outside `tolerable`. It
    abstains otherwise, including when the metric is null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return the rule's vote: 1 for good, -1 for bad, 0 to abstain."""
        value = expr(self.measure)
        return (
            when(col("n_words") < MIN_WORDS_TO_VOTE, ABSTAIN)
            .when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols / n_words", (0, 0.02), (0, 0.1)),
    Rule("non_letters", "n_non_letters / word_chars", (0, 0.1), (0, 0.25)),
    Rule("letterless_words", "n_letterless_words / n_words", (0, 0.1), (0, 0.2)),
    Rule("word_length", "word_chars / n_words", (4, 7), (3, 10)),
    Rule("capitals", "n_capitals / word_chars", (0, 0.1), (0, 0.4)),
    Rule("mark_runs", "n_mark_runs / n_words", (0, 0.02), (0, 0.2)),
    Rule("duplicate_lines", "n_dup_lines / n_lines", (0, 0.1), (0, 0.5)),
    Rule("repeated_words", "n_repeat_words / n_words", (0, 0.2), (0, 0.5)),
    Rule("vocabulary", "n_distinct_words / sqrt(n_words)", (5, inf), (2.5, inf)),
    Rule("finished_lines", "n_finished_lines / n_lines", (0.9, inf), (0.3, inf)),
    Rule("sentence_ends", "n_sentence_ends / n_words", (0.025, 0.2), (0.01, 0.4)),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Return each row's `text_signals` plus `votes`, `quality`, `base_failed` and `kept`.

    `quality` is the probability that a text is good under a label model fitted to the votes on all
    rows, so a text can fail a rule and still be kept. `kept` is true if `quality` is at least
    `threshold` and the text is not `base_failed`: shorter than `min_words`, or with more than
    `max_repeated_percent` of its words in repeated trigrams. The texts are scanned once, and no
    Python runs on the executors.

    Null and empty texts have no words and are not kept. Rows with a null or duplicate id are scored
    like any other, and each contributes to the fit.
    """
    signals_df = materialize(text_signals(docs), "signals")
    votes_df = signals_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    quality = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeated_percent * n_words
    )
    scored_df = votes_df.withColumns({"quality": quality, "base_failed": base_failed})
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )
