"""Searches by input method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlens.functions.content import KEYBOARD, SEARCH_RULES, is_search_tag
from eventlens.functions.events import has_event_name, all_not_null
from eventlens.functions.numbers import round_metric
from eventlens.operators.baselines import residual_count, share_within_group
from eventlens.operators.ranking import rank_within_group
from eventlens.reports.activity import filter_window_events
from eventlens.vocabulary import SEARCH, UI_OPERATION


def count_searches(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `searches` per platform: tags by `source`, and all search events under a null source."""
    content = col("content")
    is_search_or_tag = (has_event_name(SEARCH) & col("has_event_date")) | is_search_tag(
        content
    )
    events = filter_window_events(activity, SEARCH, UI_OPERATION).filter(
        all_not_null("platform") & is_search_or_tag
    )
    source = SEARCH_RULES.classify(content).alias("source")
    return events.groupBy(*by, "platform", source).agg(
        F.sum("events").alias("searches")
    )


def with_keyboard_remainder(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attribute the searches not accounted for by any tag to keyboard input."""
    return residual_count(counts, [*by, "platform"], "source", "searches", KEYBOARD)


def search_sources(activity: DataFrame) -> DataFrame:
    """Count searches by input method, with each method's share and rank within its platform.

    A platform with more tags than searches has a negative remainder, so its shares are null.
    """
    source_counts = with_keyboard_remainder(count_searches(activity))
    all_non_negative = F.min("searches").over(Window.partitionBy("platform")) >= 0
    share_pct = round_metric(share_within_group("searches", ["platform"]) * 100, 1)
    with_shares = source_counts.withColumn(
        "share_pct", when(all_non_negative, share_pct)
    )
    return rank_within_group(with_shares, ["platform"], "searches", ties=["source"])
