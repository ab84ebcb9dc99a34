"""User paths through the app, modelled as first-order Markov chains."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    struct,
    try_subtract,
    when,
)

from eventlens.functions.dates import MINUTE, REPORT_ZONE, SECOND, event_day
from eventlens.functions.events import has_event_name, all_not_null
from eventlens.functions.numbers import zero_if_null, sum_if
from eventlens.functions.params import content, search_term
from eventlens.operators.baselines import share_within_group
from eventlens.operators.joins import join_skewed
from eventlens.operators.projection import with_column_no_pushdown
from eventlens.operators.timeline import with_next_row
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import (
    HOME_CLICKS,
    PURCHASE,
    SEARCH,
    TIMESTAMP_COL,
    USER_COL,
    VIEW_ITEM,
)

# Inactivity timeout: a longer gap between events counts as an exit.
VISIT_GAP = 30 * MINUTE

# Attribution window: events later than this after a search do not count as its outcome.
SEARCH_GAP = 5 * MINUTE

# Checkpoint interval for value iteration, which keeps query plans short and recovery cheap.
STEPS_PER_CHECKPOINT = 4

CHANNELS = (*HOME_CLICKS, SEARCH)


def _build_transitions(
    events: DataFrame, state_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Return each distinct (user, timestamp, state), with the `next` one if within `max_gap`."""
    transitions = with_next_row(
        events.filter(all_not_null(USER_COL, TIMESTAMP_COL, "event_name")),
        [USER_COL],
        TIMESTAMP_COL,
        state_cols,
    )
    within_gap = try_subtract(col("next")[TIMESTAMP_COL], TIMESTAMP_COL) <= max_gap
    return transitions.withColumn("next", when(within_gap, col("next")))


def event_transitions(events: DataFrame, max_gap: int = VISIT_GAP) -> DataFrame:
    """Compute the count, share and mean delay of each transition; a null `to_event` is an exit."""
    delay_seconds = (col("next")[TIMESTAMP_COL] - col(TIMESTAMP_COL)) / SECOND
    edge_cols = [
        col("event_name").alias("from_event"),
        col("next.event_name").alias("to_event"),
    ]
    share = share_within_group("transitions", ["from_event"]).alias("share")
    return (
        _build_transitions(events, ["event_name"], max_gap)
        .groupBy(*edge_cols)
        .agg(
            F.count("*").alias("transitions"), avg(delay_seconds).alias("mean_seconds")
        )
        .select("from_event", "to_event", "transitions", share, "mean_seconds")
    )


def search_term_outcomes(events: DataFrame, max_gap: int = SEARCH_GAP) -> DataFrame:
    """Count the searches per term that end in an item view, a refinement or abandonment.

    `usual_refinement` is the different term that most often follows, a candidate synonym. Duplicate
    rows are counted once. Searches followed by the same term fall into none of the three outcomes.
    """
    term = when(has_event_name(SEARCH), search_term())
    relevant_events = with_column_no_pushdown(
        events.filter(has_event_name(SEARCH, VIEW_ITEM)), "term", term
    )
    relevant_events = relevant_events.filter(
        has_event_name(VIEW_ITEM) | (col("term") != "")
    )
    refinement = nullif("next.term", "term").alias("refinement")
    outcome_counts = (
        _build_transitions(relevant_events, ["event_name", "term"], max_gap)
        .filter(has_event_name(SEARCH))
        .groupBy("term", col("next.event_name").alias("step"), refinement)
        .count()
    )
    top_refinement = F.min(
        when(all_not_null("refinement"), struct(-col("count"), "refinement"))
    )
    return outcome_counts.groupBy("term").agg(
        F.sum("count").alias("searches"),
        sum_if(col("step") == VIEW_ITEM, "count").alias("viewed"),
        sum_if(all_not_null("refinement"), "count").alias("refined"),
        sum_if(isnull("step"), "count").alias("abandoned"),
        top_refinement["refinement"].alias("usual_refinement"),
    )


def purchase_reach_probability(
    events: DataFrame, max_steps: int = 10, max_gap: int = VISIT_GAP
) -> DataFrame:
    """Compute the probability of a purchase within `max_steps` from each (event name, content).

    The number of states grows with the distinct content values, so the chain stays in a DataFrame
    and each step of the value iteration is a join and an aggregation.
    """
    state_cols = ["event_name", "content"]
    transitions = _build_transitions(
        events.withColumn("content", content()), state_cols, max_gap
    )
    successor = when(all_not_null("next"), col("next").dropFields(TIMESTAMP_COL))
    edge_cols = [struct(*state_cols).alias("state"), successor.alias("successor")]
    edges = materialize(transitions.groupBy(*edge_cols).count(), "transitions")

    is_purchase = col("state.event_name") == PURCHASE
    expected_value = F.sum(col("count") * zero_if_null("probability")) / F.sum("count")

    def update_state_values(edges_with_values: DataFrame) -> DataFrame:
        return edges_with_values.groupBy("state").agg(
            F.sum("count").alias("occurrences"),
            when(is_purchase, 1.0).otherwise(expected_value).alias("probability"),
        )

    state_values = update_state_values(edges.withColumn("probability", lit(0.0)))
    for step in range(1, max_steps + 1):
        successor_values = state_values.select(
            col("state").alias("successor"), "probability"
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            successor_values = materialize(successor_values, "state-values")
        state_values = update_state_values(
            join_skewed(edges, successor_values, ["successor"], "left")
        )
    return state_values.select("state.*", "occurrences", "probability")


def _count_transitions(
    events: DataFrame, channels: Sequence[str], zone: str
) -> np.ndarray:
    """Build the transition count matrix of the users' daily paths.

    Rows are the channels followed by the start state; columns are the channels, purchase and exit.
    Timestamp ties are broken by the order of `channels`, with purchases last.
    """
    start_idx = purchase_idx = len(channels)
    exit_idx = purchase_idx + 1
    keys = [USER_COL, "date"]
    step = array_position(lit([*channels, PURCHASE]), col("event_name")) - 1
    path_events = events.filter(
        has_event_name(*channels, PURCHASE) & all_not_null(USER_COL, TIMESTAMP_COL)
    )
    path_events = path_events.withColumns({"date": event_day(zone), "step": step})
    first_orders = (
        path_events.filter(has_event_name(PURCHASE))
        .groupBy(*keys)
        .agg(F.min(TIMESTAMP_COL).alias("bought"))
    )
    transitions = (
        join_skewed(
            with_next_row(path_events, keys, TIMESTAMP_COL, ["step"]),
            first_orders,
            keys,
            "left",
        )
        .filter(isnull("bought") | (col(TIMESTAMP_COL) <= col("bought")))
        .groupBy("step", coalesce("next.step", lit(exit_idx)))
        .count()
    )
    counts = np.zeros((start_idx + 1, exit_idx + 1), dtype=np.int64)
    for source, target, count in transitions.collect():
        counts[source, target] = count
    # The last row currently holds the purchases. Replace it with the number of paths that start
    # in each state: outgoing minus incoming transitions.
    start_counts = counts.sum(axis=1) - counts[:start_idx, :exit_idx].sum(axis=0)
    counts[start_idx] = [*start_counts, 0]
    return counts


def _conversion_probability(
    counts: np.ndarray, removed_channel: int | None = None
) -> float:
    """Return the probability of eventually reaching a purchase from the start state.

    Transitions into `removed_channel`, if given, are treated as exits.
    """
    start_idx = purchase_idx = len(counts) - 1
    transition_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    active_channels = [
        channel for channel in range(start_idx) if channel != removed_channel
    ]
    transient_probs = transition_probs[np.ix_(active_channels, active_channels)]
    absorption_probs = np.linalg.solve(
        np.eye(len(active_channels)) - transient_probs,
        transition_probs[active_channels, purchase_idx],
    )
    return float(
        transition_probs[start_idx, purchase_idx]
        + transition_probs[start_idx, active_channels] @ absorption_probs
    )


def placement_removal_effect(
    events: DataFrame, channels: Sequence[str] = CHANNELS, zone: str = REPORT_ZONE
) -> DataFrame:
    """Attribute conversions to channels in proportion to their Markov removal effect.

    A path is a user's channel events on one local day, up to their first purchase. Spark counts
    the transitions; the chain has one state per channel and is solved directly on the driver.
    """
    channels = sorted(channels)
    counts = _count_transitions(events, channels, zone)
    conversions = int(counts[:, len(channels)].sum())
    baseline_prob = _conversion_probability(counts)
    removal_effects = [
        (
            1 - _conversion_probability(counts, removed_channel) / baseline_prob
            if baseline_prob
            else None
        )
        for removed_channel in range(len(channels))
    ]
    total_effect = sum(removal_effects) if baseline_prob else 0
    credited_conversions = [
        conversions * effect / total_effect if total_effect else None
        for effect in removal_effects
    ]
    columns = {
        "channel": pa.array(channels),
        "touches": pa.array(counts[:-1].sum(axis=1)),
        "removal_effect": pa.array(removal_effects, pa.float64()),
        "credited_conversions": pa.array(credited_conversions, pa.float64()),
    }
    return events.sparkSession.createDataFrame(pa.table(columns))
