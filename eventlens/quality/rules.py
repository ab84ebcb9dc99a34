"""Audit the manually maintained labelling rules against the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, struct, when

from eventlens.functions.events import all_not_null
from eventlens.functions.numbers import sum_if
from eventlens.functions.params import content
from eventlens.operators.projection import with_column_no_pushdown
from eventlens.operators.rules import RuleMatcher


def audit_content_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the events each rule `matched` and those it `won` as the first match in its rule set.

    `lost_to` is the earlier rule in the same set that wins most of the remaining matches. It helps
    spot short patterns that also match inside ordinary words. `verdict` is `unused` for a rule that
    matches nothing, `shadowed` for one that is never the first match, and `active` otherwise.
    """
    content_events = with_column_no_pushdown(events, "content", content()).filter(
        all_not_null("content")
    )
    matcher = RuleMatcher(rules)
    matched_rule_ids = array(
        *(matcher.matches("content", name)["rule_id"] for name in matcher.rule_sets)
    )
    is_first_match = col("winner") == col("rule_id")
    rule_stats = (
        content_events.groupBy("content")
        .count()
        .select(
            "count",
            explode(matched_rule_ids.cast("array<array<bigint>>")).alias("matches"),
        )
        .select(
            "count",
            explode("matches").alias("rule_id"),
            get("matches", 0).alias("winner"),
        )
        .groupBy("rule_id", "winner")
        .agg(F.sum("count").alias("events"))
        .groupBy("rule_id")
        .agg(
            F.sum("events").alias("matched"),
            sum_if(is_first_match, "events").alias("won"),
            F.min(when(~is_first_match, struct(-col("events"), "winner")))[
                "winner"
            ].alias("lost_to"),
        )
    )
    status = when(col("matched") == 0, "unused").when(col("won") == 0, "shadowed")
    rules_with_stats = rules.join(rule_stats, "rule_id", "left").fillna(
        0, ["matched", "won"]
    )
    return rules_with_stats.withColumn("verdict", status.otherwise("active"))
