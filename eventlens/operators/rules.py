"""Label text using ordered rule sets stored in a table."""

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    contains,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

UNMATCHED_LABEL = "Others"

# Rules are maintained by hand and embedded in every query plan, so larger tables are rejected.
MAX_RULES = 100_000

RULE_LIST_TYPE = "array<struct<rule_id: bigint, needle: string, label: string>>"


class RuleMatcher:
    """Match text against a `content_rules` table. The lowest matching `rule_id` takes precedence.

    Each rule set is embedded in the query plan as a single array, so batch jobs, streams and audits
    use the same matching logic, in the JVM and without a join, regardless of the number of rules.
    """

    def __init__(self, rules: DataFrame) -> None:
        rows = rules.orderBy("rule_set", "rule_id").limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"there are more than {MAX_RULES} content rules")
        self._lists: dict[str, list[dict]] = {}
        for row in rows:
            rule = {"rule_id": row.rule_id, "needle": row.needle, "label": row.label}
            self._lists.setdefault(row.rule_set, []).append(rule)

    @property
    def rule_sets(self) -> list[str]:
        """The names of the rule sets."""
        return list(self._lists)

    def _as_json(self, rule_set: str) -> str:
        return json.dumps(self._lists.get(rule_set, []))

    def version(self, rule_set: str) -> str:
        """Return a content hash that changes whenever the rule set changes."""
        return hashlib.sha256(self._as_json(rule_set).encode()).hexdigest()

    def matches(self, text_col: str, rule_set: str) -> Column:
        """Return the rules whose `needle` is a substring of `text_col`, in `rule_id` order."""
        rules = from_json(lit(self._as_json(rule_set)), RULE_LIST_TYPE)
        return F.filter(rules, lambda rule: contains(text_col, rule["needle"]))

    def _label(self, text_col: str, rule_set: str) -> Column:
        first_label = get(self.matches(text_col, rule_set), 0)["label"]
        return when(isnotnull(text_col), coalesce(first_label, lit(UNMATCHED_LABEL)))

    def label(self, df: DataFrame, text_col: str, rule_set: str) -> DataFrame:
        """Add a column, named after the rule set, with the label for `text_col`."""
        return df.withColumn(rule_set, self._label(text_col, rule_set))

    def label_under_every_set(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode rows with non-null text to one per rule set, adding `rule_set` and `label`."""
        label_structs = [
            struct(lit(name), self._label(text_col, name)) for name in self.rule_sets
        ]
        label_array = array(*label_structs).cast(
            "array<struct<rule_set: string, label: string>>"
        )
        return df.filter(isnotnull(text_col)).select("*", inline(label_array))
