"""Group the spelling variants of banner topics into campaigns.

The banner report groups by exact topic, so one campaign's clicks are split across variants in case,
character width and whitespace, one-off suffixes such as "#4711" or "?from=mail", and truncation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    left,
    length,
    lit,
    octet_length,
    pandas_udf,
    regexp_extract,
    regexp_instr,
    regexp_replace,
    struct,
)

from eventlens.functions.events import sum_columns
from eventlens.operators.joins import join_skewed
from eventlens.reports.activity import build_activity
from eventlens.reports.banners import banner_clicks, with_topic
from eventlens.sources.workspace import materialize

AFTER_MARKER_PATTERN = r"(?s)anner@\{?(.*)"
CLOSING_BRACE_PATTERN = r"\}\s*\z"
VOLATILE_SUFFIX_PATTERN = r"(?s)(?<=.)(#[0-9]*|\?\w+=.*)\z"
OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|\s+\z"


def _extract_campaign_name(content: Column) -> Column:
    name = regexp_extract(content, AFTER_MARKER_PATTERN, 1)
    for pattern in (
        CLOSING_BRACE_PATTERN,
        VOLATILE_SUFFIX_PATTERN,
        OUTER_WHITESPACE_PATTERN,
    ):
        name = regexp_replace(name, pattern, "")
    return name


def _normalize_name(name: Column) -> Column:
    """Normalize case, width and Unicode form. Uses a pandas UDF as Spark has no built-in for this."""
    normalize_udf = pandas_udf(
        lambda names: names.str.normalize("NFKC").str.casefold(), "string"
    )
    return regexp_replace(normalize_udf(name), r"[\s_]+", " ")


def _most_clicked(column: str) -> Column:
    return F.min(struct(-col("clicks"), column))[column].alias(column)


def _resolve_truncated_keys(keys: DataFrame, min_prefix_bytes: int) -> DataFrame:
    """Map each truncated `key` to the most clicked complete key (`whole`) that starts with it.

    A key is truncated if it never appears with a closing brace. Complete keys are exploded into
    prefixes of only the lengths that truncated keys have, which makes the match an equi-join.
    """
    truncated_keys = keys.where(
        ~col("closed") & (octet_length("key") >= min_prefix_bytes)
    ).select("key")
    prefix_lengths = truncated_keys.agg(collect_set(length("key"))).scalar()
    return (
        keys.where("closed")
        .select(col("key").alias("whole"), "clicks", prefix_lengths.alias("lengths"))
        .withColumn(
            "length", explode(F.filter("lengths", lambda n: n < length("whole")))
        )
        .withColumn("key", left("whole", "length"))
        .groupBy("key")
        .agg(_most_clicked("whole"))
        .join(truncated_keys, "key", "semi")
    )


def group_banner_topics(events: DataFrame, min_prefix_bytes: int = 3) -> DataFrame:
    """Return one row per topic, as spelled in the banner report, with the campaign it belongs to.

    `campaign` is the campaign's most clicked cleaned name; it is "null" for malformed variants of
    "no topic". `campaign_clicks` and `spellings` are totals over the campaign's topics.

    A truncated name is matched to a campaign only if it has at least `min_prefix_bytes` bytes in
    UTF-8. The default requires three Latin letters or one Chinese character, which carry about the
    same amount of information.
    """
    content = col("content")
    content_counts = (
        with_topic(banner_clicks(build_activity(events)))
        .groupBy("content", "topic")
        .count()
    )
    variants = content_counts.select(
        "topic",
        _extract_campaign_name(content).alias("name"),
        (regexp_instr(content, lit(CLOSING_BRACE_PATTERN)) > 0).alias("closed"),
        col("count").alias("clicks"),
    )
    variants = materialize(
        variants.withColumn("key", _normalize_name(col("name"))), "spellings"
    )

    keys = variants.groupBy("key").agg(
        *sum_columns("clicks"), bool_or("closed").alias("closed")
    )
    names = variants.groupBy("key", "name").agg(*sum_columns("clicks"))
    names = names.groupBy("key").agg(_most_clicked("name"))
    topics = materialize(
        join_skewed(
            variants, _resolve_truncated_keys(keys, min_prefix_bytes), ["key"], "left"
        )
        .groupBy("topic", coalesce("whole", "key").alias("key"))
        .agg(*sum_columns("clicks"))
        .groupBy("topic")
        .agg(_most_clicked("key"), *sum_columns("clicks")),
        "topics",
    )
    campaigns = topics.groupBy("key").agg(
        F.sum("clicks").alias("campaign_clicks"), count("*").alias("spellings")
    )
    return join_skewed(topics, campaigns.join(names, "key"), ["key"]).select(
        "topic", col("name").alias("campaign"), "clicks", "campaign_clicks", "spellings"
    )
