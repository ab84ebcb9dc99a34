"""Exports for tools outside Spark."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from eventlens.concurrency import run_concurrently
from eventlens.operators.rules import RuleMatcher
from eventlens.reports.activity import build_activity
from eventlens.reports.banners import (
    banner_clicks,
    count_topic_store_clicks,
    with_colour,
)
from eventlens.sources.sinks import FORMAT_OPTIONS, write_table
from eventlens.sources.tables import DataFolder
from eventlens.sources.workspace import materialize


def export_table(
    df: DataFrame, root: str, name: str, formats: Sequence[str] = tuple(FORMAT_OPTIONS)
) -> DataFrame:
    """Materialize `df` once, overwrite `<name>_<format>` for each format, and read them all back."""
    df = materialize(df, name)

    def export_format(file_format: str) -> DataFrame:
        stored = write_table(df, root, f"{name}_{file_format}", file_format=file_format)
        return stored.select(lit(file_format).alias("format"), "*")

    return reduce(
        DataFrame.unionByName, run_concurrently(df.sparkSession, export_format, formats)
    )


def export_banner_clicks(data: DataFolder, root: str) -> DataFrame:
    """Export click counts for every topic and store in the log, not just the top-ranked ones."""
    click_counts = count_topic_store_clicks(
        banner_clicks(build_activity(data.events())), RuleMatcher(data.content_rules())
    )
    return export_table(
        with_colour(click_counts, data.store_styles()), root, "banner_clicks"
    )
