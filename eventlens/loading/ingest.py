"""Load JSON exports into an event table and quarantine the lines that fail validation."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from eventlens.functions.dates import utc_literal
from eventlens.functions.labels import shard_key
from eventlens.functions.numbers import zero_if_null
from eventlens.functions.params import param_count
from eventlens.sources import schema
from eventlens.sources.export_lines import (
    select_valid_events,
    parse_export_lines,
    select_rejected_lines,
)
from eventlens.sources.shard_folders import SHARD_PREFIX
from eventlens.sources.sinks import Table, write_table
from eventlens.sources.workspace import cached
from eventlens.vocabulary import TIMESTAMP_COL

INGESTED_TABLE = "ingested_events"
QUARANTINE_TABLE = "quarantine"
DRY_RUN_QUARANTINE_TABLE = "checked_quarantine"


def ingested_table(spark: SparkSession, root: str) -> Table:
    """Return the table of ingested events, each with the `line_id` of its source line."""
    return Table(
        spark, root, INGESTED_TABLE, schema.DELIVERED_EVENTS, partition_by="shard_date"
    )


def quarantine_table(spark: SparkSession, root: str) -> Table:
    """Return the table of rejected lines, each stored verbatim with its rejection reason."""
    return Table(spark, root, QUARANTINE_TABLE, schema.QUARANTINE)


def _filter_new_lines(lines: DataFrame, tables: list[Table]) -> DataFrame:
    """Return the lines whose id is in none of the tables, including those from a failed append.

    Ids increase in delivery order, so the range filter lets Parquet skip nearly all of a table.
    """
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    existing_ids = reduce(
        DataFrame.union, (table.read().select("line_id") for table in tables)
    )
    return lines.join(
        existing_ids.filter(col("line_id").between(min_id, max_id)), "line_id", "anti"
    )


def ingest_export_lines(
    lines: DataFrame, root: str, loaded_at: datetime | None = None
) -> None:
    """Append each line to the event or quarantine table, skipping lines already processed."""
    spark = lines.sparkSession
    rejected_payload = when(isnotnull("reason"), col("payload"))
    events = ingested_table(spark, root)
    quarantine = quarantine_table(spark, root)
    new_lines = parse_export_lines(_filter_new_lines(lines, [events, quarantine]))
    with cached(new_lines.withColumn("payload", rejected_payload)) as parsed_df:
        events.append(
            select_valid_events(parsed_df, utc_literal(loaded_at or datetime.now(UTC)))
        )
        if not (rejected_df := select_rejected_lines(parsed_df)).isEmpty():
            quarantine.append(rejected_df)


def quarantine_export_lines(lines: DataFrame, root: str) -> DataFrame:
    """Validate the lines without loading them, overwriting the previous dry run's rejected lines.

    Uses a separate table because the ingestion quarantine must retain every line it ever rejected.
    """
    return write_table(
        select_rejected_lines(parse_export_lines(lines)), root, DRY_RUN_QUARANTINE_TABLE
    )


def summarize_ingestion(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the loaded and quarantined lines for each exported table."""
    events = ingested_table(spark, root).read()
    loaded_df = events.select(
        concat(lit(SHARD_PREFIX), shard_key("shard_date")).alias("table_name"),
        param_count().alias("params"),
        TIMESTAMP_COL,
    )
    rejected_df = quarantine_table(spark, root).read().select("table_name", "reason")
    lines = loaded_df.unionByName(rejected_df, allowMissingColumns=True)
    return lines.groupBy("table_name").agg(
        count_if(isnull("reason")).alias("loaded"),
        count("reason").alias("quarantined"),
        zero_if_null(F.sum("params")).alias("params"),
        F.max(TIMESTAMP_COL).alias("latest_event"),
    )
