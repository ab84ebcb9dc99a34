"""Reconcile provisional shards with their final versions, row by row, to measure their accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from eventlens.functions.events import order_amount
from eventlens.functions.numbers import sum_if
from eventlens.loading.dedupe import FINGERPRINT_COLUMNS
from eventlens.sources.shard_versions import in_shards
from eventlens.sources.sinks import partition_values, write_table

DIFFERENCES_TABLE = "intraday_differences"


def reconcile_intraday_shards(
    events: DataFrame, intraday: DataFrame, root: str
) -> DataFrame:
    """Count confirmed, withdrawn and added rows per shard and event name.

    Only shards with both versions are compared. An event's provisional and final rows are matched
    one-to-one. Each event with unmatched rows is written to `intraday_differences`, with its
    `change` (withdrawn or added) and the unmatched count in `rows`.
    """
    overlapping_df = events.filter(in_shards(partition_values(intraday, "shard_date")))
    shard_filter = in_shards(partition_values(overlapping_df, "shard_date"))
    provisional_df = intraday.withColumn("sign", lit(-1))
    final_df = events.withColumn("sign", lit(1))
    combined_df = provisional_df.unionByName(final_df).filter(shard_filter)

    row_delta = F.sum("sign")
    change = when(row_delta < 0, "withdrawn").otherwise("added").alias("change")
    deltas_df = combined_df.groupBy("shard_date", *FINGERPRINT_COLUMNS).agg(
        change, F.abs(row_delta).alias("rows")
    )
    unmatched_df = deltas_df.filter(col("rows") > 0)
    differences_df = write_table(
        unmatched_df, root, DIFFERENCES_TABLE, partition_by="shard_date"
    )

    is_withdrawn = col("change") == "withdrawn"
    is_added = col("change") == "added"
    provisional_rows = count_if(col("sign") < 0)
    revenue = col("worth")
    return (
        differences_df.withColumn("worth", order_amount() * col("rows"))
        .unionByName(
            combined_df.select("shard_date", "event_name", "sign"),
            allowMissingColumns=True,
        )
        .groupBy("shard_date", "event_name")
        .agg(
            provisional_rows.alias("provisional_rows"),
            count_if(col("sign") > 0).alias("final_rows"),
            (provisional_rows - sum_if(is_withdrawn, "rows")).alias("confirmed"),
            sum_if(is_withdrawn, "rows").alias("withdrawn"),
            sum_if(is_added, "rows").alias("added"),
            sum_if(is_withdrawn, revenue).alias("revenue_withdrawn"),
            sum_if(is_added, revenue).alias("revenue_added"),
        )
    )
