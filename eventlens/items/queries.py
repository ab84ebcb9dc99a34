"""Named queries for item analytics."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.items import related, sales
from eventlens.sources.tables import read_events


def item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by revenue, with the cumulative revenue share at each rank."""
    return sales.item_sales(read_events(spark, data_dir))


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar items for each item, based on user overlap."""
    return related.related_items(read_events(spark, data_dir))
