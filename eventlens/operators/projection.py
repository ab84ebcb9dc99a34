"""Add expensive derived columns without evaluating them more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `expr` only once per row.

    Spark pushes a filter below a projection by inlining the expression at every reference to the
    column. A generator blocks that predicate pushdown, while filters on other columns are still
    pushed down to the scan.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
