"""Row counts as DataFrames, for reconciliation checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the input's ``row_count``, which is 0 for empty input."""
    return df.agg(count("*").alias("row_count"))


def reconcile_load(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return a single row comparing the source and target row counts."""
    combined = source.select(lit(True).alias("is_source")).union(
        target.select(lit(False))
    )
    counts = combined.agg(
        count_if("is_source").alias("source_rows"),
        count_if(~col("is_source")).alias("loaded_rows"),
    )
    return counts.withColumn("is_complete", col("source_rows") == col("loaded_rows"))
