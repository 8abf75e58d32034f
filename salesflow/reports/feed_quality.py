"""Per-delivery data quality metrics for detecting drift in a feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from salesflow.operators.validate import Rules
from salesflow.schemas import SALE_SCHEMA
from salesflow.sources import datasets
from salesflow.sources.generator import (
    AGE_DAYS_RANGE,
    AMOUNT_RANGE,
    QUANTITY_RANGE,
    REGIONS,
)


def range_rules() -> dict[str, Column]:
    """Return violation conditions for the expected but unenforced ranges. Each is null for a null input."""
    age_days = datediff("run_date", "sale_date")
    return {
        "quantity_range": ~col("quantity").between(*QUANTITY_RANGE),
        "amount_range": ~col("sale_amount").between(*AMOUNT_RANGE),
        "unknown_region": ~col("region").isin(*REGIONS),
        "future_date": age_days < AGE_DAYS_RANGE[0],
        "stale_date": age_days > AGE_DAYS_RANGE[1],
    }


def count_rule_violations(deliveries: DataFrame, rules: Rules) -> DataFrame:
    """Count checked rows and violations per delivery and rule in a single pass."""
    rule_counts = (
        struct(
            lit(name).alias("rule_name"),
            count(is_violated).alias("checked_rows"),
            count_if(is_violated).alias("broken_rows"),
        )
        for name, is_violated in rules.items()
    )
    per_delivery = deliveries.groupBy("run_date").agg(
        array(*rule_counts).alias("rules")
    )
    return per_delivery.select("run_date", inline("rules"))


def profile_columns(deliveries: DataFrame) -> DataFrame:
    """Return the null count, distinct count and top value frequency per delivery and sale column.

    Each column is scanned separately and aggregated in its native type. With columnar files this reads
    little more than a single full scan, and it avoids exploding every row into seven wide rows.
    """

    def profile_column(name: str) -> DataFrame:
        value_counts = deliveries.groupBy("run_date", name).count()
        non_null_count = when(isnotnull(name), col("count")).otherwise(0)
        return value_counts.groupBy("run_date").agg(
            lit(name).alias("column_name"),
            F.sum("count").alias("row_count"),
            (F.sum("count") - F.sum(non_null_count)).alias("null_count"),
            count(name).alias("distinct_count"),
            F.max(non_null_count).alias("top_value_rows"),
        )

    return reduce(DataFrame.unionByName, map(profile_column, SALE_SCHEMA.names))


def range_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each delivery that would load but fall outside the expected ranges."""
    return count_rule_violations(
        datasets.read_raw_sales(spark, data_dir), range_rules()
    )


def delivery_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each delivery."""
    return profile_columns(datasets.read_raw_sales(spark, data_dir))


RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT run_date, '{rule}' AS rule_name, count({column}) AS checked_rows, "
    f"count(*) FILTER ({column} {predicate}) AS broken_rows FROM sales_raw GROUP BY run_date"
    for rule, column, predicate in (
        ("quantity_range", "quantity", "NOT BETWEEN 1 AND 10"),
        ("amount_range", "sale_amount", "NOT BETWEEN 10 AND 1000"),
        ("unknown_region", "region", "NOT IN ('North', 'South', 'East', 'West')"),
        ("future_date", "sale_date", "> run_date"),
        ("stale_date", "sale_date", "< run_date - 365"),
    )
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT run_date, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count, "
    f"max(alike) AS top_value_rows "
    f"FROM (SELECT *, count({column}) OVER (PARTITION BY run_date, {column}) AS alike FROM sales_raw) "
    f"GROUP BY run_date"
    for column in SALE_SCHEMA.names
)
