"""Key-level reports on sales that are duplicated, corrected, never valid or missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    isnull,
    lit,
    when,
)

from salesflow import sql_fragments as sql
from salesflow.functions.conditions import any_of, matched_condition_names
from salesflow.operators.gaps import find_sequence_gaps
from salesflow.operators.id_sets import split_by_ids
from salesflow.operators.keys import find_key_violations, filter_new_rows
from salesflow.operators.skew import salted_join
from salesflow.operators.validate import (
    amount_not_finite,
    filter_invalid_rows,
    region_too_long,
    sale_rules,
    filter_valid_rows,
)
from salesflow.schemas import SALE_KEY, SALE_VALUE_COLUMNS
from salesflow.sources import datasets


def find_conflicting_keys(deliveries: DataFrame) -> DataFrame:
    """Return primary key violations. A repeated key with a single version is a harmless exact duplicate.

    The input is scanned once. One aggregation reduces it to each key's distinct versions and run dates,
    and a second counts both. Neither collects a key's rows in one task, which avoids skew from hot keys.
    """
    version_columns = [*SALE_KEY, *SALE_VALUE_COLUMNS]
    delivery_columns = [*SALE_KEY, "run_date"]
    group_counts = deliveries.groupingSets(
        [version_columns, delivery_columns], *version_columns, "run_date"
    ).agg(count("*").alias("copies"), (grouping("run_date") == 1).alias("is_version"))
    return find_key_violations(
        group_counts,
        SALE_KEY,
        count_if("is_version").alias("version_count"),
        count("run_date").alias("delivery_count"),
        copies=when(col("is_version"), col("copies")),
    )


def find_changed_stored_sales(
    deliveries: DataFrame, stored_sales: DataFrame
) -> DataFrame:
    """Return stored sales that were redelivered with different values, and the columns that differ.

    Both sides are filtered before the join: stored sales to the redelivered ids, and deliveries to ids
    up to the maximum stored id. Since ids are sequential, this prunes most delivered rows.
    """
    redelivered, _ = split_by_ids(stored_sales, deliveries, "sale_id")
    stored_values = redelivered.select(
        "sale_id", *(col(name).alias(f"stored_{name}") for name in SALE_VALUE_COLUMNS)
    )
    candidates = deliveries.where(
        col("sale_id") <= lit(stored_sales.agg(F.max("sale_id")).first()[0])
    )

    change_conditions = {
        name: ~col(name).eqNullSafe(col(f"stored_{name}"))
        for name in SALE_VALUE_COLUMNS
    }
    changed = salted_join(candidates, stored_values, SALE_KEY).where(
        any_of(change_conditions.values())
    )
    return changed.groupBy("sale_id").agg(
        count("*").alias("differing_rows"),
        F.min("run_date").alias("first_run_date"),
        matched_condition_names(
            {
                name: bool_or(is_changed)
                for name, is_changed in change_conditions.items()
            }
        ).alias("changed_columns"),
    )


def find_never_valid_sales(deliveries: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Return sales that are not stored and never passed validation, with their invalid columns.

    Nearly all rows are valid, and only the keys of those rows are shuffled.
    """
    invalid_conditions = {name: isnull(name) for name in SALE_VALUE_COLUMNS}
    invalid_conditions["sale_amount"] |= amount_not_finite()
    invalid_conditions["region"] |= region_too_long()

    rules = sale_rules()
    invalid_by_id = (
        filter_invalid_rows(deliveries, rules)
        .where(isnotnull("sale_id"))
        .groupBy("sale_id")
    )
    failures = invalid_by_id.agg(
        count("*").alias("attempt_rows"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        matched_condition_names(
            {
                name: bool_or(is_invalid)
                for name, is_invalid in invalid_conditions.items()
            }
        ).alias("bad_columns"),
    )
    valid_or_stored_ids = (
        filter_valid_rows(deliveries, rules)
        .select("sale_id")
        .union(stored_sales.select("sale_id"))
    )
    return filter_new_rows(failures, valid_or_stored_ids, SALE_KEY)


def find_sale_id_gaps(stored_sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the gaps in the stored sale id sequence, with the number of delivered ids in each gap."""
    return find_sequence_gaps(stored_sales, deliveries, "sale_id").select(
        "gap_start",
        "gap_end",
        (col("gap_end") - col("gap_start") + 1).alias("missing_ids"),
        col("offered_ids").alias("delivered_ids"),
    )


def delivered_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate and null keys across all deliveries, treated as a single batch."""
    return find_conflicting_keys(datasets.read_raw_sales(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrections that the insert-only load silently drops."""
    return find_changed_stored_sales(
        datasets.read_raw_sales(spark, data_dir),
        datasets.read_stored_sales(spark, data_dir),
    )


def unrecovered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales that never passed validation and need to be resent by the source."""
    return find_never_valid_sales(
        datasets.read_raw_sales(spark, data_dir),
        datasets.read_stored_sales(spark, data_dir),
    )


def sale_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in the stored sale ids and how many ids in each gap appear in the deliveries."""
    return find_sale_id_gaps(
        datasets.read_stored_sales(spark, data_dir),
        datasets.read_raw_sales(spark, data_dir),
    )


KEY_VIOLATIONS_SQL = f"""
SELECT sale_id, count(*) AS row_count, count(DISTINCT row({sql.SALE_VALUES})) AS version_count,
       count(DISTINCT run_date) AS delivery_count
FROM sales_raw GROUP BY sale_id HAVING count(*) > 1 OR sale_id IS NULL
"""

_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN bool_or(r.{name} IS DISTINCT FROM s.{name}) THEN '{name}' END"
    for name in SALE_VALUE_COLUMNS
)
IGNORED_CORRECTIONS_SQL = f"""
SELECT sale_id, count(*) AS differing_rows, min(run_date) AS first_run_date,
       concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS changed_columns
FROM sales_raw r JOIN sales_stored s USING (sale_id)
WHERE {" OR ".join(f"r.{name} IS DISTINCT FROM s.{name}" for name in SALE_VALUE_COLUMNS)}
GROUP BY sale_id
"""

UNRECOVERED_SALES_SQL = f"""
SELECT sale_id, count(*) AS attempt_rows, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       concat_ws(',',
           CASE WHEN bool_or(customer_id IS NULL) THEN 'customer_id' END,
           CASE WHEN bool_or(product_id IS NULL) THEN 'product_id' END,
           CASE WHEN bool_or(quantity IS NULL) THEN 'quantity' END,
           CASE WHEN bool_or(sale_date IS NULL) THEN 'sale_date' END,
           CASE WHEN bool_or(sale_amount IS NULL OR NOT isfinite(sale_amount)) THEN 'sale_amount' END,
           CASE WHEN bool_or(region IS NULL OR length(region) > 20) THEN 'region' END
       ) AS bad_columns
FROM sales_raw ANTI JOIN sales_stored USING (sale_id)
WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING NOT bool_or({sql.IS_VALID})
"""

SALE_ID_GAPS_SQL = """
WITH gaps AS (
    SELECT previous + 1 AS gap_start, sale_id - 1 AS gap_end
    FROM (SELECT sale_id, lag(sale_id) OVER (ORDER BY sale_id) AS previous FROM sales_stored)
    WHERE previous + 1 < sale_id
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids, count(DISTINCT sale_id) AS delivered_ids
FROM gaps LEFT JOIN sales_raw ON sale_id BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
"""
