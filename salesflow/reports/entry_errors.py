"""Reports on data entry errors that the load's constraints do not detect or cannot fix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    desc,
    first,
    isnotnull,
    lit,
    regexp_replace,
    try_divide,
)

from salesflow import sql_fragments as sql
from salesflow.functions.money import is_finite, money_sum
from salesflow.operators.dedup import get_first_valid_sales
from salesflow.operators.keys import filter_new_rows
from salesflow.operators.percentiles import compute_exact_percentiles
from salesflow.operators.skew import MaterializedLookup, salted_join
from salesflow.operators.validate import sale_rules, filter_valid_rows
from salesflow.schemas import SALE_SCHEMA, SALE_KEY, SALE_VALUE_COLUMNS
from salesflow.sources import datasets

# Sentinel value that a source sends when the sale id is missing.
PLACEHOLDER_ID = 0

_OUTER_WHITESPACE_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def summarise_region_spellings(sales: DataFrame) -> DataFrame:
    """Return the sale count, revenue and canonical spelling (``usual_region``) of each region spelling.

    The summaries group by the raw value, so each spelling appears as a separate region. This report
    treats spellings as equivalent if they differ only in case, surrounding whitespace or Unicode
    normalisation form. The one with the most sales is canonical.
    """
    spellings = sales.where(isnotnull("region")).groupBy("region")
    spellings = spellings.agg(
        count("*").alias("sale_count"), money_sum("sale_amount").alias("total_amount")
    )
    normalised_region = collate(
        regexp_replace("region", _OUTER_WHITESPACE_PATTERN, ""), "UNICODE_CI"
    )
    canonical_region = first("region").over(
        Window.partitionBy(normalised_region).orderBy(desc("sale_count"), "region")
    )
    return spellings.select(
        "region", canonical_region.alias("usual_region"), "sale_count", "total_amount"
    )


def find_price_outliers(sales: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return sales whose unit price is more than ``factor`` times above or below the product's median.

    A ``price_ratio`` near 100 suggests an amount entered in cents; a very low one suggests a wrong quantity.
    """
    unit_price = try_divide("sale_amount", "quantity")
    priced_sales = sales.where(
        isnotnull("product_id") & is_finite("sale_amount") & (unit_price > 0)
    )
    median_prices = compute_exact_percentiles(
        priced_sales, ["product_id"], unit_price, {"usual_unit_price": 0.5}
    )
    ratio = unit_price / col("usual_unit_price")
    outliers = salted_join(priced_sales, median_prices, ["product_id"]).where(
        ~ratio.between(1 / factor, factor)
    )
    return outliers.select(
        "sale_id",
        "product_id",
        "quantity",
        "sale_amount",
        "usual_unit_price",
        ratio.alias("price_ratio"),
    )


def find_sales_without_id(deliveries: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Return delivered sales that have a null or placeholder id but are otherwise valid.

    The load quarantines null ids and stores only one sale with the placeholder id, so the remaining
    revenue is missing from every summary. Rows are deduplicated on their value columns. The result
    excludes the stored placeholder sale and any sale also delivered or stored under a real id.
    """
    has_id = coalesce("sale_id", lit(PLACEHOLDER_ID)) != PLACEHOLDER_ID
    rules = {
        name: is_violated
        for name, is_violated in sale_rules().items()
        if name != "null_sale_id"
    }
    grouped = filter_valid_rows(deliveries.where(~has_id), rules).groupBy(
        *SALE_VALUE_COLUMNS
    )
    without_id = MaterializedLookup(
        grouped.agg(
            count("*").alias("delivered_rows"),
            F.min("run_date").alias("first_run_date"),
        )
    )
    is_placeholder = col("sale_id") == PLACEHOLDER_ID
    new_placeholder = filter_new_rows(
        get_first_valid_sales(deliveries.where(is_placeholder)),
        stored_sales.where(is_placeholder),
        SALE_KEY,
    )
    with_id = (
        deliveries.where(has_id)
        .unionByName(new_placeholder)
        .select(SALE_SCHEMA.names)
        .unionByName(stored_sales)
    )
    return filter_new_rows(
        without_id.rows,
        without_id.join_to(with_id, SALE_VALUE_COLUMNS, "semi"),
        SALE_VALUE_COLUMNS,
    )


def region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each region spelling in the stored sales to its most common variant."""
    return summarise_region_spellings(datasets.read_stored_sales(spark, data_dir))


def mistyped_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored sales whose unit price suggests a mistyped amount or quantity."""
    return find_price_outliers(datasets.read_stored_sales(spark, data_dir))


def keyless_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered sales that cannot be stored until the source assigns them an id."""
    return find_sales_without_id(
        datasets.read_raw_sales(spark, data_dir),
        datasets.read_stored_sales(spark, data_dir),
    )


REGION_SPELLINGS_SQL = f"""
SELECT region, first(region) OVER same_name AS usual_region, sale_count, total_amount
FROM (SELECT region, count(*) AS sale_count, {sql.TOTAL_AMOUNT} FROM sales_stored GROUP BY region)
WHERE region IS NOT NULL
WINDOW same_name AS (
    PARTITION BY lower(nfc_normalize(regexp_replace(region, '{_OUTER_WHITESPACE_PATTERN}', '', 'g')))
    ORDER BY sale_count DESC, region
)
"""

PRICE_OUTLIERS_SQL = """
SELECT sale_id, product_id, quantity, sale_amount,
       median(sale_amount / quantity) OVER (PARTITION BY product_id) AS usual_unit_price,
       sale_amount / quantity / usual_unit_price AS price_ratio
FROM sales_stored WHERE product_id IS NOT NULL AND isfinite(sale_amount) AND sale_amount * quantity > 0
QUALIFY price_ratio NOT BETWEEN 0.1 AND 10
"""

SALES_WITHOUT_ID_SQL = f"""
WITH unnamed AS (
    SELECT * REPLACE (0 AS sale_id) FROM sales_raw WHERE sale_id IS NULL OR sale_id = 0
), named AS (
    SELECT {sql.SALE_COLUMNS} FROM sales_raw WHERE sale_id <> 0 UNION ALL FROM {sql.LOADED_FACT}
)
SELECT {sql.SALE_VALUES}, count(*) AS delivered_rows, min(run_date) AS first_run_date
FROM unnamed ANTI JOIN named USING ({sql.SALE_VALUES})
WHERE {sql.IS_VALID} GROUP BY ALL
"""
