"""Approximate reports using sketches and samples, whose size per group is bounded regardless of sales volume."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from salesflow.functions.money import is_finite
from salesflow.functions.times import week_start
from salesflow.operators.key_filter import (
    KEY_FILTER_SCHEMA,
    build_key_filter,
    probe_key_filter,
)
from salesflow.operators.sampling import stratified_sample
from salesflow.schemas import GROUP_KEY
from salesflow.sources import datasets
from salesflow.sources.parquet import parquet_scan, create_scratch_dir
from salesflow.sources.tables import ParquetTable, parquet_overwrite

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Limits a quantile's rank error to 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000


def estimate_customers_per_group(sales: DataFrame) -> DataFrame:
    """Return the exact sale count and approximate distinct customer count per region and product."""
    return sales.groupBy(*GROUP_KEY).agg(
        count("*").alias("sale_count"),
        hll_sketch_estimate(_customer_sketch_agg()).alias("customer_estimate"),
    )


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer ids per region and week, to be stored and merged later."""
    sales_with_week = sales.dropna(subset=["customer_id", "sale_date"]).withColumn(
        "week_start", week_start("sale_date")
    )
    return sales_with_week.groupBy("region", "week_start").agg(
        count("*").alias("sale_count"), _customer_sketch_agg().alias("customers")
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct customers per region using only the weekly sketches."""
    cumulative_sketch = hll_union_agg("customers").over(
        Window.partitionBy("region").orderBy("week_start")
    )
    return sketches.select(
        "region",
        "week_start",
        "sale_count",
        hll_sketch_estimate("customers").alias("week_customers"),
        hll_sketch_estimate(cumulative_sketch).alias("customers_to_date"),
    )


def estimate_amount_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of finite amounts per delivery and region."""
    fractions = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
    quantiles = percentile_approx(
        "sale_amount", list(fractions.values()), _QUANTILE_ACCURACY
    )
    grouped = deliveries.where(is_finite("sale_amount")).groupBy("run_date", "region")
    return grouped.agg(
        count("*").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(fractions)),
    )


def write_key_bloom_filter(sales: DataFrame, path: str) -> ParquetTable:
    """Overwrite the table at ``path`` with a Bloom filter of the sale ids, for screening later deliveries.

    The filter covers only the given sales, so rebuild it after every load.
    """
    table = ParquetTable(
        sales.sparkSession, path, KEY_FILTER_SCHEMA, partition_by=("word_count",)
    )
    table.replace(build_key_filter(sales, "sale_id"))
    return table


def sample_sales_by_region(
    sales: DataFrame, one_in_n: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic stratified sample with the same fraction, and at least one sale, from each region."""
    return stratified_sample(sales, ["region"], "sale_id", one_in_n, seed)


def _customer_sketch_agg() -> Column:
    return hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct customers bought each product in each region."""
    return estimate_customers_per_group(datasets.read_stored_sales(spark, data_dir))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly customer sketches and use them to estimate each region's weekly and cumulative reach."""
    sketches = build_customer_sketches(datasets.read_stored_sales(spark, data_dir))
    location = parquet_overwrite(sketches, f"{create_scratch_dir(spark)}/sketches")
    return estimate_customer_reach(parquet_scan(spark, location, sketches.schema))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per delivery and region to monitor distribution drift."""
    return estimate_amount_quantiles(datasets.read_raw_sales(spark, data_dir))


def approx_stored_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored keys and probe it to identify delivered keys that are definitely new."""
    filter_table = write_key_bloom_filter(
        datasets.read_stored_sales(spark, data_dir),
        f"{create_scratch_dir(spark)}/key_filter",
    )
    return probe_key_filter(
        datasets.read_raw_sales(spark, data_dir), "sale_id", filter_table.read()
    )


def stratified_trial_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample of the stored sales, stratified by region."""
    return sample_sales_by_region(datasets.read_stored_sales(spark, data_dir))
