"""Check that sketches and samples match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, count_distinct

from salesflow.operators.key_filter import probe_key_filter
from salesflow.reports import estimates
from salesflow.sources import datasets
from salesflow.sources.generator import generate_sales
from tests.comparing import assert_rows, query_duckdb
from tests.samples import WEEK_1


def fraction_within_tolerance(
    pairs: list[tuple[int, int]], rel_tol: float, abs_tol: int
) -> float:
    """Return the fraction of estimates within the relative or absolute tolerance of their exact value."""
    is_close = [
        abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
        for estimate, exact in pairs
    ]
    return sum(is_close) / len(is_close) if is_close else 1.0


def test_approx_distinct_customers_within_tolerance(spark, any_dir):
    exact_rows = query_duckdb(
        any_dir,
        "SELECT region, product_id, count(*), count(DISTINCT customer_id) FROM sales_stored GROUP BY ALL",
    )
    actual = {
        row[:3]: row.customer_estimate
        for row in estimates.approx_distinct_customers(spark, any_dir).collect()
    }
    assert set(actual) == {row[:3] for row in exact_rows}
    pairs = [(actual[row[:3]], row[3]) for row in exact_rows]
    assert fraction_within_tolerance(pairs, 0.05, 2) >= 0.99
    assert fraction_within_tolerance(pairs, 0.20, 5) == 1
    assert all(estimate == 0 for estimate, exact in pairs if exact == 0)


def test_approx_customer_reach_within_tolerance(spark, any_dir):
    exact_rows = query_duckdb(
        any_dir,
        """
        WITH visits AS (
            SELECT region, CAST(date_trunc('week', sale_date) AS DATE) AS week, customer_id
            FROM sales_stored WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
        )
        SELECT region, week, count(*), count(DISTINCT customer_id),
               (SELECT count(DISTINCT customer_id) FROM visits earlier
                WHERE earlier.region IS NOT DISTINCT FROM v.region AND earlier.week <= v.week)
        FROM visits v GROUP BY region, week
        """,
    )
    actual = {
        row[:3]: row
        for row in estimates.approx_customer_reach(spark, any_dir).collect()
    }
    assert set(actual) == {row[:3] for row in exact_rows}
    for column_index in (3, 4):
        pairs = [
            (actual[row[:3]][column_index], row[column_index]) for row in exact_rows
        ]
        assert fraction_within_tolerance(pairs, 0.05, 2) >= 0.95
        assert fraction_within_tolerance(pairs, 0.15, 5) == 1


def test_approx_amount_quantiles_within_rank_error(spark, any_dir):
    exact_rows = query_duckdb(
        any_dir,
        "SELECT run_date, region, count(*), list(sale_amount ORDER BY sale_amount) "
        "FROM sales_raw WHERE isfinite(sale_amount) GROUP BY ALL",
    )
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_amount_quantiles(spark, any_dir).collect()
    }
    assert set(actual) == {row[:3] for row in exact_rows}
    for run_date, region, n, amounts in exact_rows:
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), actual[run_date, region, n], strict=True
        ):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.001) * n + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.001) * n - 1


def test_bloom_filter_has_no_false_negatives(spark, any_dir):
    membership_sql = "SELECT sale_id, sale_id IN (SELECT sale_id FROM sales_stored) FROM sales_raw WHERE sale_id IS NOT NULL"
    is_stored = dict(query_duckdb(any_dir, membership_sql))
    actual = estimates.approx_stored_key_filter(spark, any_dir).collect()
    assert sorted(key for key, _ in actual) == sorted(is_stored)
    assert all(maybe_stored for key, maybe_stored in actual if is_stored[key])
    false_positive_flags = [
        maybe_stored for key, maybe_stored in actual if not is_stored[key]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_large_bloom_filter_has_bounded_size_and_false_positive_rate(spark, tmp_path):
    num_keys = 1_000_000
    filter_table = estimates.write_key_bloom_filter(
        spark.range(0, 7 * num_keys, 7).toDF("sale_id"), str(tmp_path)
    )
    assert (
        sum(
            file.stat().st_size
            for file in Path(filter_table.location()).rglob("*.parquet")
        )
        <= 4 * num_keys
    )
    absent_keys_df = probe_key_filter(
        spark.range(1, num_keys, 7).toDF("sale_id"), "sale_id", filter_table.read()
    )
    assert absent_keys_df.agg(avg(col("maybe_stored").cast("int"))).first()[0] <= 0.02


def test_stratified_sample_takes_one_percent_per_region_and_preserves_values(
    spark, any_dir, either_scale
):
    sample_df = estimates.stratified_trial_sample(spark, any_dir)
    region_counts = query_duckdb(
        any_dir, "SELECT region, count(*) FROM sales_stored GROUP BY region"
    )
    expected = [
        (region, n / math.ceil(n / 100), math.ceil(n / 100))
        for region, n in region_counts
    ]
    assert_rows(
        sample_df.groupBy("region", "sample_weight").agg(count_distinct("sale_id")),
        expected,
    )
    assert_rows(
        sample_df.drop("sample_weight").exceptAll(
            datasets.read_stored_sales(spark, any_dir)
        ),
        [],
    )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    num_rows = 400_000
    sales_df = generate_sales(spark, num_rows, 0, WEEK_1)
    sample = estimates.sample_sales_by_region(sales_df).collect()
    assert_rows(
        estimates.sample_sales_by_region(sales_df.repartition(3, "customer_id")), sample
    )
    assert (
        len(
            set(estimates.sample_sales_by_region(sales_df, seed=1).collect())
            & set(sample)
        )
        < len(sample) / 20
    )

    in_first_half = defaultdict(list)
    for row in sample:
        in_first_half[row.region].append(row.sale_id <= num_rows / 2)
    for flags in in_first_half.values():
        assert sum(flags) / len(flags) == pytest.approx(
            0.5, abs=2.5 / math.sqrt(len(flags))
        )
