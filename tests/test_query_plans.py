"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from salesflow.operators.id_sets import split_by_ids
from salesflow.operators.keys import filter_new_rows
from salesflow.operators.skew import HotKeys
from salesflow.plans.corrections import upsert_latest_sales
from salesflow.plans.restart_drill import compute_control_totals
from salesflow.plans.text_import import conform_text_sales
from salesflow.reports.history import current_summary
from salesflow.reports.revenue import (
    product_revenue_share,
    stored_sales_summary,
    top_products_by_region,
)
from salesflow.reports.sale_keys import delivered_key_violations, sale_id_gaps
from salesflow.schemas import SALE_KEY
from salesflow.sources import datasets
from tests.comparing import assert_rows
from tests.samples import Sale, make_df


@pytest.fixture
def plan_of(capsys, at_scale):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_summary_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, small_dir, plan_of
):
    plan = plan_of(stored_sales_summary(spark, small_dir))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_sum" in before_shuffle
    assert (
        "ReadSchema: struct<product_id:bigint,quantity:int,sale_amount:double,region:string>"
        in plan
    )


def test_filter_new_rows_prunes_stored_columns_and_builds_bitmaps_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        filter_new_rows(
            datasets.read_raw_sales(spark, small_dir),
            datasets.read_stored_sales(spark, small_dir),
            SALE_KEY,
        )
    )
    before_shuffle = plan.rpartition("Exchange")[2]
    assert "partial_bit_or" in before_shuffle
    assert "ReadSchema: struct<sale_id:bigint>" in before_shuffle


@pytest.mark.parametrize("query", [current_summary, top_products_by_region])
def test_ranking_applies_window_group_limit_before_shuffle(
    spark, small_dir, plan_of, query
):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(query(spark, small_dir))
    )


@pytest.mark.parametrize("query", [product_revenue_share, sale_id_gaps])
def test_global_ordering_avoids_single_partition_and_cross_joins(
    spark, small_dir, plan_of, query
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian", plan_of(query(spark, small_dir))
    )


def test_split_by_small_id_set_avoids_shuffle(spark, small_dir, plan_of, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "8k")
    stored_df = datasets.read_stored_sales(spark, small_dir)
    _, unmatched_df = split_by_ids(
        stored_df, datasets.read_raw_sales(spark, small_dir), "sale_id"
    )
    assert "hashpartitioning" not in plan_of(unmatched_df)


def test_upsert_scans_and_shuffles_each_side_once(spark, small_dir, plan_of):
    plan = plan_of(
        upsert_latest_sales(
            datasets.read_stored_sales(spark, small_dir),
            datasets.read_raw_sales(spark, small_dir),
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_control_totals_shuffle_bitmaps_and_detect_duplicate_and_null_ids(
    spark, warehouse, plan_of
):
    empty_totals = [
        (name, 0, 0, None, None) for name in warehouse.create_tables().main_tables()
    ]
    assert_rows(compute_control_totals(warehouse), empty_totals)

    # The duplicate and null keys are synthetic test values.
    ids = [*range(-64, 70), 63, -1, None, None, 2**63 - 1, -(2**63)]
    warehouse.fact.append(
        make_df(spark, [*map(Sale, ids), Sale(0, quantity=None, sale_amount=None)])
    )
    totals_df = compute_control_totals(warehouse)
    assert "partial_bit_or" in plan_of(totals_df)
    assert_rows(
        totals_df,
        [
            ("fact", len(ids) + 1, len(set(ids)), 2 * len(ids), 100.0 * len(ids)),
            *empty_totals[1:],
        ],
    )


def test_key_violations_use_single_scan_and_no_join(spark, small_dir, plan_of):
    plan = plan_of(delivered_key_violations(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_join_does_not_shuffle_bucketed_table(spark, small_dir, plan_of):
    sales_df = (
        datasets.read_stored_sales(spark, small_dir)
        .select("customer_id", "product_id")
        .dropna()
    )
    joined_df = (
        HotKeys(sales_df, ["product_id"])
        .place()
        .join(sales_df.groupBy("product_id").count(), "inner")
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(product_id#\w+, [^,]*_salt",
                plan_of(joined_df),
            )
        )
        == 1
    )
    assert "Bucketed: true" in plan_of(joined_df)
    assert joined_df.count() == sales_df.count()
