"""Unit tests for the weekly job's schema conformance, validation, deduplication, key, count and limit operators."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit

from salesflow.errors import MissingColumnsError
from salesflow.operators.conform import (
    conform_schema,
    conform_text,
    format_dates,
    parse_dates,
)
from salesflow.operators.counts import reconcile_load, row_count
from salesflow.operators.dedup import dedup_by_key, earliest_delivery_first
from salesflow.operators.keys import find_key_violations, filter_new_rows
from salesflow.operators.sampling import limit_rows
from salesflow.operators.validate import (
    filter_invalid_rows,
    sale_rules,
    filter_valid_rows,
    validate_rows,
)
from salesflow.schemas import (
    CLEAN_SALE_SCHEMA,
    DELIVERED_SALE_SCHEMA,
    SALE_SCHEMA,
    SALE_KEY,
    TEXT_SALE_SCHEMA,
)
from tests.comparing import assert_rows
from tests.samples import INF, NAN, WEEK_2, Sale, make_df


def test_conform_matches_columns_by_name_and_drops_extras(spark):
    schema = (
        "region string, note string, sale_amount int, sale_date string, quantity long"
    )
    schema += ", product_id int, customer_id int, sale_id int"
    conformed_df = conform_schema(
        make_df(spark, [("North", "x", 100, "2024-06-01", 2, 1, 10, 7)], schema),
        SALE_SCHEMA,
    )
    assert conformed_df.schema == SALE_SCHEMA
    assert_rows(conformed_df, [Sale(7)])


def test_conform_raises_on_cast_overflow(spark):
    with pytest.raises(PySparkException, match="OVERFLOW"):
        conform_schema(
            make_df(spark, [Sale(1)]).withColumn("quantity", lit(2**31)), SALE_SCHEMA
        ).collect()


@pytest.mark.parametrize("conform", [conform_schema, conform_text])
def test_conform_raises_on_missing_columns(spark, conform):
    with pytest.raises(MissingColumnsError, match="quantity, region"):
        conform(
            make_df(spark, [], TEXT_SALE_SCHEMA).drop("region", "quantity"), SALE_SCHEMA
        )


def test_conform_text_flags_cast_failures_or_raises_in_strict_mode(spark):
    valid_df = make_df(
        spark,
        [("+07", "10", None, "2", "2024-06-01", "100", " North")],
        TEXT_SALE_SCHEMA,
    )
    # Inject synthetic malformed values.
    malformed_df = valid_df.withColumns({"quantity": lit("two"), "sale_id": lit("")})
    assert_rows(
        conform_text(valid_df, SALE_SCHEMA, strict=True),
        [(*Sale(7, product_id=None, region=" North"), "")],
    )
    assert_rows(
        conform_text(malformed_df, SALE_SCHEMA).select("sale_id", "bad_columns"),
        [(None, "sale_id,quantity")],
    )
    with pytest.raises(
        PySparkException, match="unconvertible text in sale_id,quantity"
    ):
        conform_text(malformed_df, SALE_SCHEMA, strict=True).select("region").collect()


def test_format_and_parse_dates_round_trip(spark):
    sales = [
        Sale(1, sale_date=date(2024, 2, 29)),
        Sale(2, sale_date=date(1, 1, 1)),
        Sale(3, sale_date=None),
    ]
    formatted_df = format_dates(make_df(spark, sales), "sale_date")
    assert_rows(
        formatted_df.select("sale_date"), [("2024-02-29",), ("0001-01-01",), (None,)]
    )
    assert_rows(parse_dates(formatted_df, "sale_date"), sales)


def test_parse_dates_raises_on_invalid_date_only_in_strict_mode(spark):
    invalid_date_df = make_df(
        spark, [Sale(1, sale_date="2024-02-30")], CLEAN_SALE_SCHEMA
    )
    assert_rows(
        parse_dates(invalid_date_df, "sale_date", strict=False),
        [Sale(1, sale_date=None)],
    )
    with pytest.raises(PySparkException, match="2024-02-30"):
        parse_dates(invalid_date_df, "sale_date").collect()


def test_validation_reports_all_violations_and_preserves_rows(spark):
    violations_by_sale = {
        Sale(1, quantity=-3, sale_amount=-5.0, region=""): "",
        Sale(2, region="\U0001f332" * 20): "",
        Sale(3, region="North" + " " * 16): "region_too_long",
        Sale(4, sale_amount=None, region=None): "null_sale_amount,null_region",
        Sale(
            None, sale_amount=-INF, region="x" * 21
        ): "null_sale_id,region_too_long,amount_not_finite",
    }
    sales_df = make_df(spark, violations_by_sale)
    expected = [(*sale, violations) for sale, violations in violations_by_sale.items()]
    assert_rows(validate_rows(sales_df, sale_rules()), expected)
    assert_rows(filter_valid_rows(sales_df, sale_rules()), list(violations_by_sale)[:2])
    assert_rows(filter_invalid_rows(sales_df, sale_rules()), expected[2:])


def test_validation_supports_custom_rules_and_treats_null_condition_as_valid(spark):
    sales_df = make_df(spark, [Sale(1, quantity=-1), Sale(2, quantity=None)])
    rules = {"refund": col("quantity") < 0}
    assert_rows(
        filter_invalid_rows(sales_df, rules).select("sale_id", "violations"),
        [(1, "refund")],
    )
    assert_rows(filter_valid_rows(sales_df, rules).select("sale_id"), [(2,)])


def test_dedup_prefers_earliest_delivery_then_numbers_then_nan_then_null(spark):
    expected = [
        Sale(1, 99),
        Sale(2, sale_amount=INF),
        Sale(3, sale_amount=NAN),
        Sale(None, region="Z"),
    ]
    duplicates = [
        Sale(2, sale_amount=NAN),
        Sale(3, sale_amount=None),
        Sale(None, region="a"),
    ]
    rows = [
        Sale(1, 5).delivered(WEEK_2),
        *(sale.delivered() for sale in duplicates + expected + expected),
    ]
    deduped_df = dedup_by_key(
        make_df(spark, rows, DELIVERED_SALE_SCHEMA), SALE_KEY, earliest_delivery_first()
    )
    assert_rows(deduped_df, [sale.delivered() for sale in expected])
    assert_rows(
        dedup_by_key(deduped_df, SALE_KEY, earliest_delivery_first()),
        deduped_df.collect(),
    )


def test_dedup_without_ordering_keeps_one_input_row_intact(spark):
    duplicates = [
        Sale(1, customer_id=None, region="East"),
        Sale(1, region=None),
        Sale(1, quantity=None, region="West"),
    ]
    (deduped_row,) = dedup_by_key(make_df(spark, duplicates), SALE_KEY).collect()
    assert tuple(deduped_row) in duplicates


@pytest.mark.parametrize("keys", [["sale_id"], ["sale_id", "region"]])
@pytest.mark.parametrize("salted", [False, True])
def test_filter_new_rows_compares_only_keys_and_keeps_null_and_duplicate_keys(
    spark, at_scale, keys, salted
):
    new_sales = [Sale(None), Sale(2), *[Sale(65)] * 20]
    batch_df = make_df(spark, [*new_sales, *[Sale(1, quantity=9)] * 20])
    assert_rows(
        filter_new_rows(
            batch_df, make_df(spark, [Sale(1), Sale(1), Sale(None)]), keys, salted
        ),
        new_sales,
    )


def test_find_key_violations_reports_duplicate_and_null_keys(spark):
    assert_rows(
        find_key_violations(
            make_df(spark, [Sale(1), Sale(2), Sale(2), Sale(None)]), SALE_KEY
        ),
        [(2, 2), (None, 1)],
    )


def test_row_count_and_load_reconciliation(spark):
    assert_rows(row_count(spark.range(0)), [(0,)])
    assert_rows(reconcile_load(spark.range(5), spark.range(5)), [(5, 5, True)])
    assert_rows(reconcile_load(spark.range(5), spark.range(0)), [(5, 0, False)])


def test_limit_rows(spark):
    assert limit_rows(spark.range(500)).count() == 100
    assert_rows(
        limit_rows(spark.range(500), 2, order_by=[desc("id")]), [(499,), (498,)]
    )
