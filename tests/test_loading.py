"""Tests for fact table loading: text imports, corrections and sale version history."""

import pytest
from salesflow.plans.corrections import apply_corrections
from salesflow.plans.text_import import ImportReport, import_text
from salesflow.plans.upkeep import sort_by_sale_id
from salesflow.plans.versions import build_sale_versions, get_sales_as_of
from salesflow.schemas import DELIVERED_SALE_SCHEMA, TEXT_SALE_SCHEMA
from tests.comparing import assert_rows
from tests.samples import WEEK_1, WEEK_2, WEEK_3, Sale, make_df


@pytest.fixture
def fact(spark, warehouse):
    warehouse.fact.append(make_df(spark, [Sale(1)]))
    return warehouse.fact


def test_text_import_is_idempotent_and_quarantines_invalid_rows_verbatim(
    spark, warehouse, fact
):
    def make_row(sale_id, quantity="2"):
        return (sale_id, "10", "1", quantity, "2024-06-01", "100.00", "North")

    # The irregular number formats are synthetic test values.
    delivery_df = make_df(
        spark,
        [make_row("007", "3"), make_row("+7"), make_row(" 1 "), make_row("8", " 2.0")],
        TEXT_SALE_SCHEMA,
    )
    reports = [
        import_text(delivery_df, fact, warehouse.text_quarantine, "delivery")
        for _ in range(2)
    ]
    assert reports == [ImportReport(4, 1, 1), ImportReport(4, 0, 0)]
    assert_rows(fact.read(), [Sale(1), Sale(7)])
    assert_rows(
        warehouse.text_quarantine.read(), [(*make_row("8", " 2.0"), "bad_quantity")]
    )


def test_upsert_applies_latest_valid_correction_and_is_idempotent(
    spark, warehouse, fact
):
    fact.append(make_df(spark, [Sale(2, region=None), Sale(3)]))
    deliveries = [
        Sale(1, quantity=3).delivered(WEEK_1),
        Sale(1, quantity=4).delivered(WEEK_2),
        Sale(1, quantity=None).delivered(WEEK_3),
        *(Sale(sale_id).delivered() for sale_id in (2, 3, 4)),
    ]
    expected = [Sale(1, quantity=4), Sale(2), Sale(3), Sale(4)]
    for actions in (["updated", "updated", "unchanged", "inserted"], ["unchanged"] * 4):
        result_df = apply_corrections(
            make_df(spark, deliveries, DELIVERED_SALE_SCHEMA),
            fact,
            warehouse.quarantine,
            "delivery",
        )
        assert_rows(
            result_df,
            [(*sale, action) for sale, action in zip(expected, actions, strict=True)],
        )
    assert_rows(fact.read(), expected)
    assert warehouse.quarantine.count() == 1


def test_versions_are_created_only_for_changes_including_reverts(spark):
    deliveries = [
        Sale(1).delivered(WEEK_1),
        Sale(1, quantity=5).delivered(WEEK_2),
        Sale(1).delivered(WEEK_3),
    ]
    deliveries += [
        Sale(1, quantity=6).delivered(WEEK_2),
        Sale(2, quantity=None).delivered(),
        Sale(2).delivered(WEEK_3),
    ]
    versions_df = build_sale_versions(
        make_df(spark, [Sale(1), Sale(2, region=None)]),
        make_df(spark, deliveries * 2, DELIVERED_SALE_SCHEMA),
    )
    assert_rows(
        versions_df,
        [
            (*Sale(1), 1, None, WEEK_2),
            (*Sale(1, quantity=5), 2, WEEK_2, WEEK_3),
            (*Sale(1), 3, WEEK_3, None),
            (*Sale(2, region=None), 1, None, WEEK_3),
            (*Sale(2), 2, WEEK_3, None),
        ],
    )
    assert_rows(
        get_sales_as_of(versions_df, WEEK_2),
        [Sale(1, quantity=5), Sale(2, region=None)],
    )
