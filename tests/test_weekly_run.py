"""End-to-end tests for the weekly job, from delivery to serving table, on Parquet and database tables."""

from datetime import date
from pathlib import Path

import pytest
from salesflow.plans.corrections import apply_corrections
from salesflow.plans.restart_drill import run_with_injected_failures
from salesflow.plans.strict import StrictOutcome, run_strict_backlog
from salesflow.schemas import HANDOVER_SALE_SCHEMA, SALE_SCHEMA
from tests.comparing import assert_rows
from tests.samples import (
    NAN,
    RUN_1,
    RUN_2,
    WEEK_1,
    WEEK_2,
    WEEK_3,
    Sale,
    Summary,
    make_df,
)

STORED_BY_FIRST_RUN = [
    Sale(1, 10, 1, 2, date(2024, 1, 15), 100.0, "North"),
    Sale(2, 11, 1, 3, date(2024, 2, 29), 50.5, "North"),
    Sale(3, 12, 2, 1, date(2024, 12, 31), 10.0, "South"),
    Sale(4, 13, 1, 10, date(2024, 6, 1), 1000.0, "East"),
]
STORED_BY_SECOND_RUN = [Sale(5, 14, 1, 4, date(2025, 1, 2), 29.5, "North")]
INVALID_SALE = Sale(6, quantity=None)
FIRST_BATCH = [
    *STORED_BY_FIRST_RUN,
    STORED_BY_FIRST_RUN[1],
    Sale(3, customer_id=99, region="West"),
    INVALID_SALE,
]
SECOND_BATCH = [Sale(1, product_id=5, region="West"), *STORED_BY_SECOND_RUN]

FIRST_SNAPSHOT = [
    Summary("East", 1, 10, 1000.0, 1000.0, RUN_1),
    Summary("North", 1, 5, 150.5, 75.25, RUN_1),
    Summary("South", 2, 1, 10.0, 10.0, RUN_1),
]
SECOND_SNAPSHOT = [
    Summary("East", 1, 10, 1000.0, 1000.0, RUN_2),
    Summary("North", 1, 9, 180.0, 60.0, RUN_2),
    Summary("South", 2, 1, 10.0, 10.0, RUN_2),
]


def test_batch_with_invalid_rows_is_cleaned_once_across_restarts(spark, warehouse):
    # The invalid rows are synthetic test data.
    invalid_sales = [
        Sale(None),
        Sale(None),
        Sale(7, region=None),
        Sale(8, sale_amount=NAN),
    ]
    run_with_injected_failures(
        make_df(spark, FIRST_BATCH + invalid_sales), warehouse.root, RUN_1
    )
    assert warehouse.clean.position().version == 1
    assert_rows(warehouse.clean.read().select("sale_id"), [(1,), (2,), (3,), (4,)])
    assert_rows(warehouse.fact.read(), STORED_BY_FIRST_RUN)
    assert_rows(warehouse.serving.read(), FIRST_SNAPSHOT)
    assert_rows(
        warehouse.quarantine.read().select(SALE_SCHEMA.names),
        [INVALID_SALE, *invalid_sales],
    )


def test_strict_run_loads_each_delivery_atomically(spark, warehouse):
    # The invalid rows are synthetic test data.
    batches = {
        WEEK_1: [Sale(1), Sale(1, customer_id=None), Sale(2, region="East")],
        WEEK_2: [Sale(3), Sale(4, sale_amount=NAN), Sale(1, sale_date="2024-02-30")],
        WEEK_3: [Sale(2), Sale(5)],
    }
    handover_rows = [
        sale.handed_over(delivery_date)
        for delivery_date, sales in batches.items()
        for sale in sales
    ]
    assert run_strict_backlog(
        make_df(spark, handover_rows, HANDOVER_SALE_SCHEMA), warehouse
    ) == [
        StrictOutcome(WEEK_1, 2, None, 2, fact_rows=2, history_rows=2, serving_rows=2),
        StrictOutcome(
            WEEK_2, 3, "bad_date", 0, fact_rows=2, history_rows=2, serving_rows=2
        ),
        StrictOutcome(WEEK_3, 2, None, 1, fact_rows=3, history_rows=4, serving_rows=4),
    ]
    assert_rows(warehouse.fact.read(), [Sale(1), Sale(2, region="East"), Sale(5)])
    assert not warehouse.quarantine.exists()
