"""Strict weekly job for feeds that must be fully valid: no quarantine, and one invalid row rejects the delivery."""

import logging
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, count, lit, when

from salesflow import sql_fragments as sql
from salesflow.errors import BatchRejectedError
from salesflow.functions.conditions import any_null
from salesflow.functions.times import scheduled_time
from salesflow.operators.conform import conform_schema, parse_dates
from salesflow.operators.validate import (
    amount_not_finite,
    sale_date_malformed,
    region_too_long,
)
from salesflow.plans.cleaning import clean_batch
from salesflow.plans.loading import insert_unseen
from salesflow.plans.publishing import publish_snapshots
from salesflow.plans.run_log import RunEntry
from salesflow.plans.warehouse import Warehouse, create_scratch_warehouse
from salesflow.plans.weekly import append_all_time_snapshot, deliveries_in_order
from salesflow.schemas import CLEAN_SALE_SCHEMA, HANDOVER_SALE_SCHEMA
from salesflow.sources import datasets
from salesflow.sources.parquet import parquet_scan
from salesflow.sources.tables import parquet_overwrite

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "run_date date, clean_rows long, refusal string, inserted_rows long, "
    "fact_rows long, history_rows long, serving_rows long"
)


@dataclass(frozen=True)
class StrictOutcome:
    """The result of a strict run, including any rejection reason and the main tables' final row counts."""

    run_date: date
    clean_rows: int
    refusal: str | None
    inserted_rows: int
    fact_rows: int
    history_rows: int
    serving_rows: int


def run_strict_load(
    delivery: DataFrame, warehouse: Warehouse, run_date: date
) -> StrictOutcome:
    """Clean a delivery, then load, summarise and publish it if no cleaned row violates a constraint.

    A rejected run leaves the three main tables unchanged and can be retried with a corrected delivery.
    """
    warehouse.create_tables()
    run_time = scheduled_time(run_date)
    run = RunEntry(warehouse, run_time)
    conformed_df = conform_schema(
        delivery.withColumn("run_date", lit(run_date)), HANDOVER_SALE_SCHEMA
    )
    clean_path = parquet_overwrite(clean_batch(conformed_df), warehouse.clean.path)

    clean_df = parquet_scan(warehouse.spark, clean_path, CLEAN_SALE_SCHEMA)
    clean_count, rejection_reason = _check_constraints(clean_df)
    inserted_count = 0
    if not rejection_reason:
        if run.is_summarised and not run.is_recorded():
            raise BatchRejectedError(
                f"the history has a snapshot of {run_time} that no run of this delivery made"
            )
        run.claim(clean_df)
        if not run.is_summarised:
            sales = parse_dates(clean_df, "sale_date").withColumn(
                "run_date", lit(run_date)
            )
            inserted_count = insert_unseen(sales, warehouse.fact)
            append_all_time_snapshot(warehouse, run_time)
        publish_snapshots(warehouse.history, warehouse.serving, warehouse.set_aside)

    table_counts = (table.count() for table in warehouse.main_tables().values())
    outcome = StrictOutcome(
        run_date, clean_count, rejection_reason, inserted_count, *table_counts
    )
    log.info("%s", outcome)
    return outcome


def run_strict_backlog(
    deliveries: DataFrame, warehouse: Warehouse
) -> list[StrictOutcome]:
    """Run a strict load for each ``run_date``, oldest first. A rejected run does not block later ones."""
    backlog = deliveries_in_order(conform_schema(deliveries, HANDOVER_SALE_SCHEMA))
    return [
        run_strict_load(delivery, warehouse, run_date) for run_date, delivery in backlog
    ]


def _check_constraints(clean_df: DataFrame) -> tuple[int, str | None]:
    """Return the row count and the most severe constraint violation, if any."""
    violation_conditions = {
        "null_value": any_null(CLEAN_SALE_SCHEMA.names),
        "bad_date": sale_date_malformed(),
        "long_region": region_too_long(),
        "non_finite_amount": amount_not_finite(),
    }
    most_severe_violation = coalesce(
        *(
            when(bool_or(condition), name)
            for name, condition in violation_conditions.items()
        )
    )
    return tuple(clean_df.agg(count("*"), most_severe_violation).first())


def strict_weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each handover batch in strict mode on top of the stored sales, and return one outcome per run."""
    outcomes = run_strict_backlog(
        datasets.handover(spark, data_dir),
        create_scratch_warehouse(spark, data_dir, "fact"),
    )
    return spark.createDataFrame(list(map(astuple, outcomes)), _OUTCOME_SCHEMA)


STRICT_OUTCOMES_SQL = f"""
WITH clean AS (
    SELECT * FROM sales_handover
    QUALIFY row_number() OVER (PARTITION BY run_date, sale_id ORDER BY {sql.SALE_VALUES}) = 1
), runs AS (
    SELECT run_date, count(*) AS clean_rows,
           CASE WHEN bool_or({sql.any_null(sql.SALE_COLUMNS)}) THEN 'null_value'
                WHEN bool_or({sql.parse_date_strict("sale_date")} IS NULL) THEN 'bad_date'
                WHEN bool_or(length(region) > 20) THEN 'long_region'
                WHEN bool_or(NOT isfinite(sale_amount)) THEN 'non_finite_amount' END AS refusal
    FROM clean GROUP BY run_date
), fact AS (
    SELECT region, product_id, quantity, sale_amount, DATE '-infinity' AS stored_on FROM sales_stored
    UNION ALL
    SELECT region, product_id, quantity, sale_amount, run_date
    FROM clean JOIN runs USING (run_date) ANTI JOIN sales_stored USING (sale_id) WHERE refusal IS NULL
    QUALIFY run_date = min(run_date) OVER (PARTITION BY sale_id)
), history AS (
    SELECT run_date AS taken_on,
           region IS NOT NULL AND product_id IS NOT NULL AND count(quantity) > 0 AND count(sale_amount) > 0 AS is_served
    FROM fact JOIN runs ON stored_on <= run_date AND refusal IS NULL GROUP BY run_date, region, product_id
)
SELECT *, (SELECT count(*) FROM fact WHERE stored_on = run_date) AS inserted_rows,
       (SELECT count(*) FROM fact WHERE stored_on <= run_date) AS fact_rows,
       (SELECT count(*) FROM history WHERE taken_on <= run_date) AS history_rows,
       (SELECT count(*) FROM history WHERE taken_on <= run_date AND is_served) AS serving_rows
FROM runs
"""
