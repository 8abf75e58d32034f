"""Compare every job and report expressible in SQL against its reference query in DuckDB."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from salesflow.plans import (
    corrections,
    restart_drill,
    snapshots,
    strict,
    text_import,
    upkeep,
    versions,
    warehouse,
    withdrawal,
)
from salesflow.reports import (
    customers,
    deliveries,
    entry_errors,
    feed_quality,
    history,
    revenue,
    sale_keys,
    typical_sale,
)
from salesflow.streaming import ingest, serving, summaries, validation
from tests.comparing import assert_matches_sql
from tests.settings import LARGE_SCALE_SETTINGS, changed_settings

SQL_BY_QUERY = {
    restart_drill.weekly_run_restart: restart_drill.CONTROL_TOTALS_SQL,
    strict.strict_weekly_run: strict.STRICT_OUTCOMES_SQL,
    warehouse.create_sales_tables: warehouse.TABLE_COLUMNS_SQL,
    snapshots.append_summary_snapshot: snapshots.STORED_SALES_SNAPSHOT_SQL,
    text_import.conform_text_sales: text_import.CONFORMED_TEXT_SQL,
    text_import.import_text_sales: text_import.IMPORTED_SALES_SQL,
    corrections.upsert_sale_corrections: corrections.MERGED_SALES_SQL,
    withdrawal.withdraw_delivery: withdrawal.ROLLED_BACK_SALES_SQL,
    versions.sale_version_history: versions.SALE_VERSIONS_SQL,
    snapshots.rebuild_snapshots: snapshots.RESTATED_HISTORY_SQL,
    upkeep.compact_fact_table: upkeep.MONTHLY_CONTROL_TOTALS_SQL,
    upkeep.compact_serving_table: upkeep.DEDUPLICATED_SERVING_SQL,
    upkeep.thin_summary_history: upkeep.MONTH_END_SNAPSHOTS_SQL,
    deliveries.batch_sales_summary: deliveries.DELIVERED_SALES_SUMMARY_SQL,
    deliveries.delivery_load_audit: deliveries.LOAD_AUDIT_SQL,
    deliveries.handover_precheck: deliveries.HANDOVER_FAULTS_SQL,
    deliveries.late_arrival_report: deliveries.LATE_ARRIVALS_SQL,
    sale_keys.delivered_key_violations: sale_keys.KEY_VIOLATIONS_SQL,
    sale_keys.ignored_corrections: sale_keys.IGNORED_CORRECTIONS_SQL,
    sale_keys.unrecovered_sales: sale_keys.UNRECOVERED_SALES_SQL,
    sale_keys.sale_id_gaps: sale_keys.SALE_ID_GAPS_SQL,
    feed_quality.range_rule_report: feed_quality.RANGE_VIOLATIONS_SQL,
    feed_quality.delivery_column_profile: feed_quality.COLUMN_PROFILE_SQL,
    entry_errors.region_spellings: entry_errors.REGION_SPELLINGS_SQL,
    entry_errors.mistyped_sales: entry_errors.PRICE_OUTLIERS_SQL,
    entry_errors.keyless_sales: entry_errors.SALES_WITHOUT_ID_SQL,
    history.current_summary: history.LATEST_METRICS_SQL,
    history.snapshot_changes: history.SNAPSHOT_CHANGES_SQL,
    history.reconcile_serving: history.SERVING_RECONCILIATION_SQL,
    history.snapshot_fact_audit: history.SNAPSHOT_RECONCILIATION_SQL,
    history.sales_against_snapshot: history.SALES_VS_PRIOR_AVERAGE_SQL,
    revenue.stored_sales_summary: revenue.SALES_SUMMARY_SQL,
    revenue.sales_subtotals: revenue.SUBTOTALS_SQL,
    revenue.weekly_region_trend: revenue.WEEKLY_TREND_SQL,
    revenue.moving_average_sale: revenue.TRAILING_TOTALS_SQL,
    revenue.top_products_by_region: revenue.TOP_PRODUCTS_SQL,
    revenue.product_revenue_share: revenue.REVENUE_SHARES_SQL,
    typical_sale.median_sale_amount: typical_sale.AMOUNT_PERCENTILES_SQL,
    typical_sale.clipped_average_sale: typical_sale.CLIPPED_AVERAGES_SQL,
    customers.customer_summary: customers.CUSTOMER_SUMMARY_SQL,
    customers.customer_cohort_retention: customers.COHORT_RETENTION_SQL,
    ingest.stream_ingest_sales: ingest.INGESTED_FACT_SQL,
    summaries.stream_running_summary: summaries.RUNNING_SUMMARY_SQL,
    summaries.stream_daily_revenue: summaries.DAILY_REVENUE_SQL,
    validation.stream_quarantine_sales: validation.QUALITY_COUNTS_SQL,
    serving.stream_publish_snapshots: serving.UNSERVED_ROWS_SQL,
}

SETTINGS_BY_DATA_DIR = {
    "small_dir": {},
    "odd_dir": LARGE_SCALE_SETTINGS
    | {"spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATA_DIR)
def comparisons(request, spark) -> dict[Callable, Future]:
    """Check the selected queries on one data directory, concurrently because small jobs leave cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(query: Callable) -> None:
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

    with changed_settings(
        spark, SETTINGS_BY_DATA_DIR[request.param]
    ), ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(compare, query)
            for query in SQL_BY_QUERY
            if query in selected
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
