"""Registry of the reports and models available to ``salesflow report``, and their input tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from salesflow.errors import SalesflowError
from salesflow.models import (
    demand,
    recommendations,
    region_index,
    repeat_purchase,
    sale_amount,
    segments,
)
from salesflow.operators.conform import conform_schema
from salesflow.operators.dedup import get_first_valid_sales
from salesflow.operators.totals import summarise_sales_by
from salesflow.plans.versions import build_sale_versions
from salesflow.plans.warehouse import Warehouse
from salesflow.reports import (
    customers,
    deliveries,
    entry_errors,
    estimates,
    feed_quality,
    history,
    revenue,
    sale_keys,
    typical_sale,
)
from salesflow.schemas import DELIVERED_SALE_SCHEMA, HANDOVER_SALE_SCHEMA
from salesflow.sources.parquet import parquet_scan


@dataclass(frozen=True)
class ReportInputs:
    """Inputs available to a report. Tables are opened lazily, on access."""

    warehouse: Warehouse
    source: str | None
    as_of: date

    @property
    def sales(self) -> DataFrame:
        return self.warehouse.fact.read()

    @property
    def history(self) -> DataFrame:
        return self.warehouse.history.read()

    @property
    def serving(self) -> DataFrame:
        return self.warehouse.serving.read()

    @property
    def delivered(self) -> DataFrame:
        return self._source_as(DELIVERED_SALE_SCHEMA)

    @property
    def handover(self) -> DataFrame:
        return self._source_as(HANDOVER_SALE_SCHEMA)

    def _source_as(self, schema: StructType) -> DataFrame:
        if self.source is None:
            raise SalesflowError(
                "this report reads deliveries; name them with --source"
            )
        return conform_schema(parquet_scan(self.warehouse.spark, self.source), schema)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "delivery-summary": lambda ctx: summarise_sales_by(
        get_first_valid_sales(ctx.delivered)
    ),
    "load-audit": lambda ctx: deliveries.reconcile_row_counts(ctx.delivered, ctx.sales),
    "handover-precheck": lambda ctx: deliveries.precheck_batches(
        ctx.handover, ctx.sales
    ),
    "late-arrivals": lambda ctx: deliveries.summarise_late_arrivals(
        ctx.delivered, ctx.sales
    ),
    "key-violations": lambda ctx: sale_keys.find_conflicting_keys(ctx.delivered),
    "ignored-corrections": lambda ctx: sale_keys.find_changed_stored_sales(
        ctx.delivered, ctx.sales
    ),
    "unrecovered-sales": lambda ctx: sale_keys.find_never_valid_sales(
        ctx.delivered, ctx.sales
    ),
    "sale-versions": lambda ctx: build_sale_versions(ctx.sales, ctx.delivered),
    "id-gaps": lambda ctx: sale_keys.find_sale_id_gaps(ctx.sales, ctx.delivered),
    "range-rules": lambda ctx: feed_quality.count_rule_violations(
        ctx.delivered, feed_quality.range_rules()
    ),
    "column-profile": lambda ctx: feed_quality.profile_columns(ctx.delivered),
    "amount-quantiles": lambda ctx: estimates.estimate_amount_quantiles(ctx.delivered),
    "region-spellings": lambda ctx: entry_errors.summarise_region_spellings(ctx.sales),
    "mistyped-sales": lambda ctx: entry_errors.find_price_outliers(ctx.sales),
    "keyless-sales": lambda ctx: entry_errors.find_sales_without_id(
        ctx.delivered, ctx.sales
    ),
    "current-summary": lambda ctx: history.get_latest_metrics(ctx.serving),
    "snapshot-changes": lambda ctx: history.compute_snapshot_deltas(ctx.history),
    "reconcile-serving": lambda ctx: history.reconcile_serving_with_history(
        ctx.history, ctx.serving
    ),
    "snapshot-audit": lambda ctx: history.reconcile_snapshot_with_sales(
        ctx.history, ctx.sales
    ),
    "against-snapshot": lambda ctx: history.compare_with_prior_average(
        ctx.sales, ctx.history
    ),
    "summary": lambda ctx: summarise_sales_by(ctx.sales),
    "subtotals": lambda ctx: revenue.compute_subtotals(ctx.sales),
    "weekly-trend": lambda ctx: revenue.compute_weekly_trend(ctx.sales),
    "moving-average": lambda ctx: revenue.compute_trailing_totals(ctx.sales),
    "top-products": lambda ctx: revenue.get_top_products(ctx.sales),
    "revenue-shares": lambda ctx: revenue.compute_revenue_shares(ctx.sales),
    "median-sale": lambda ctx: typical_sale.compute_amount_percentiles(ctx.sales),
    "clipped-average": lambda ctx: typical_sale.compute_sigma_clipped_averages(
        ctx.sales
    ),
    "customers": lambda ctx: customers.summarise_customers(ctx.sales),
    "cohorts": lambda ctx: customers.compute_cohort_retention(ctx.sales),
    "distinct-customers": lambda ctx: estimates.estimate_customers_per_group(ctx.sales),
    "customer-reach": lambda ctx: estimates.estimate_customer_reach(
        estimates.build_customer_sketches(ctx.sales)
    ),
    "trial-sample": lambda ctx: estimates.sample_sales_by_region(ctx.sales),
    "region-index": lambda ctx: region_index.region_price_index(ctx.sales),
    "segments": lambda ctx: segments.segment_customers(ctx.sales),
    "demand-forecast": lambda ctx: demand.forecast_demand(ctx.sales, ctx.as_of),
    "demand-backtest": lambda ctx: demand.backtest_demand(ctx.sales, as_of=ctx.as_of),
    "expected-amounts": lambda ctx: sale_amount.predict_amounts(ctx.sales, ctx.as_of),
    "repeat-purchases": lambda ctx: repeat_purchase.score_repeat_purchases(
        ctx.sales, ctx.as_of
    ),
    "recommendations": lambda ctx: recommendations.recommend_products(ctx.sales),
    "recommendation-backtest": lambda ctx: recommendations.backtest_recommendations(
        ctx.sales, as_of=ctx.as_of
    ),
}
