"""A regional index of sale amounts, adjusted for product mix.

The log amount is modelled as the sum of product and region fixed effects, fitted by least squares.
Given the region effects, each product effect is a simple mean, which reduces the problem to a linear
system in the region effects. Building its matrix would require every pair of regions that share a
product. The conjugate gradient method needs only matrix-vector products, each a single pass over the
region-product totals. Since most regions sell most products, it converges in a few iterations.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    log,
    when,
)

from salesflow.errors import SalesflowError
from salesflow.functions.money import is_finite
from salesflow.operators.skew import MaterializedLookup
from salesflow.schemas import GROUP_KEY
from salesflow.sources import datasets
from salesflow.sources.parquet import materialize

# Convergence threshold for the largest absolute mean residual of any region, on the log scale.
_TOLERANCE = 1e-12


def region_price_index(sales: DataFrame) -> DataFrame:
    """Compute each region's ``amount_index`` relative to the region with the most sales.

    The index is null for regions not connected to that base region through a chain of shared products.
    """
    valid_sales = sales.where(
        is_finite("sale_amount") & (col("sale_amount") > 0)
    ).dropna(subset=list(GROUP_KEY))
    region_products = materialize(_aggregate_region_products(valid_sales))
    totals = region_products.groupBy("region").agg(
        F.sum("sales").alias("sale_count"), F.sum("excess").alias("residual")
    )
    totals = MaterializedLookup(totals).rows
    base_row = totals.orderBy(desc("sale_count"), "region").first()
    is_base = col("region") == lit(base_row and base_row.region)

    regions = _solve_region_effects(
        region_products, totals.withColumn("is_linked", is_base)
    )
    base_effect = regions.where(is_base).select("effect").scalar()
    amount_index = when(col("is_linked"), exp(col("effect") - base_effect))
    return regions.select("region", "sale_count", amount_index.alias("amount_index"))


def _aggregate_region_products(sales: DataFrame) -> DataFrame:
    """Aggregate by region and product: sale count, share of product sales, and sum of product-demeaned log amounts."""
    totals = sales.groupBy(*GROUP_KEY).agg(
        count("*").alias("sales"), F.sum(log("sale_amount")).alias("logs")
    )
    product_window = Window.partitionBy("product_id")
    share = col("sales") / F.sum("sales").over(product_window)
    demeaned_log_sum = col("logs") - share * F.sum("logs").over(product_window)
    return totals.select(
        *GROUP_KEY, "sales", share.alias("share"), demeaned_log_sum.alias("excess")
    )


def _solve_region_effects(region_products: DataFrame, regions: DataFrame) -> DataFrame:
    """Solve for ``effect`` by preconditioned conjugate gradient and propagate ``is_linked`` until both converge."""
    residual = col("residual")
    direction = col("direction")
    response = col("response")
    mean_residual = residual / col("sale_count")
    convergence_metrics = [
        F.sum(residual * mean_residual),
        F.max(F.abs(mean_residual)),
        count_if("is_linked"),
    ]

    regions = regions.withColumns({"effect": lit(0.0), "direction": mean_residual})
    norm_sq, max_residual, n_linked, n_regions = regions.agg(
        *convergence_metrics, count("*")
    ).first()
    has_new_links = True
    # In exact arithmetic, both the solver and link propagation need at most one iteration per region.
    for _ in range(10 * n_regions + 1):
        has_converged = n_regions == 0 or max_residual <= _TOLERANCE
        if has_converged and (n_linked == n_regions or not has_new_links):
            return regions
        regions = _with_response(region_products, regions)
        if not has_converged:
            step_size = norm_sq / regions.agg(F.sum(direction * response)).first()[0]
            updates = {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * response,
            }
            regions = regions.withColumns(updates)
        prev_norm_sq, prev_n_linked = norm_sq, n_linked
        norm_sq, max_residual, n_linked = regions.agg(*convergence_metrics).first()
        has_new_links = n_linked > prev_n_linked
        if not has_converged:
            regions = regions.withColumn(
                "direction", mean_residual + norm_sq / prev_norm_sq * direction
            )
    raise SalesflowError("the region effects did not converge")


def _with_response(region_products: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute ``response``, the system matrix multiplied by the search ``direction``, in one pass.

    The same pass propagates ``is_linked`` to every region that shares a product with a linked region.
    """
    product_window = Window.partitionBy("product_id")
    product_mean_direction = F.sum(col("share") * col("direction")).over(product_window)
    state_columns = ["region", "sale_count", "effect", "residual", "direction"]
    contributions = (
        MaterializedLookup(regions)
        .join_to(region_products, ["region"])
        .select(
            *state_columns,
            (col("sales") * (col("direction") - product_mean_direction)).alias(
                "response"
            ),
            bool_or("is_linked").over(product_window).alias("is_linked"),
        )
    )
    by_region = contributions.groupBy(*state_columns)
    return MaterializedLookup(
        by_region.agg(
            F.sum("response").alias("response"), bool_or("is_linked").alias("is_linked")
        )
    ).rows


def mix_adjusted_region_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regional amount index for the stored sales, adjusted for product mix."""
    return region_price_index(datasets.read_stored_sales(spark, data_dir))
