"""Revenue reports on the stored sales: totals, subtotals, trends and rankings.

Every report pre-aggregates the sales, so window functions process one row per week, day or product,
regardless of how many sales a region or product has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    try_divide,
    unix_date,
)

from salesflow import sql_fragments as sql
from salesflow.functions.money import from_cents, is_finite
from salesflow.functions.times import week_start
from salesflow.operators.running import add_running_aggregates
from salesflow.operators.totals import (
    merge_totals_exprs,
    aggregate_sale_totals,
    summarise_sales_by,
    sum_totals_over_window,
    with_amount_metrics,
)
from salesflow.schemas import METRIC_COLUMNS, GROUP_KEY
from salesflow.sources import datasets


def compute_subtotals(sales: DataFrame) -> DataFrame:
    """Summarise sales by region and product, by region, by product and overall, labelled by ``total_level``."""
    # A cube over empty input returns no rows. This zero-count row preserves the grand total in that case.
    zero_count_row = sales.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("sale_count")
    )
    group_totals = aggregate_sale_totals(sales, GROUP_KEY).unionByName(
        zero_count_row, allowMissingColumns=True
    )
    level = get(
        lit(["region_product", "region", "product", "all"]), grouping_id().cast("int")
    )
    cube = group_totals.cube(*GROUP_KEY).agg(
        level.alias("total_level"), *merge_totals_exprs()
    )
    subtotals = cube.where((col("sale_count") > 0) | (col("total_level") == "all"))
    return with_amount_metrics(subtotals).select(
        "total_level", *GROUP_KEY, "sale_count", *METRIC_COLUMNS
    )


def compute_weekly_trend(sales: DataFrame) -> DataFrame:
    """Compute weekly revenue per region and its week-over-week change (null if the prior week has no sales)."""
    dated_sales = sales.where(isnotnull("sale_date") & is_finite("sale_amount"))
    weekly_totals = with_amount_metrics(
        aggregate_sale_totals(
            dated_sales, ["region", week_start("sale_date").alias("week_start")]
        )
    )
    prior_week_window = (
        Window.partitionBy("region")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    change = from_cents(
        col("total_cents") - F.sum("total_cents").over(prior_week_window)
    ).alias("amount_change")
    return weekly_totals.select(
        "region",
        "week_start",
        "sale_count",
        "total_amount",
        "average_sale_amount",
        change,
    )


def compute_trailing_totals(sales: DataFrame, days: int = 28) -> DataFrame:
    """Compute revenue and average sale amount over the trailing ``days`` for each product and sale date."""
    daily_totals = aggregate_sale_totals(
        _filter_priced_sales(sales).where(isnotnull("sale_date")),
        ["product_id", "sale_date"],
    )
    window = Window.partitionBy("product_id").orderBy("day").rangeBetween(1 - days, 0)
    trailing_totals = with_amount_metrics(
        sum_totals_over_window(
            daily_totals.withColumn("day", unix_date("sale_date")), window
        )
    )
    return trailing_totals.select(
        "product_id", "sale_date", "sale_count", "total_amount", "average_sale_amount"
    )


def get_top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue in each region. Each task emits only its local top ``k``."""
    totals = with_amount_metrics(
        aggregate_sale_totals(_filter_priced_sales(sales), GROUP_KEY)
    )
    rank = row_number().over(
        Window.partitionBy("region").orderBy(desc("total_cents"), "product_id")
    )
    ranked = totals.select(
        "region", rank.alias("revenue_rank"), "product_id", "sale_count", "total_amount"
    )
    return ranked.where(col("revenue_rank") <= k)


def compute_revenue_shares(sales: DataFrame) -> DataFrame:
    """Rank all products by revenue and compute their individual and cumulative revenue shares."""
    product_totals = aggregate_sale_totals(_filter_priced_sales(sales), ["product_id"])
    ranked = add_running_aggregates(
        product_totals.select("product_id", "total_cents", lit(1).alias("products")),
        keys=[],
        order_by=[desc("total_cents"), "product_id"],
        aggregates={"products": F.sum, "total_cents": F.sum},
    )
    product_cents = col("total_cents")
    overall_cents = col("total_cents_overall")
    return ranked.fillna(0, ["products_before", "total_cents_before"]).select(
        "product_id",
        from_cents(product_cents).alias("total_amount"),
        (col("products_before") + 1).alias("revenue_rank"),
        try_divide(product_cents, overall_cents).alias("revenue_share"),
        try_divide(col("total_cents_before") + product_cents, overall_cents).alias(
            "cumulative_share"
        ),
    )


def _filter_priced_sales(sales: DataFrame) -> DataFrame:
    return sales.where(isnotnull("product_id") & is_finite("sale_amount"))


def stored_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity, revenue and average amount of all stored sales by region and product."""
    return summarise_sales_by(datasets.read_stored_sales(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored sales at all four grouping levels of region and product."""
    return compute_subtotals(datasets.read_stored_sales(spark, data_dir))


def weekly_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's weekly revenue, average sale amount and week-over-week revenue change."""
    return compute_weekly_trend(datasets.read_stored_sales(spark, data_dir))


def moving_average_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue and average sale amount over the trailing 28 days."""
    return compute_trailing_totals(datasets.read_stored_sales(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each region."""
    return get_top_products(datasets.read_stored_sales(spark, data_dir))


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue share to show revenue concentration (Pareto analysis)."""
    return compute_revenue_shares(datasets.read_stored_sales(spark, data_dir))


SALES_SUMMARY_SQL = f"""
SELECT region, product_id, count(*) AS sale_count, {sql.METRICS} FROM sales_stored GROUP BY region, product_id
"""

SUBTOTALS_SQL = f"""
SELECT ['region_product', 'region', 'product', 'all'][grouping(region, product_id) + 1] AS total_level,
       region, product_id, count(*) AS sale_count, {sql.METRICS}
FROM sales_stored GROUP BY CUBE (region, product_id)
"""

WEEKLY_TREND_SQL = f"""
WITH weeks AS (
    SELECT region, CAST(date_trunc('week', sale_date) AS DATE) AS week_start, count(*) AS sale_count,
           {sql.TOTAL_AMOUNT}, {sql.AVERAGE_AMOUNT}
    FROM sales_stored WHERE sale_date IS NOT NULL AND isfinite(sale_amount) GROUP BY region, week_start
)
SELECT w.*, round(w.total_amount - b.total_amount, 2) AS amount_change
FROM weeks w LEFT JOIN weeks b ON w.region IS NOT DISTINCT FROM b.region AND b.week_start = w.week_start - 7
"""

_PRICED_SALES = "sales_stored WHERE product_id IS NOT NULL AND isfinite(sale_amount)"

TRAILING_TOTALS_SQL = f"""
SELECT DISTINCT product_id, sale_date, count(*) OVER period AS sale_count,
       {sql.money_sum("sale_amount", "OVER period")} AS total_amount,
       total_amount / sale_count AS average_sale_amount
FROM {_PRICED_SALES} AND sale_date IS NOT NULL
WINDOW period AS (PARTITION BY product_id ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING)
"""

TOP_PRODUCTS_SQL = f"""
SELECT region,
       CAST(row_number() OVER (PARTITION BY region ORDER BY total_amount DESC, product_id) AS INTEGER)
           AS revenue_rank,
       product_id, sale_count, total_amount
FROM (SELECT region, product_id, count(*) AS sale_count, {sql.TOTAL_AMOUNT} FROM {_PRICED_SALES} GROUP BY ALL)
QUALIFY revenue_rank <= 10
"""

REVENUE_SHARES_SQL = f"""
WITH products AS (
    SELECT product_id, {sql.TOTAL_AMOUNT} FROM {_PRICED_SALES} GROUP BY product_id
), overall AS (
    SELECT nullif({sql.money_sum("total_amount")}, 0) FROM products
)
SELECT product_id, total_amount, row_number() OVER ranking AS revenue_rank,
       total_amount / (FROM overall) AS revenue_share,
       {sql.money_sum("total_amount", "OVER ranking")} / (FROM overall) AS cumulative_share
FROM products WINDOW ranking AS (ORDER BY total_amount DESC, product_id)
"""
