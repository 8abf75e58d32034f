"""Shared pieces of the ``*_SQL`` constants that stand beside the queries.

Those constants restate each result in plain DuckDB SQL over a data folder, with no regard for
scale. No job runs them; the tests compare every job with its own.
"""

SALE_VALUES = "customer_id, product_id, quantity, sale_date, sale_amount, region"
SALE_COLUMNS = f"sale_id, {SALE_VALUES}"
SUMMARY_COLUMNS = "region, product_id, total_quantity, total_amount, average_sale_amount, aggregation_date"
METRICS_DESC_ORDER = "total_quantity DESC NULLS LAST, total_amount DESC NULLS LAST, average_sale_amount DESC NULLS LAST"
HAS_LARGEST_METRICS = f"row_number() OVER (PARTITION BY region, product_id, aggregation_date ORDER BY {METRICS_DESC_ORDER}) = 1"


def any_null(columns: str) -> str:
    return "(" + " OR ".join(f"{name} IS NULL" for name in columns.split(", ")) + ")"


def money_sum(amount: str, over: str = "") -> str:
    """A sum in decimals, unless a NaN or an infinity decides it."""
    return (
        f"CASE WHEN bool_or(NOT isfinite({amount})) {over} THEN sum({amount}) {over} "
        f"ELSE CAST(sum(TRY_CAST({amount} AS DECIMAL(18, 2))) {over} AS DOUBLE) END"
    )


def parse_date_strict(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001' "
        f"THEN TRY_CAST({text} AS DATE) END"
    )


IS_VALID = (
    f"(NOT {any_null(SALE_COLUMNS)} AND length(region) <= 20 AND isfinite(sale_amount))"
)
RULE_VIOLATIONS = ", ".join(
    [
        *(
            f"CASE WHEN {name} IS NULL THEN 'null_{name}' END"
            for name in SALE_COLUMNS.split(", ")
        ),
        "CASE WHEN length(region) > 20 THEN 'region_too_long' END",
        "CASE WHEN NOT isfinite(sale_amount) THEN 'amount_not_finite' END",
    ]
)
TOTAL_QUANTITY = "CAST(sum(quantity) AS BIGINT) AS total_quantity"
TOTAL_AMOUNT = f"{money_sum('sale_amount')} AS total_amount"
AVERAGE_AMOUNT = (
    f"{money_sum('sale_amount')} / count(sale_amount) AS average_sale_amount"
)
METRICS = f"{TOTAL_QUANTITY}, {TOTAL_AMOUNT}, {AVERAGE_AMOUNT}"

FIRST_VALID_SALES = f"""(
    SELECT * FROM sales_raw WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY run_date, {SALE_VALUES}) = 1
)"""
NEW_SALES = (
    f"(SELECT * FROM {FIRST_VALID_SALES} ANTI JOIN sales_stored USING (sale_id))"
)
LOADED_FACT = f"(SELECT {SALE_COLUMNS} FROM sales_stored UNION ALL SELECT {SALE_COLUMNS} FROM {NEW_SALES})"
LOADED_SUMMARY = f"(SELECT region, product_id, {METRICS} FROM {LOADED_FACT} GROUP BY region, product_id)"
SERVABLE_HISTORY = f"""(
    SELECT * REPLACE (date_trunc('second', aggregation_date) AS aggregation_date)
    FROM summary_history WHERE NOT {any_null(SUMMARY_COLUMNS)}
)"""
