"""Synthetic sales for trial runs and load tests."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, element_at, lit, pmod, xxhash64

# Value ranges for a typical sale; both bounds are inclusive.
CUSTOMER_ID_RANGE = (1, 100_000)
PRODUCT_ID_RANGE = (1, 1_000)
QUANTITY_RANGE = (1, 10)
AMOUNT_RANGE = (10, 1_000)
AGE_DAYS_RANGE = (0, 365)
REGIONS = ("North", "South", "East", "West")


def generate_sales(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    as_of: date,
    id_offset: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``num_rows`` sales with uniform, independent fields, dated in the year up to ``as_of``.

    IDs start at ``id_offset + 1``. Every other field is derived from a hash of the seed, column name
    and ID, so the output for a given seed is deterministic across partition counts and task retries.
    """

    def sample_uniform(column: str, low: int, high: int) -> Column:
        return low + pmod(xxhash64(lit(f"{seed}:{column}"), "id"), lit(high - low + 1))

    ids_df = spark.range(
        id_offset + 1, id_offset + num_rows + 1, numPartitions=partitions
    )
    return ids_df.select(
        col("id").alias("sale_id"),
        sample_uniform("customer_id", *CUSTOMER_ID_RANGE).alias("customer_id"),
        sample_uniform("product_id", *PRODUCT_ID_RANGE).alias("product_id"),
        sample_uniform("quantity", *QUANTITY_RANGE).cast("int").alias("quantity"),
        date_sub(
            lit(as_of), sample_uniform("sale_date", *AGE_DAYS_RANGE).cast("int")
        ).alias("sale_date"),
        (
            sample_uniform("sale_amount", AMOUNT_RANGE[0] * 100, AMOUNT_RANGE[1] * 100)
            / 100
        ).alias("sale_amount"),
        element_at(
            lit(list(REGIONS)), sample_uniform("region", 1, len(REGIONS)).cast("int")
        ).alias("region"),
    )
