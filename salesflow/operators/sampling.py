"""Row limits and stratified random sampling for trial runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, shiftright, struct, xxhash64

from salesflow.operators.skew import MaterializedLookup

# The leading bits of a row's hash assign it uniformly to one of 65,536 buckets within its stratum.
_BUCKET_BITS = 16


def limit_rows(
    df: DataFrame, n: int = 100, order_by: Sequence[str | Column] | None = None
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the top ``n`` by ``order_by``, which is repeatable and avoids a full sort."""
    return (df if order_by is None else df.orderBy(*order_by)).limit(n)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` rows from each stratum of n rows.

    Adds ``sample_weight``, the stratum size divided by its sample size.

    Each row's unique ``key`` is hashed with the seed and the lowest hashes are selected, so the sample
    does not depend on input order or partitioning. To avoid sorting a whole stratum, rows are counted
    per hash bucket, the counts determine each bucket's quota, and only buckets with a positive quota
    are ranked.
    """
    key_hash = xxhash64(lit(seed), key)
    # Wrap the strata in a struct to make the join null-safe.
    hashed = df.withColumns(
        {
            "_stratum": struct(*strata),
            "_lot": key_hash,
            "_urn": shiftright(key_hash, 64 - _BUCKET_BITS),
        }
    )
    candidates = MaterializedLookup(
        _compute_bucket_quotas(hashed, downsample_factor)
    ).join_to(hashed, ["_stratum", "_urn"])
    row_number = F.row_number().over(
        Window.partitionBy("_stratum", "_urn").orderBy("_lot", key)
    )
    sampled = candidates.withColumn("_place", row_number).where(
        col("_place") <= col("_quota")
    )
    return sampled.select(*df.columns, "sample_weight")


def _compute_bucket_quotas(hashed: DataFrame, downsample_factor: int) -> DataFrame:
    """Return the buckets to sample, each with the number of rows still needed after the preceding buckets."""
    window = Window.partitionBy("_stratum").orderBy("_urn")
    n_total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_sample = ceil(n_total / downsample_factor)
    n_preceding = F.sum("count").over(window) - col("count")
    bucket_counts = hashed.groupBy("_stratum", "_urn").count()
    quotas = bucket_counts.select(
        "_stratum",
        "_urn",
        (n_sample - n_preceding).alias("_quota"),
        (n_total / n_sample).alias("sample_weight"),
    )
    return quotas.where(col("_quota") > 0)
