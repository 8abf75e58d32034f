"""Primary key enforcement as DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import IntegralType

from salesflow.functions.conditions import any_null
from salesflow.operators.id_sets import exclude_ids
from salesflow.operators.skew import salted_join


def filter_new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], salted: bool = False
) -> DataFrame:
    """Return batch rows whose key is not in the target. Null keys and duplicate new keys are kept.

    Only the target's key columns are read, and they are reduced before the shuffle: a single integer
    key is packed into a bitmap, and any other key is deduplicated. Set ``salted`` if the batch has
    not already been reduced to a few rows per key.
    """
    if len(keys) == 1 and all(
        isinstance(df.schema[keys[0]].dataType, IntegralType) for df in (batch, target)
    ):
        return exclude_ids(batch, target, keys[0], salted)
    target_keys = target.select(*keys).distinct()
    new_rows = (
        salted_join(batch, target_keys, keys, "anti")
        if salted
        else batch.join(target_keys, list(keys), "anti")
    )
    return new_rows.select(batch.columns)


def find_key_violations(
    df: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    copies: Column | None = None
) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count`` and any extra aggregates.

    For pre-aggregated input, ``copies`` is the number of rows each input row represents (default 1).
    """
    row_count = count("*") if copies is None else F.sum(copies)
    key_counts = df.groupBy(*keys).agg(row_count.alias("row_count"), *extra_aggs)
    return key_counts.where((col("row_count") > 1) | any_null(keys))
