"""Running aggregates and row numbers over groups of any size, up to a whole table."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    first,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from salesflow.sources.parquet import materialize

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_overall`` for each column in ``aggregates``.

    ``<column>_before`` aggregates the preceding rows in the group and is null for the first row.
    ``<column>_overall`` aggregates the whole group. Each function must be able to merge its own partial
    results, like ``sum``, ``min`` and ``max``, and ``order_by`` must be unique within a group.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    into evenly sized partitions. Each partition's starting offset is computed from one partial
    aggregate per partition and group, and the partitions are then processed in parallel.
    """
    group_key = struct(*keys) if keys else lit(0)
    partitioned = df.repartitionByRange(*keys, *order_by)
    # Range boundaries are sampled, so materialize to ensure both uses below see the same partitions.
    materialized = materialize(
        partitioned.withColumns({"_group": group_key, "_slice": spark_partition_id()})
    )

    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_aggs = materialized.groupBy("_group", "_slice").agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
    )
    offsets = partial_aggs.select(
        "_group",
        "_slice",
        lit(True).alias("_opens"),
        *(
            aggregate(name).over(offset_window).alias(name)
            for name, aggregate in aggregates.items()
        ),
        *(
            aggregate(name).over(group_window).alias(f"{name}_overall")
            for name, aggregate in aggregates.items()
        ),
    )

    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(desc_nulls_last("_opens"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    output_cols = {}
    for name, aggregate in aggregates.items():
        output_cols[f"{name}_before"] = aggregate(name).over(running_window)
        output_cols[f"{name}_overall"] = first(f"{name}_overall").over(running_window)
    with_offsets = materialized.unionByName(offsets, allowMissingColumns=True)
    return (
        with_offsets.withColumns(output_cols)
        .where(isnull("_opens"))
        .select(*df.columns, *output_cols)
    )


def assign_sequential_ids(
    df: DataFrame, column: str, start_id: int
) -> tuple[DataFrame, int]:
    """Materialize the rows and assign consecutive IDs from ``start_id`` without shuffling them.

    Returns the resulting DataFrame and its row count.
    """
    materialized = materialize(df.withColumn(column, monotonically_increasing_id()))
    partition_id = shiftright(column, _ROW_BITS).cast("int")
    counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0))),
            initial=start_id,
        )
    )
    offset = get(expr(f"array({', '.join(map(str, offsets))})"), partition_id)
    return materialized.withColumn(
        column, offset + col(column) % (1 << _ROW_BITS)
    ), sum(counts.values())
