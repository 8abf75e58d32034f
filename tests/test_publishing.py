"""Tests for table maintenance: serving table deduplication, history archival and fact table compaction."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesflow.errors import IncompleteWriteError
from salesflow.plans.restart_drill import InjectedFailure, inject_write_failure
from salesflow.plans.upkeep import (
    archive_old_snapshots,
    deduplicate_serving_table,
    rewrite_by_month,
    sort_by_sale_id,
)
from salesflow.schemas import SALE_SCHEMA, SUMMARY_SCHEMA
from salesflow.sources.generator import generate_sales
from salesflow.sources.tables import ParquetTable
from tests.comparing import assert_rows
from tests.samples import NAN, RUN_2, Sale, Summary, make_df, write_rows


class LossyTable(ParquetTable):
    """A table stub that reports appended rows as written without persisting them."""

    def append(self, df, label=None):
        return df.count()


def read_values_per_file(table: ParquetTable, column: str) -> list[list]:
    files = sorted(Path(table.location()).rglob("*.parquet"))
    return [pq.ParquetFile(file).read([column])[column].to_pylist() for file in files]


def test_failed_compaction_leaves_serving_table_readable(spark, warehouse):
    warehouse.serving.append(make_df(spark, [Summary()] * 3, SUMMARY_SCHEMA))
    with pytest.raises(InjectedFailure):
        deduplicate_serving_table(inject_write_failure(warehouse, "serving").serving)
    assert_rows(warehouse.serving.read(), [Summary()] * 3)


def test_rows_are_archived_exactly_once_after_failure_and_retry(spark, warehouse):
    retained_rows = [
        Summary(aggregation_date=RUN_2),
        Summary(region=None, aggregation_date=datetime(2024, 1, 9)),
    ]
    rows_to_archive = [Summary(), Summary(), Summary(product_id=None)]
    warehouse.history.append(
        make_df(spark, retained_rows + rows_to_archive, SUMMARY_SCHEMA)
    )
    with pytest.raises(InjectedFailure):
        archive_old_snapshots(
            inject_write_failure(warehouse, "history").history, warehouse.archive
        )
    assert_rows(warehouse.history.read(), retained_rows + rows_to_archive)

    assert [
        archive_old_snapshots(warehouse.history, warehouse.archive) for _ in range(2)
    ] == [3, 0]
    assert_rows(warehouse.history.read(), retained_rows)
    assert_rows(warehouse.archive.read(), rows_to_archive)


def test_history_is_preserved_when_archive_write_is_incomplete(
    spark, warehouse, tmp_path
):
    warehouse.history.append(
        make_df(spark, [Summary(), Summary(aggregation_date=RUN_2)], SUMMARY_SCHEMA)
    )
    with pytest.raises(IncompleteWriteError):
        archive_old_snapshots(
            warehouse.history,
            LossyTable(spark, str(tmp_path / "lossy"), SUMMARY_SCHEMA),
        )
    assert warehouse.history.count() == 2


def test_sorting_fact_table_compacts_appends_and_preserves_rows(
    spark, warehouse, tmp_path, at_scale
):
    sales = [Sale(sale_id, region=None, sale_amount=NAN) for sale_id in range(-30, 30)]
    fact = warehouse.fact.create(
        adopt=write_rows(tmp_path / "old.parquet", sales[::3], SALE_SCHEMA)
    )
    for start in (1, 2):
        fact.append(make_df(spark, sales[start::3]))

    assert (sort_by_sale_id(fact), fact.position().appends) == (len(sales), 1)
    assert [
        sale_id for ids in read_values_per_file(fact, "sale_id") for sale_id in ids
    ] == list(range(-30, 30))
    assert_rows(fact.read(), sales)


def test_rewrite_by_month_splits_only_large_partitions_into_multiple_files(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    set_conf("spark.sql.shuffle.partitions", 64)
    sales_df = generate_sales(
        spark, 600_000, 0, date(2024, 12, 31), partitions=16
    ).where("month(sale_date) = 12")
    sales_df = sales_df.union(
        make_df(spark, [*(Sale(-n) for n in range(16)), Sale(-99, sale_date=None)])
    )
    monthly_table = rewrite_by_month(sales_df, str(tmp_path))

    partition_dirs = Path(monthly_table.location()).glob("*/sale_month=*")
    file_counts = {
        path.name.partition("=")[2]: len(list(path.glob("*.parquet")))
        for path in partition_dirs
    }
    assert file_counts.pop("2024-12-01") > 2
    assert file_counts == {"2024-06-01": 1, "__HIVE_DEFAULT_PARTITION__": 1}
