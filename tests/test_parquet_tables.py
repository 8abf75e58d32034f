"""Tests for Parquet tables: snapshot isolation, atomic writes and failure handling."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, avg, col, corr, count_distinct
from pyspark.sql.types import IntegerType

from salesflow.errors import IncompleteWriteError, MissingColumnsError, SalesflowError
from salesflow.schemas import SALE_SCHEMA, SUMMARY_SCHEMA, with_fields
from salesflow.sources import parquet, tables
from salesflow.sources.generator import REGIONS, generate_sales
from salesflow.sources.parquet import (
    parquet_scan,
    read_deliveries,
    create_scratch_dir,
    write_parquet,
)
from salesflow.sources.tables import ParquetTable, ensure_table, parquet_overwrite
from tests.comparing import assert_rows
from tests.samples import RUN_1, Sale, Summary, make_df, write_rows


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "sales"), SALE_SCHEMA)
    table.append(make_df(spark, [Sale(1)]))
    return table


def test_ensure_table_preserves_existing_rows(spark, table, tmp_path):
    assert_rows(ensure_table(spark, table.path, SALE_SCHEMA), [Sale(1)])
    empty_df = ensure_table(spark, str(tmp_path / "new"), SALE_SCHEMA)
    assert (empty_df.schema, empty_df.count()) == (SALE_SCHEMA, 0)


def test_reading_missing_table_fails(spark, tmp_path):
    with pytest.raises(SalesflowError, match="no table"):
        ParquetTable(spark, str(tmp_path), SALE_SCHEMA).read()


def test_reads_are_snapshot_isolated(spark, table):
    snapshot_df = table.read()
    assert table.append(make_df(spark, [Sale(2), Sale(3)])) == 2
    assert table.replace(table.read().where("sale_id > 1")) == 2
    assert_rows(snapshot_df, [Sale(1)])
    assert_rows(table.read(), [Sale(2), Sale(3)])


def test_empty_append_is_noop(spark, table):
    start = table.position()
    assert (table.append(make_df(spark, [])), table.position()) == (0, start)


def test_labelled_append_is_idempotent(spark, table):
    label = "week 1/a=b-c%20"
    assert [table.append(make_df(spark, [Sale(2)]), label) for _ in range(2)] == [1, 0]
    assert table.labels() == [label]
    assert_rows(table.read(), [Sale(1), Sale(2)])


@pytest.mark.parametrize("write", [ParquetTable.append, ParquetTable.replace])
def test_write_is_atomic_when_last_task_fails(spark, table, write):
    sales_df = generate_sales(spark, 1_000, 0, RUN_1.date(), partitions=16)
    with pytest.raises(PySparkException):
        write(table, sales_df.where(assert_true(col("sale_id") < 1_000).isNull()))
    assert_rows(table.read(), [Sale(1)])


def test_replace_is_not_committed_on_row_count_mismatch(spark, table):
    with pytest.raises(IncompleteWriteError):
        table.replace(make_df(spark, [Sale(2)]), expected_rows=2)
    assert_rows(table.read(), [Sale(1)])
    assert [Path(path).parent.name for path in table.obsolete_folders()] == ["_staging"]


def test_replace_validates_row_count_from_files_not_write_metrics(
    spark, table, monkeypatch
):
    monkeypatch.setattr(
        tables, "write_parquet", lambda df, *args: write_parquet(df.limit(1), *args) + 1
    )
    with pytest.raises(IncompleteWriteError):
        table.replace(make_df(spark, [Sale(2), Sale(3)]), expected_rows=2)
    assert_rows(table.read(), [Sale(1)])


def test_write_counts_rows_without_extra_job(spark, tmp_path):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        assert (
            write_parquet(make_df(spark, [Sale(1), Sale(2)]), str(tmp_path / "rows"))
            == 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) == 1


@pytest.mark.parametrize("partition_by", [(), ("region",)], ids=str)
@pytest.mark.parametrize(
    "sales", [[], [Sale(1), Sale(1), Sale(*[None] * 7), Sale(2, region="")]], ids=len
)
def test_reported_row_count_matches_written_files(spark, tmp_path, sales, partition_by):
    source_df = parquet_scan(
        spark, write_rows(tmp_path / "given.parquet", sales, SALE_SCHEMA), SALE_SCHEMA
    )
    for index, df in enumerate(
        [
            make_df(spark, sales),
            source_df.orderBy("sale_id"),
            source_df.hint("rebalance"),
        ]
    ):
        path = str(tmp_path / str(index))
        assert (
            write_parquet(df, path, partition_by)
            == parquet_scan(spark, path, SALE_SCHEMA).count()
            == len(sales)
        )


def test_read_since_returns_new_appends_and_fails_after_replace(spark, table):
    start = table.position()
    assert_rows(table.read_since(start), [])
    table.append(make_df(spark, [Sale(2)]))
    assert_rows(table.read_since(start), [Sale(2)])
    table.replace(table.read())
    with pytest.raises(SalesflowError, match="replaced"):
        table.read_since(start)


def test_external_dataset_is_read_in_place_and_never_modified(spark, tmp_path):
    external_path = write_rows(tmp_path / "old.parquet", [Sale(1)], SALE_SCHEMA)
    table = ParquetTable(spark, str(tmp_path / "sales"), SALE_SCHEMA).create(
        adopt=external_path
    )
    table.append(make_df(spark, [Sale(2)]))
    assert_rows(ParquetTable.open(spark, table.path).read(), [Sale(1), Sale(2)])
    table.replace(make_df(spark, [Sale(3)]))
    assert_rows(table.read(), [Sale(3)])
    assert_rows(parquet_scan(spark, external_path), [Sale(1)])


def test_timestamp_partition_column_preserves_microseconds(spark, tmp_path):
    rows = [Summary(), Summary(aggregation_date=RUN_1.replace(microsecond=120))]
    history = ParquetTable(
        spark, str(tmp_path), SUMMARY_SCHEMA, partition_by=("aggregation_date",)
    )
    history.append(make_df(spark, rows, SUMMARY_SCHEMA))
    assert_rows(history.read(), rows)


def test_overwrite_leaves_no_stale_rows(spark, tmp_path):
    parquet_overwrite(make_df(spark, [Sale(1), Sale(2)]), str(tmp_path))
    location = parquet_overwrite(make_df(spark, [Sale(3)]), str(tmp_path))
    assert_rows(parquet_scan(spark, location, SALE_SCHEMA), [Sale(3)])
    assert_rows(parquet_scan(spark, str(tmp_path), SALE_SCHEMA), [Sale(3)])
    assert_rows(
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)), [Sale(3)]
    )


def test_overwrite_supersedes_but_does_not_delete_data_from_another_process(
    spark, tmp_path, monkeypatch
):
    previous_location = parquet_overwrite(make_df(spark, [Sale(1)]), str(tmp_path))
    monkeypatch.setattr(tables, "_own_folders", set())
    assert_rows(
        parquet_scan(
            spark,
            parquet_overwrite(make_df(spark, [Sale(2)]), str(tmp_path)),
            SALE_SCHEMA,
        ),
        [Sale(2)],
    )
    assert ParquetTable.open(spark, str(tmp_path)).obsolete_folders() == [
        previous_location
    ]


def test_overwrite_rejects_directory_with_unmanaged_files(spark, tmp_path):
    write_rows(tmp_path / "theirs.parquet", [Sale(1)], SALE_SCHEMA)
    with pytest.raises(SalesflowError, match="theirs.parquet"):
        parquet_overwrite(make_df(spark, [Sale(2)]), str(tmp_path))
    assert_rows(parquet_scan(spark, str(tmp_path)), [Sale(1)])


def test_read_deliveries_allows_int_ids_and_missing_run_date_but_requires_sale_columns(
    spark, tmp_path
):
    int_ids_path = write_rows(
        tmp_path / "narrow.parquet",
        [Sale(1)],
        with_fields(SALE_SCHEMA, sale_id=IntegerType()),
    )
    assert_rows(read_deliveries(spark, int_ids_path), [Sale(1).delivered(None)])
    with pytest.raises(MissingColumnsError, match="region"):
        read_deliveries(
            spark,
            write_rows(tmp_path / "short.parquet", [Sale(1)[:-1]], SALE_SCHEMA[:-1]),
        )


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_dir_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(parquet, "shared_folder", lambda _spark: None)
    monkeypatch.setattr(parquet, "runs_on_one_machine", lambda _spark: False)
    with pytest.raises(SalesflowError, match="spark.checkpoint.dir"):
        create_scratch_dir(spark)


def test_generated_sales_depend_on_seed_not_partition_count(spark):
    sales = generate_sales(spark, 500, 1, RUN_1.date(), partitions=1).collect()
    assert_rows(generate_sales(spark, 500, 1, RUN_1.date(), partitions=8), sales)
    assert not set(generate_sales(spark, 500, 2, RUN_1.date()).collect()) & set(sales)


def test_generated_sales_cover_expected_value_ranges(spark):
    sales_df = generate_sales(spark, 2_000_000, 0, date(2025, 1, 7), id_offset=2**31)
    expected_min = Sale(2**31 + 1, 1, 1, 1, date(2024, 1, 8), 10.0, min(REGIONS))
    expected_max = Sale(
        2**31 + 2_000_000, 100_000, 1_000, 10, date(2025, 1, 7), 1_000.0, max(REGIONS)
    )
    assert_rows(sales_df.agg(*map(F.min, SALE_SCHEMA.names)), [expected_min])
    assert_rows(sales_df.agg(*map(F.max, SALE_SCHEMA.names)), [expected_max])
    group_count, mean, correlation = sales_df.agg(
        count_distinct("region", "product_id"),
        avg("sale_amount"),
        corr("quantity", "sale_amount"),
    ).first()
    assert (group_count, mean, correlation) == (
        4_000,
        pytest.approx(505, abs=1),
        pytest.approx(0, abs=0.005),
    )
