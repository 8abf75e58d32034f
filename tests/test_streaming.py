"""Tests for exactly-once stream processing across file arrival patterns and restarts."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from salesflow.schemas import DELIVERED_SALE_SCHEMA, SALE_SCHEMA, SUMMARY_SCHEMA
from salesflow.streaming.ingest import incremental_ingest
from salesflow.streaming.serving import stream_history_to_serving
from salesflow.streaming.summaries import update_daily_revenue, update_live_summary
from salesflow.streaming.validation import (
    compute_quality_counts,
    read_routed_sales,
    route_sales,
)
from tests.comparing import assert_rows
from tests.samples import (
    NAN,
    RUN_1,
    RUN_2,
    WEEK_1,
    WEEK_2,
    Sale,
    Summary,
    make_df,
    write_rows,
)

OLD_DAY = date(1970, 1, 1)
FUTURE_DAY = date(2099, 1, 1)
FIRST_DELIVERY = [
    sale.delivered(WEEK_1)
    for sale in (Sale(1), Sale(2, sale_date=FUTURE_DAY), Sale(3, region=None))
]
SECOND_DELIVERY = [
    sale.delivered(WEEK_2)
    for sale in (Sale(1, quantity=1), Sale(3), Sale(4, sale_date=OLD_DAY))
]


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    return str(tmp_path / "checkpoint")


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_ingest_is_idempotent_on_micro_batch_replay_and_redelivery(
    spark, warehouse, inbox, checkpoint
):
    write_rows(inbox / "first.parquet", FIRST_DELIVERY, DELIVERED_SALE_SCHEMA)
    incremental_ingest(spark, str(inbox), warehouse, checkpoint)
    delete_last_commit(checkpoint)
    for name in ("second.parquet", "second_again.parquet"):
        write_rows(inbox / name, SECOND_DELIVERY, DELIVERED_SALE_SCHEMA)
        incremental_ingest(spark, str(inbox), warehouse, checkpoint)

    assert_rows(
        warehouse.fact.read(),
        [Sale(1), Sale(2, sale_date=FUTURE_DAY), Sale(3), Sale(4, sale_date=OLD_DAY)],
    )
    assert_rows(warehouse.quarantine.read(), [(*FIRST_DELIVERY[2], "null_region")])


@pytest.mark.parametrize(
    ("hot_key_rows", "passes"), [(100_000, 2), (500, 3)], ids=["ordinary ids", "hot id"]
)
def test_ingest_detects_invalid_rows_and_hot_keys_in_single_pass(
    spark, warehouse, inbox, checkpoint, monkeypatch, set_conf, hot_key_rows, passes
):
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture_query(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture_query)
    set_conf("spark.salesflow.hotKeyRows", hot_key_rows)
    # The invalid rows are synthetic test data.
    invalid_sales = [
        Sale(None),
        Sale(None),
        Sale(1, region=None),
        Sale(2, region="x" * 21),
        Sale(3, sale_amount=NAN),
    ]
    valid_sales = [
        Sale(1),
        Sale(1),
        Sale(4, region=""),
        *(Sale(0, customer_id=n) for n in range(2_000)),
    ]
    write_rows(
        inbox / "first.parquet",
        [sale.delivered() for sale in invalid_sales + valid_sales],
        DELIVERED_SALE_SCHEMA,
    )
    incremental_ingest(spark, str(inbox), warehouse, checkpoint)

    # The load reads hot-key rows separately, which adds a pass over the input.
    assert sum(
        progress.numInputRows for progress in queries[0].recentProgress
    ) == passes * len(invalid_sales + valid_sales)
    assert_rows(
        warehouse.fact.read(), [Sale(0, customer_id=0), Sale(1), Sale(4, region="")]
    )
    assert_rows(warehouse.quarantine.read().select(SALE_SCHEMA.names), invalid_sales)


def test_ingest_processes_new_file_with_old_modification_time(
    spark, warehouse, inbox, checkpoint
):
    write_rows(inbox / "recent.parquet", [Sale(1).delivered()], DELIVERED_SALE_SCHEMA)
    incremental_ingest(spark, str(inbox), warehouse, checkpoint)
    os.utime(
        write_rows(inbox / "old.parquet", [Sale(2).delivered()], DELIVERED_SALE_SCHEMA),
        (10**9, 10**9),
    )
    incremental_ingest(spark, str(inbox), warehouse, checkpoint)
    assert_rows(warehouse.fact.read(), [Sale(1), Sale(2)])


def test_subsequent_micro_batch_does_not_rescan_old_fact_files(
    spark, warehouse, tmp_path, inbox, checkpoint
):
    warehouse.fact.create(
        adopt=write_rows(tmp_path / "old.parquet", [Sale(1)], SALE_SCHEMA)
    )
    start_position = warehouse.fact.position()
    for last_id in (2, 3):
        write_rows(
            inbox / f"{last_id}.parquet",
            [Sale(n + 1).delivered() for n in range(last_id)],
            DELIVERED_SALE_SCHEMA,
        )
        incremental_ingest(spark, str(inbox), warehouse, checkpoint)
        # Deliberately corrupt the old fact file so that any subsequent read of it fails.
        (tmp_path / "old.parquet").write_bytes(b"unreadable")
    assert_rows(warehouse.fact.read_since(start_position), [Sale(2), Sale(3)])


def test_daily_revenue_includes_late_arriving_sales_and_ignores_duplicates(
    spark, tmp_path, inbox, checkpoint
):
    write_rows(inbox / "first.parquet", FIRST_DELIVERY, DELIVERED_SALE_SCHEMA)
    update_daily_revenue(spark, str(inbox), str(tmp_path), checkpoint)
    delete_last_commit(checkpoint)
    write_rows(inbox / "second.parquet", SECOND_DELIVERY, DELIVERED_SALE_SCHEMA)
    assert_rows(
        update_daily_revenue(spark, str(inbox), str(tmp_path), checkpoint),
        [
            ("North", date(2024, 6, 1), 2, 4, 200.0),
            ("North", FUTURE_DAY, 1, 2, 100.0),
            ("North", OLD_DAY, 1, 2, 100.0),
        ],
    )


def test_live_summary_counts_replayed_micro_batch_once(
    spark, tmp_path, inbox, checkpoint
):
    def refresh_summary():
        return update_live_summary(
            spark,
            str(inbox),
            str(tmp_path / "summary"),
            checkpoint,
            max_bytes_per_batch=1,
        )

    write_rows(
        inbox / "a.parquet",
        [Sale(1), Sale(2, sale_amount=NAN, region=None)],
        SALE_SCHEMA,
    )
    write_rows(
        inbox / "b.parquet", [Sale(3, sale_date=None, sale_amount=None)], SALE_SCHEMA
    )
    assert_rows(
        refresh_summary(), [("North", 1, 2, 4, 100.0, 100.0), (None, 1, 1, 2, NAN, NAN)]
    )
    delete_last_commit(checkpoint)
    write_rows(
        inbox / "c.parquet",
        [Sale(4, sale_amount=50.0), Sale(5, region=None)],
        SALE_SCHEMA,
    )
    assert_rows(
        refresh_summary(), [("North", 1, 3, 6, 150.0, 75.0), (None, 1, 2, 4, NAN, NAN)]
    )
    assert not Path(checkpoint, "state").exists()
    assert len(list((tmp_path / "summary").glob("v*"))) == 1


def test_route_sales_writes_each_row_to_exactly_one_output(
    spark, tmp_path, inbox, checkpoint
):
    output_path = str(tmp_path / "routed")
    write_rows(inbox / "first.parquet", FIRST_DELIVERY, DELIVERED_SALE_SCHEMA)
    route_sales(spark, str(inbox), output_path, checkpoint)
    delete_last_commit(checkpoint)
    multi_violation_row = Sale(None, sale_amount=NAN, region="x" * 21).delivered(WEEK_1)
    write_rows(
        inbox / "second.parquet",
        [*SECOND_DELIVERY, multi_violation_row],
        DELIVERED_SALE_SCHEMA,
    )
    route_sales(spark, str(inbox), output_path, checkpoint)
    assert_rows(
        compute_quality_counts(read_routed_sales(spark, output_path)),
        [(WEEK_1, 2, 2, 2, 1, 1), (WEEK_2, 3, 0, 0, 0, 0)],
    )


def test_each_distinct_history_row_is_published_once(
    spark, warehouse, inbox, checkpoint
):
    published_row = Summary()
    nan_row = Summary(total_amount=NAN)
    same_key_row = Summary(total_quantity=3)
    warehouse.serving.append(make_df(spark, [published_row], SUMMARY_SCHEMA))
    write_rows(
        inbox / "a.parquet",
        [published_row, nan_row, nan_row, Summary(region=None)],
        SUMMARY_SCHEMA,
    )
    stream_history_to_serving(spark, str(inbox), warehouse, checkpoint)
    delete_last_commit(checkpoint)
    write_rows(
        inbox / "b.parquet",
        [nan_row._replace(aggregation_date=RUN_1.replace(microsecond=5)), same_key_row],
        SUMMARY_SCHEMA,
    )
    stream_history_to_serving(spark, str(inbox), warehouse, checkpoint)

    assert_rows(warehouse.serving.read(), [published_row, nan_row, same_key_row])
    assert_rows(warehouse.set_aside.read(), [Summary(region=None)])


def test_history_table_can_be_used_as_streaming_source(spark, warehouse, checkpoint):
    history_table = warehouse.history.create()
    rows = [Summary(), Summary(aggregation_date=RUN_2)]
    for snapshot in ([], rows[:1], rows[1:]):
        history_table.append(make_df(spark, snapshot, SUMMARY_SCHEMA))
        stream_history_to_serving(
            spark, history_table.location(), warehouse, checkpoint
        )
    assert_rows(warehouse.serving.read(), rows)


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, warehouse, tmp_path
):
    for name in ("north", "south"):
        write_rows(
            tmp_path / name / "rows.parquet",
            [Sale(None, region=name).delivered()],
            DELIVERED_SALE_SCHEMA,
        )
        incremental_ingest(
            spark, str(tmp_path / name), warehouse, str(tmp_path / f"{name}_checkpoint")
        )
    assert_rows(warehouse.quarantine.read().select("region"), [("north",), ("south",)])
