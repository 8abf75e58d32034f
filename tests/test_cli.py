"""End-to-end tests that invoke the CLI as a scheduler would."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import pytest

from salesflow.cli.main import main
from salesflow.cli.reports import REPORTS
from salesflow.plans.warehouse import create_scratch_warehouse
from salesflow.schemas import (
    DELIVERED_SALE_SCHEMA,
    HANDOVER_SALE_SCHEMA,
    SALE_SCHEMA,
    SUMMARY_SCHEMA,
    TEXT_SALE_SCHEMA,
)
from salesflow.sources.datasets import get_dataset_path
from tests.samples import WEEK_1, WEEK_2, Sale, Summary, write_rows


@pytest.fixture
def salesflow(warehouse, capsys):
    """Run a command against the test warehouse, assert that it succeeds, and return its parsed JSON output."""

    def run(command: str, *options: object):
        assert main([command, "--root", warehouse.root, *map(str, options)]) == 0
        return json.loads(capsys.readouterr().out)

    return run


def test_pipeline_steps_run_individually(salesflow):
    assert salesflow("create-tables") == {"fact": 0, "history": 0, "serving": 0}
    raw_path = salesflow("generate", "--size", 50)["location"]
    clean_path = salesflow("clean", "--source", raw_path)["location"]
    assert salesflow("load", "--source", clean_path) == {"inserted_rows": 50}
    group_count = salesflow("snapshot")["snapshot_rows"]
    assert salesflow("publish") == {"published_rows": group_count, "set_aside_rows": 0}
    assert salesflow("create-tables") == {
        "fact": 50,
        "history": group_count,
        "serving": group_count,
    }


def test_backfill_followed_by_maintenance_commands(salesflow, warehouse, tmp_path):
    backlog = [Sale(1).delivered(WEEK_1), Sale(2).delivered(WEEK_2)]
    runs = salesflow(
        "backfill",
        "--source",
        write_rows(tmp_path / "backlog.parquet", backlog, DELIVERED_SALE_SCHEMA),
    )
    assert [run["run_time"] for run in runs] == [
        "2025-01-07 12:45:00",
        "2025-01-14 12:45:00",
    ]
    assert salesflow("publish", "--mode", "all")["published_rows"] == 2
    assert salesflow("compact-serving") == {"removed_rows": 2}
    assert salesflow("repair-serving") == {"published_rows": 0}
    assert salesflow("trial-publish", "--size", 1) == {"published_rows": 1}
    assert Path(salesflow("restate-history")["location"]).is_dir()
    assert salesflow("sort-fact") == {"fact_rows": 2}
    assert salesflow("thin-history") == {"archived_rows": 1}
    assert Path(salesflow("compact-fact")["location"]).is_dir()
    assert {
        f"{warehouse.root}/{name}/v000000" for name in ("history", "serving")
    } <= set(salesflow("list-obsolete"))


def test_alternative_load_commands_write_to_fact_table(salesflow, tmp_path):
    def write_source(rows, schema):
        return write_rows(tmp_path / uuid4().hex / "rows.parquet", rows, schema)

    assert salesflow("run-generated", "--size", 1)["inserted_rows"] == 1
    (batch,) = salesflow(
        "load-handover",
        "--source",
        write_source([Sale(2).handed_over()], HANDOVER_SALE_SCHEMA),
    )
    assert batch == {"run_date": "2025-01-07", "inserted_rows": 1, "refused_for": []}
    text_path = write_source([tuple(map(str, Sale(3)))], TEXT_SALE_SCHEMA)
    assert (
        salesflow("import-text", "--source", text_path, "--delivery", "text")[
            "inserted_rows"
        ]
        == 1
    )
    inbox = Path(write_source([Sale(4).delivered()], DELIVERED_SALE_SCHEMA)).parent
    assert salesflow("ingest", "--inbox", inbox) == {"inserted_rows": 1}
    correction_path = write_source(
        [Sale(4, quantity=5).delivered()], DELIVERED_SALE_SCHEMA
    )
    assert salesflow(
        "apply-corrections", "--source", correction_path, "--delivery", "fix"
    ) == {"unchanged": 3, "updated": 1}


def test_strict_run_can_be_rolled_back(salesflow, tmp_path):
    source = write_rows(
        tmp_path / "delivery.parquet", [Sale(1).delivered()], DELIVERED_SALE_SCHEMA
    )
    (result,) = salesflow("run-strict", "--source", source)
    assert (result["refusal"], result["serving_rows"]) == (None, 1)
    assert salesflow("withdraw-delivery", "--run-date", WEEK_1, "--source", source) == {
        "removed": 1
    }


def test_streaming_commands_process_input_directory(salesflow, tmp_path):
    write_rows(
        tmp_path / "sales" / "rows.parquet",
        [Sale(1).delivered(), Sale(None).delivered()],
        DELIVERED_SALE_SCHEMA,
    )
    write_rows(tmp_path / "history" / "rows.parquet", [Summary()] * 2, SUMMARY_SCHEMA)
    (delivery,) = salesflow("route", "--inbox", tmp_path / "sales")
    assert (delivery["accepted_rows"], delivery["quarantined_rows"]) == (1, 1)
    assert salesflow("follow-summary", "--inbox", tmp_path / "sales") == {
        "summary_rows": 1
    }
    assert salesflow("follow-daily-revenue", "--inbox", tmp_path / "sales") == {
        "daily_rows": 1
    }
    assert salesflow("follow-history", "--inbox", tmp_path / "history") == {
        "published_rows": 1
    }


def test_rejected_batch_fails_command_with_reason(warehouse, tmp_path, capsys):
    batch_path = write_rows(tmp_path / "batch.parquet", [Sale(1), Sale(1)], SALE_SCHEMA)
    assert main(["load", "--root", warehouse.root, "--source", batch_path]) == 1
    assert "repeated_new_key" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("report --name range-rules --output unused", "--source"),
        ("run --source no-such-delivery", "does not exist"),
        ("publish", "no table"),
        ("list-obsolete", "no folder"),
    ],
)
def test_missing_input_fails_with_error_message(
    warehouse, capsys, arguments, complaint
):
    assert main([*arguments.split(), "--root", warehouse.root]) == 1
    assert complaint in capsys.readouterr().err


def test_every_report_writes_rows(spark, odd_dir, tmp_path):
    root = create_scratch_warehouse(spark, odd_dir, "fact", "history", "serving").root

    def writes_rows(name: str) -> bool:
        source = get_dataset_path(
            odd_dir, "sales_handover" if name == "handover-precheck" else "sales_raw"
        )
        output = str(tmp_path / name)
        options = [
            "--root",
            root,
            "--name",
            name,
            "--source",
            source,
            "--as-of",
            "2024-11-01",
            "--output",
            output,
        ]
        return (
            main(["report", *options]) == 0 and not spark.read.parquet(output).isEmpty()
        )

    with ThreadPoolExecutor(6) as pool:
        assert dict(
            zip(REPORTS, pool.map(writes_rows, REPORTS), strict=True)
        ) == dict.fromkeys(REPORTS, True)
