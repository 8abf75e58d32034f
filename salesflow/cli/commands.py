"""CLI subcommands. Parameters after ``warehouse`` become CLI options, and docstrings become help text."""

from datetime import date, datetime

from salesflow.cli.reports import REPORTS, ReportInputs
from salesflow.functions.times import normalize_run_time
from salesflow.plans import (
    cleaning,
    corrections,
    loading,
    publishing,
    snapshots,
    strict,
    text_import,
    upkeep,
    weekly,
)
from salesflow.plans.warehouse import Warehouse
from salesflow.plans.withdrawal import roll_back_delivery
from salesflow.schemas import SUMMARY_SCHEMA
from salesflow.sources.parquet import parquet_scan, read_deliveries, write_parquet
from salesflow.sources.tables import ParquetTable, parquet_overwrite
from salesflow.streaming import serving, summaries, validation
from salesflow.streaming.ingest import incremental_ingest


def run(
    warehouse: Warehouse,
    source: str,
    run_time: datetime | None = None,
    mode: publishing.PublishMode = "new",
) -> weekly.RunReport:
    """Run the full weekly job on a delivery. To retry an interrupted run, use the same run time."""
    return weekly.run_batch(
        read_deliveries(warehouse.spark, source), warehouse, run_time, mode
    )


def run_generated(
    warehouse: Warehouse,
    size: int = 1_000_000,
    seed: int = 0,
    id_offset: int = 0,
    run_time: datetime | None = None,
) -> weekly.RunReport:
    """Run the full weekly job on synthetic sales."""
    run_time = normalize_run_time(run_time)
    return weekly.run_batch(
        weekly.draw_batch(warehouse, size, seed, run_time, id_offset),
        warehouse,
        run_time,
    )


def backfill(warehouse: Warehouse, source: str) -> list[weekly.RunReport]:
    """Run the weekly job for each run_date in the source, oldest first."""
    return weekly.run_backlog(parquet_scan(warehouse.spark, source), warehouse)


def run_strict(warehouse: Warehouse, source: str) -> list[strict.StrictOutcome]:
    """Run the job for each run_date without quarantining. Any invalid row rejects its entire delivery."""
    return strict.run_strict_backlog(parquet_scan(warehouse.spark, source), warehouse)


def create_tables(warehouse: Warehouse, adopt: str | None = None) -> dict[str, int]:
    """Step 1: create the fact, history and serving tables if they do not exist, and return their row counts."""
    if adopt:
        loading.adopt_sales(adopt, warehouse.in_parquet("fact"))
    return {
        name: table.count()
        for name, table in warehouse.create_tables().main_tables().items()
    }


def generate(
    warehouse: Warehouse,
    size: int = 1_000_000,
    seed: int = 0,
    id_offset: int = 0,
    run_time: datetime | None = None,
) -> dict[str, str]:
    """Step 2: overwrite the raw dataset with synthetic sales."""
    weekly.draw_batch(warehouse, size, seed, normalize_run_time(run_time), id_offset)
    return {"location": warehouse.raw.location()}


def clean(warehouse: Warehouse, source: str) -> dict[str, str]:
    """Step 3: overwrite the clean dataset with the deduplicated source sales, without validating them."""
    return {
        "location": cleaning.clean_dataset(
            warehouse.spark, source, warehouse.clean.path
        )
    }


def load(warehouse: Warehouse, source: str) -> dict[str, int]:
    """Step 4: insert new sales from a clean batch. On a constraint violation, fail without writing."""
    return {
        "inserted_rows": loading.insert_if_absent(
            parquet_scan(warehouse.spark, source), warehouse.fact
        )
    }


def snapshot(warehouse: Warehouse, run_time: datetime | None = None) -> dict[str, int]:
    """Step 5: append a summary snapshot of all stored sales to the history table."""
    row_count = snapshots.append_snapshot(
        warehouse.fact.read(), warehouse.history, normalize_run_time(run_time)
    )
    return {"snapshot_rows": row_count}


def publish(
    warehouse: Warehouse, mode: publishing.PublishMode = "new"
) -> publishing.PublishReport:
    """Step 6: publish history snapshots to the serving table."""
    return publishing.publish_snapshots(
        warehouse.history, warehouse.serving, warehouse.set_aside, mode
    )


def load_handover(warehouse: Warehouse, source: str) -> list[loading.BatchOutcome]:
    """Load each run_date in the source as an all-or-nothing batch. A rejected batch does not block later ones."""
    return loading.load_batches(parquet_scan(warehouse.spark, source), warehouse.fact)


def import_text(
    warehouse: Warehouse, source: str, delivery: str
) -> text_import.ImportReport:
    """Parse a delivery whose columns are all strings, quarantine invalid rows and insert new sales."""
    raw_df = parquet_scan(warehouse.spark, source)
    return text_import.import_text(
        raw_df, warehouse.fact, warehouse.text_quarantine, delivery
    )


def apply_corrections(
    warehouse: Warehouse, source: str, delivery: str
) -> dict[str, int]:
    """Upsert deliveries into the fact table, keeping the latest version of each sale."""
    deliveries = read_deliveries(warehouse.spark, source)
    merged = corrections.apply_corrections(
        deliveries, warehouse.in_parquet("fact"), warehouse.quarantine, delivery
    )
    return dict(merged.groupBy("merge_action").count().collect())


def withdraw_delivery(
    warehouse: Warehouse, run_date: date, source: str
) -> dict[str, int]:
    """Roll back a delivery from the fact table, replacing its sales with any later versions in the source."""
    outcomes = roll_back_delivery(
        warehouse.in_parquet("fact"), run_date, read_deliveries(warehouse.spark, source)
    )
    return dict(outcomes.groupBy("outcome").count().collect())


def ingest(warehouse: Warehouse, inbox: str) -> dict[str, int]:
    """Insert new sales from deliveries that have arrived in the inbox since the last run."""
    initial_count = warehouse.fact.create().count()
    incremental_ingest(
        warehouse.spark, inbox, warehouse, f"{warehouse.root}/ingest_checkpoint"
    )
    return {"inserted_rows": warehouse.fact.count() - initial_count}


def route(warehouse: Warehouse, inbox: str) -> list[dict]:
    """Split new inbox rows into accepted and quarantined rows, and return the counts per delivery."""
    output = f"{warehouse.root}/routed"
    validation.route_sales(warehouse.spark, inbox, output, f"{output}_checkpoint")
    counts = validation.compute_quality_counts(
        validation.read_routed_sales(warehouse.spark, output)
    )
    return [row.asDict() for row in counts.orderBy("run_date").collect()]


def follow_summary(warehouse: Warehouse, inbox: str) -> dict[str, int]:
    """Update the live_summary table with new sales from the inbox."""
    path = f"{warehouse.root}/live_summary"
    return {
        "summary_rows": summaries.update_live_summary(
            warehouse.spark, inbox, path, f"{path}_checkpoint"
        ).count()
    }


def follow_daily_revenue(warehouse: Warehouse, inbox: str) -> dict[str, int]:
    """Update the daily_revenue table with new deliveries from the inbox, counting each sale once."""
    checkpoint = f"{warehouse.root}/daily_revenue_checkpoint"
    return {
        "daily_rows": summaries.update_daily_revenue(
            warehouse.spark, inbox, warehouse.root, checkpoint
        ).count()
    }


def follow_history(warehouse: Warehouse, inbox: str) -> dict[str, int]:
    """Publish history rows from the inbox that are not yet in the serving table."""
    initial_count = warehouse.serving.create().count()
    serving.stream_history_to_serving(
        warehouse.spark, inbox, warehouse, f"{warehouse.root}/history_checkpoint"
    )
    return {"published_rows": warehouse.serving.count() - initial_count}


def trial_publish(warehouse: Warehouse, size: int = 100) -> dict[str, int]:
    """Publish the first history rows to the trial_serving table without modifying the serving table."""
    trial_table = ParquetTable(
        warehouse.spark, f"{warehouse.root}/trial_serving", SUMMARY_SCHEMA
    )
    return {
        "published_rows": publishing.publish_trial_rows(
            warehouse.history.read(), trial_table, size
        )
    }


def restate_history(warehouse: Warehouse) -> dict[str, str]:
    """Write a copy of the history table with every snapshot restated to include late-arriving sales."""
    restated = snapshots.restate_history(
        warehouse.fact.read(), warehouse.history.read()
    )
    return {
        "location": parquet_overwrite(restated, f"{warehouse.root}/restated_history")
    }


def repair_serving(warehouse: Warehouse) -> dict[str, int]:
    """Backfill history keys missing from the serving table, including those of partially published snapshots."""
    return {
        "published_rows": publishing.fill_missing_keys(
            warehouse.history.read(), warehouse.serving
        )
    }


def compact_serving(warehouse: Warehouse) -> dict[str, int]:
    """Deduplicate the serving table by region, product and timestamp."""
    return {
        "removed_rows": upkeep.deduplicate_serving_table(
            warehouse.in_parquet("serving")
        )
    }


def compact_fact(warehouse: Warehouse) -> dict[str, str]:
    """Write a copy of the fact table partitioned by sale month."""
    return {
        "location": upkeep.rewrite_by_month(
            warehouse.fact.read(), f"{warehouse.root}/fact_by_month"
        ).location()
    }


def sort_fact(warehouse: Warehouse) -> dict[str, int]:
    """Compact the fact table into files sorted by sale id to keep loads fast."""
    return {"fact_rows": upkeep.sort_by_sale_id(warehouse.in_parquet("fact"))}


def thin_history(warehouse: Warehouse) -> dict[str, int]:
    """Keep the latest snapshot per month in the history table and archive the rest."""
    return {
        "archived_rows": upkeep.archive_old_snapshots(
            warehouse.in_parquet("history"), warehouse.archive
        )
    }


def list_obsolete(warehouse: Warehouse) -> list[str]:
    """List directories that are no longer used by any table. Nothing is deleted."""
    return warehouse.obsolete_folders()


def report(
    warehouse: Warehouse,
    name: str,
    output: str,
    source: str | None = None,
    as_of: date | None = None,
) -> dict[str, int]:
    """Run a report and write it as Parquet. Reports that read deliveries also require --source."""
    report_df = REPORTS[name](
        ReportInputs(warehouse, source, as_of or normalize_run_time().date())
    )
    return {"written_rows": write_parquet(report_df, output)}


COMMANDS = (
    run,
    run_generated,
    backfill,
    run_strict,
    create_tables,
    generate,
    clean,
    load,
    snapshot,
    publish,
    load_handover,
    import_text,
    apply_corrections,
    withdraw_delivery,
    ingest,
    route,
    follow_summary,
    follow_daily_revenue,
    follow_history,
    trial_publish,
    restate_history,
    repair_serving,
    compact_serving,
    compact_fact,
    sort_fact,
    thin_history,
    list_obsolete,
    report,
)
