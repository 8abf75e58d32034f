"""Define and create the tables used by the weekly job."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from salesflow.errors import SalesflowError
from salesflow.schemas import (
    CLEAN_SALE_SCHEMA,
    QUARANTINED_SALE_SCHEMA,
    QUARANTINED_TEXT_SCHEMA,
    SALE_SCHEMA,
    SUMMARY_SCHEMA,
)
from salesflow.sources import datasets
from salesflow.sources.parquet import create_scratch_dir
from salesflow.sources.tables import ParquetTable, Table, ensure_table, list_tables


@dataclass(frozen=True)
class Warehouse:
    """The tables that the weekly job persists between runs. Each table is created on first write.

    Attributes:
        fact: One row per sale. Append-only; the first version of a sale is kept.
        history: One all-time summary by region and product per run.
        serving: The published history: no nulls, second-precision timestamps, each snapshot sorted by region.
        raw: The latest generated batch.
        clean: The latest batch, deduplicated to one row per sale.
        quarantine: Delivered rows that violated a constraint, with the rejection reasons.
        text_quarantine: The quarantine for text deliveries, preserving the original strings.
        set_aside: History rows that were not published because they contain nulls.
        archive: Snapshots pruned from the history.
    """

    spark: SparkSession
    root: str
    fact: Table
    history: Table
    serving: Table
    raw: ParquetTable
    clean: ParquetTable
    quarantine: ParquetTable
    text_quarantine: ParquetTable
    set_aside: ParquetTable
    archive: ParquetTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Self:
        """Return a warehouse backed by Parquet directories under ``root``."""
        return cls(
            spark=spark,
            root=root,
            fact=ParquetTable(spark, f"{root}/fact", SALE_SCHEMA),
            history=ParquetTable(
                spark,
                f"{root}/history",
                SUMMARY_SCHEMA,
                partition_by=("aggregation_date",),
            ),
            serving=ParquetTable(
                spark,
                f"{root}/serving",
                SUMMARY_SCHEMA,
                partition_by=("aggregation_date",),
            ),
            raw=ParquetTable(spark, f"{root}/raw", SALE_SCHEMA, keeps_replaced=False),
            clean=ParquetTable(
                spark, f"{root}/clean", CLEAN_SALE_SCHEMA, keeps_replaced=False
            ),
            quarantine=ParquetTable(
                spark, f"{root}/quarantine", QUARANTINED_SALE_SCHEMA
            ),
            text_quarantine=ParquetTable(
                spark, f"{root}/text_quarantine", QUARANTINED_TEXT_SCHEMA
            ),
            set_aside=ParquetTable(spark, f"{root}/set_aside", SUMMARY_SCHEMA),
            archive=ParquetTable(
                spark,
                f"{root}/archive",
                SUMMARY_SCHEMA,
                partition_by=("aggregation_date",),
            ),
        )

    def main_tables(self) -> dict[str, Table]:
        """Return the fact, history and serving tables by name. Only these can be stored in a database."""
        return {"fact": self.fact, "history": self.history, "serving": self.serving}

    def create_tables(self) -> Self:
        """Create the main tables if they do not exist."""
        for table in self.main_tables().values():
            table.create()
        return self

    def in_parquet(self, table_name: str) -> ParquetTable:
        """Return a main table for a job that needs file-level access. Raise if it is not a Parquet table."""
        table = self.main_tables()[table_name]
        if not isinstance(table, ParquetTable):
            raise SalesflowError(
                f"this job needs the {table_name} table in Parquet, not in a database"
            )
        return table

    def obsolete_folders(self) -> list[str]:
        """List the directories under the root that a retention job may delete once no running job reads them."""
        return [
            folder
            for table in list_tables(self.spark, self.root)
            for folder in table.obsolete_folders()
        ]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seeded_tables: str
) -> Warehouse:
    """Create a warehouse in a scratch directory, initialising ``seeded_tables`` from ``data_dir``."""
    warehouse = Warehouse.at(spark, create_scratch_dir(spark))
    for name in seeded_tables:
        warehouse.in_parquet(name).create(
            adopt=datasets.get_dataset_path(data_dir, datasets.SEED_DATASETS[name])
        )
    return warehouse


def describe_table(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its position, row count and null count, computed in a single pass."""
    column_stats = (
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
        )
        for position, column in enumerate(df.columns, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def create_sales_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the main tables, load the stored sales and history, rerun creation, and return column statistics."""
    warehouse = create_scratch_warehouse(spark, data_dir).create_tables()
    warehouse.fact.append(datasets.read_stored_sales(spark, data_dir))
    warehouse.history.append(datasets.history(spark, data_dir))
    tables = {
        name: ensure_table(spark, table.path, table.schema)
        for name, table in warehouse.main_tables().items()
    }
    return reduce(
        DataFrame.unionByName, (describe_table(name, df) for name, df in tables.items())
    )


TABLE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position, "
    f"count(*) AS row_count, count(*) - count({column}) AS null_count FROM {source}"
    for table, schema, source in (
        ("fact", SALE_SCHEMA, "sales_stored"),
        ("history", SUMMARY_SCHEMA, "summary_history"),
        ("serving", SUMMARY_SCHEMA, "summary_history WHERE false"),
    )
    for position, column in enumerate(schema.names, start=1)
)
