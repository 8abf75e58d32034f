"""Synthetic test data: individual sale and summary rows, and full datasets of edge cases."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesflow.schemas import (
    DELIVERED_SALE_SCHEMA,
    HANDOVER_SALE_SCHEMA,
    SALE_SCHEMA,
    SUMMARY_SCHEMA,
    TEXT_SALE_SCHEMA,
)

NAN, INF = float("nan"), float("inf")
WEEK_1 = date(2025, 1, 7)
WEEK_2 = date(2025, 1, 14)
WEEK_3 = date(2025, 1, 21)
RUN_1 = datetime(2025, 1, 7, 12, 45)
RUN_2 = datetime(2025, 1, 14, 12, 45)

DATASET_SCHEMAS = {
    "sales_raw": DELIVERED_SALE_SCHEMA,
    "sales_stored": SALE_SCHEMA,
    "sales_handover": HANDOVER_SALE_SCHEMA,
    "sales_text": TEXT_SALE_SCHEMA,
    "summary_history": SUMMARY_SCHEMA,
    "summary_serving": SUMMARY_SCHEMA,
}


class Sale(NamedTuple):
    """A sale row with valid defaults that tests can override."""

    sale_id: int | None
    customer_id: int | None = 10
    product_id: int | None = 1
    quantity: int | None = 2
    sale_date: date | str | None = date(2024, 6, 1)
    sale_amount: float | None = 100.0
    region: str | None = "North"

    def delivered(self, run_date: date = WEEK_1) -> tuple:
        return (*self, run_date)

    def handed_over(self, run_date: date = WEEK_1) -> tuple:
        return self._replace(
            sale_date=self.sale_date and str(self.sale_date)
        ).delivered(run_date)


class Summary(NamedTuple):
    """A summary row with valid defaults that tests can override."""

    region: str | None = "North"
    product_id: int | None = 1
    total_quantity: int | None = 2
    total_amount: float | None = 100.0
    average_sale_amount: float | None = 100.0
    aggregation_date: datetime = RUN_1


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str = SALE_SCHEMA
) -> DataFrame:
    """Create a DataFrame through Arrow so that evaluating it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path: Path, rows: Iterable[tuple], schema: StructType) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_data_dir(data_dir: Path, **rows_by_dataset: Sequence[tuple]) -> str:
    """Write every dataset to a data directory, leaving unspecified datasets empty."""
    for name, schema in DATASET_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", rows_by_dataset.get(name, []), schema)
    return str(data_dir)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


_EDGE_CASE_REGIONS = [None, "", "north", "East ", "Süd", "Su\N{COMBINING DIAERESIS}d"]
_EDGE_CASE_REGIONS += ['O\'Quay, "Old"', "\U0001f332" * 20, "a/b=%"]
_LONG_REGIONS = ["x" * 21, "North" + " " * 16, "line\nbreak " * 300]
_EDGE_CASE_DATES = [
    None,
    date(1970, 1, 1),
    date(1969, 12, 31),
    date(1, 1, 1),
    date(2024, 2, 29),
    date(2099, 1, 1),
]
_EDGE_CASE_AMOUNTS = [None, NAN, INF, -INF, 0.0, -0.0, -25.5, 0.01, 83_600.0]
# Synthetic test values, deliberately malformed.
_MALFORMED_DATES = [
    "2024-02-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "0000-01-01",
    "05.01.2024",
    "",
    None,
]
_MALFORMED_NUMBERS = [
    "3.0",
    "1e2",
    "12,50",
    "NaN",
    "１２",
    "9" * 19,
    "9" * 400,
    "- 1",
    "5.",
    ".5",
    "7d",
    "",
    None,
]
_RUN_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 750_000),
    datetime(2024, 3, 10, 2, 30, 0, 500_000),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 19, 13, 1, 12, 204_518),
    datetime(2024, 11, 19, 13, 1, 12, 871_046),
    datetime(2024, 12, 1),
    datetime(2024, 12, 17, 23, 59, 59, 999_999),
]


def generate_edge_case_datasets(seed: int) -> dict[str, list[tuple]]:
    """Generate small datasets with edge-case values, many duplicates, and hot keys covering a third of the rows."""
    rng = random.Random(seed)

    def maybe_replace(
        value: object, replacements: Sequence, probability: float = 0.08
    ) -> object:
        return rng.choice(replacements) if rng.random() < probability else value

    def make_valid_sale(sale_id: int | None) -> Sale:
        return Sale(
            sale_id,
            maybe_replace(rng.randint(2, 40), [1], 0.33),
            maybe_replace(rng.randint(2, 14), [1], 0.33),
            rng.randint(1, 10),
            date(2024, 12, 31) - timedelta(days=rng.randint(0, 250)),
            rng.randint(1_000, 100_000) / 100,
            rng.choice(["North", "North", "South", "East", "West"]),
        )

    def make_edge_case_sale(
        sale_id: int | None, regions: Sequence = _EDGE_CASE_REGIONS
    ) -> Sale:
        edge_ids = [None, 0, -1, 2**63 - 1]
        edge_values = [
            edge_ids,
            edge_ids,
            [None, 0, -3, 2**31 - 1],
            _EDGE_CASE_DATES,
            _EDGE_CASE_AMOUNTS,
            regions,
        ]
        return Sale(
            sale_id, *map(maybe_replace, make_valid_sale(sale_id)[1:], edge_values)
        )

    def make_raw_sale() -> Sale:
        sale_id = maybe_replace(maybe_replace(rng.choice(ids), [0], 0.33), [None], 0.03)
        return make_edge_case_sale(sale_id, _EDGE_CASE_REGIONS + _LONG_REGIONS)

    def to_noisy_text(value: object, malformed: Sequence) -> str | None:
        variants = [f" {value}\t", f"{value}\r\n", f"+{value}", f"00{value}"]
        return (
            None
            if value is None
            else maybe_replace(maybe_replace(str(value), variants), malformed, 0.05)
        )

    def make_text_sale() -> tuple:
        *values, region = make_raw_sale()
        return (
            *map(
                to_noisy_text,
                values,
                [*[_MALFORMED_NUMBERS] * 4, _MALFORMED_DATES, _MALFORMED_NUMBERS],
            ),
            region,
        )

    def make_summary(run_time: datetime) -> Summary:
        sale = make_edge_case_sale(None)
        other = make_edge_case_sale(None)
        return Summary(
            sale.region,
            sale.product_id,
            sale.quantity,
            sale.sale_amount,
            other.sale_amount,
            run_time,
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    ids = [-(2**61), *range(-70, 0), *range(2**31 - 350, 2**31 + 350), 2**61]
    stored_ids = [*rng.sample(ids[1:-1], 450), ids[0], ids[-1]]
    weeks = [WEEK_1 + timedelta(weeks=offset) for offset in range(6)]

    batches = [
        [make_valid_sale(sale_id) for sale_id in rng.sample(ids, 60)] for _ in weeks
    ]
    batches[0] += [make_valid_sale(stored_ids[0])] * 2
    batches[1] += [make_valid_sale(7)] * 2
    batches[2] += batches[0] * 2
    batches[3] += [
        make_valid_sale(stored_ids[1])._replace(sale_date=text)
        for text in _MALFORMED_DATES
    ]
    batches[4] += [make_raw_sale() for _ in range(80)]

    history = add_duplicates(
        [make_summary(run_time) for run_time in _RUN_TIMES for _ in range(45)]
    )
    serving_rows = [
        row._replace(aggregation_date=row.aggregation_date.replace(microsecond=0))
        for row in rng.sample(history, 250)
        if None not in row and row.aggregation_date in _RUN_TIMES[2:5]
    ]
    return {
        "sales_raw": add_duplicates(
            [make_raw_sale().delivered(rng.choice(weeks[:3])) for _ in range(600)]
        ),
        "sales_stored": [make_edge_case_sale(sale_id) for sale_id in stored_ids],
        "sales_handover": [
            sale.handed_over(week)
            for week, batch in zip(weeks, batches, strict=True)
            for sale in batch
        ],
        "sales_text": add_duplicates([make_text_sale() for _ in range(400)]),
        "summary_history": history + [Summary(aggregation_date=_RUN_TIMES[-1])] * 150,
        "summary_serving": add_duplicates(serving_rows)
        + [Summary(aggregation_date=datetime(2024, 1, 2))] * 50,
    }
