"""Tests for column expressions: monetary sums, strict parsing, timestamps and bit operations."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType

from salesflow.functions.bits import bits_below, highest_set_bit, bit_mask
from salesflow.functions.money import is_finite, money_sum
from salesflow.functions.parsing import trim_and_parse
from salesflow.functions.times import (
    normalize_run_time,
    timestamp_ntz_literal,
    truncate_to_seconds,
)
from tests.comparing import assert_rows
from tests.samples import INF, NAN, make_df


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.range(100_001, numPartitions=partitions).select(
        lit(0.1).alias("amount")
    )
    assert_rows(amounts_df.agg(money_sum("amount")), [(10_000.1,)])


def test_money_sum_ignores_nulls_and_propagates_non_finite_amounts(spark):
    groups = {
        "null": [None, 10.0],
        "only_null": [None],
        "nan": [NAN, 1.0],
        "inf": [INF, 1.0],
        "both": [INF, -INF],
    }
    amounts_df = make_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    expected = [
        ("null", 10.0),
        ("only_null", None),
        ("nan", NAN),
        ("inf", INF),
        ("both", NAN),
    ]
    assert_rows(amounts_df.groupBy("name").agg(money_sum("x")), expected)


def test_is_finite(spark):
    expected = [
        (1e308, True),
        (0.0, True),
        (NAN, False),
        (INF, False),
        (-INF, False),
        (None, None),
    ]
    assert_rows(
        make_df(spark, [row[:1] for row in expected], "x double").select(
            "x", is_finite("x")
        ),
        expected,
    )


# The rejected inputs are synthetic test values, deliberately malformed.
@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            LongType(),
            {"007": 7, "+7": 7, " -7\r\n": -7, str(2**63 - 1): 2**63 - 1},
            ["3.0", "１２", str(2**63), "- 1"],
        ),
        (
            IntegerType(),
            {"-2147483648": -(2**31), "0" * 40 + "1": 1},
            ["2147483648", "1 2", "\xa07"],
        ),
        (
            DoubleType(),
            {"12.50": 12.5, "\t+3": 3.0},
            ["NaN", "1.5e2", "12,50", "5.", ".5", "49.9d", "9" * 400],
        ),
        (
            DateType(),
            {" 2024-02-29 ": date(2024, 2, 29)},
            ["2024-1-5", "2023-02-29", "0000-01-01", "2024-01-05T00"],
        ),
    ],
)
def test_parsing_is_strict(spark, data_type, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, "", None])
    text_df = make_df(spark, [(text,) for text in expected], "text string")
    assert_rows(
        text_df.select("text", trim_and_parse(col("text"), data_type)), expected.items()
    )


def test_parsing_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        trim_and_parse(lit("true"), BooleanType())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_truncation_and_literals_ignore_session_time_zone(
    spark, set_conf, zone
):
    set_conf("spark.sql.session.timeZone", zone)
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    timestamps = [
        new_york_dst_gap,
        datetime(2024, 12, 31, 23, 59, 59, 999_999),
        datetime(1969, 1, 1, 0, 0, 5, 500_000),
    ]
    df = make_df(spark, [(ts,) for ts in timestamps], "time timestamp_ntz")
    assert_rows(
        df.select(truncate_to_seconds("time")),
        [(ts.replace(microsecond=0),) for ts in timestamps],
    )
    assert_rows(
        df.where(col("time") == timestamp_ntz_literal(new_york_dst_gap)),
        [(new_york_dst_gap,)],
    )


def test_run_time_is_normalized_to_whole_seconds_in_utc():
    utc_plus_3_time = datetime(
        2025, 1, 7, 15, 45, 0, 999_999, tzinfo=timezone(timedelta(hours=3))
    )
    assert normalize_run_time(utc_plus_3_time) == datetime(2025, 1, 7, 12, 45)
    assert abs(
        normalize_run_time().replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(seconds=5)


def test_bit_functions_handle_lowest_and_highest_positions(spark):
    position = col("place")
    positions_df = make_df(spark, [(0,), (1,), (63,)], "place int")
    lower_bits = bits_below(lit(-1).cast("long"), position)
    assert_rows(
        positions_df.select(
            bit_mask(position),
            highest_set_bit(bit_mask(position)),
            lower_bits,
            highest_set_bit(lower_bits),
        ),
        [(1, 0, 0, None), (2, 1, 1, 0), (-(2**63), 63, 2**63 - 1, 62)],
    )
