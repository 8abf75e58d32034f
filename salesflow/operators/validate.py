"""Row-level validation: sale constraints and filters for valid and invalid rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, lit

from salesflow.functions.conditions import any_of, matched_condition_names
from salesflow.functions.money import is_finite
from salesflow.functions.parsing import parse_date
from salesflow.schemas import MAX_REGION_LENGTH, SALE_SCHEMA

# Maps each rule name to its violation condition. A condition that evaluates to null is not a violation.
Rules = Mapping[str, Column]


def region_too_long() -> Column:
    return length("region") > MAX_REGION_LENGTH


def amount_not_finite() -> Column:
    return ~is_finite("sale_amount")


def sale_date_malformed() -> Column:
    return isnotnull("sale_date") & parse_date(col("sale_date")).isNull()


def null_rules() -> dict[str, Column]:
    """Return a not-null rule for each sale column."""
    return {f"null_{name}": isnull(name) for name in SALE_SCHEMA.names}


def sale_rules() -> dict[str, Column]:
    """Return the sale validation rules. There are no range checks, so refunds and new regions are valid."""
    return null_rules() | {
        "region_too_long": region_too_long(),
        "amount_not_finite": amount_not_finite(),
    }


def violates_any_rule(rules: Rules) -> Column:
    """Return a non-null condition that is true when a row violates any rule."""
    return coalesce(any_of(rules.values()), lit(False))


def validate_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``violations``, the comma-separated names of the violated rules (empty for valid rows)."""
    return df.withColumn("violations", matched_condition_names(rules))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return rows that pass all rules."""
    return df.where(~violates_any_rule(rules))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return rows that violate at least one rule, with their ``violations``."""
    return validate_rows(df.where(violates_any_rule(rules)), rules)
