"""Schema enforcement and type conversion. Columns are always matched by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructType

from salesflow.errors import MissingColumnsError
from salesflow.functions.conditions import matched_condition_names
from salesflow.functions.parsing import parse_date, trim_and_parse


def require_columns(rows: DataFrame, schema: StructType) -> None:
    """Raise ``MissingColumnsError`` if the input is missing any column in the schema."""
    input_columns = set(rows.columns)
    missing = [name for name in schema.names if name not in input_columns]
    if missing:
        raise MissingColumnsError(f"the input lacks {', '.join(missing)}")


def conform_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the schema. Invalid casts fail in ANSI mode."""
    require_columns(rows, schema)
    input_types = {field.name: field.dataType for field in rows.schema}
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in schema
        if input_types[field.name] != field.dataType
    }
    return (rows.withColumns(casts) if casts else rows).to(schema.toNullable())


def build_parse_expressions(schema: StructType) -> dict[str, Column]:
    """Return an expression per schema field that parses the string column of the same name."""
    return {
        field.name: trim_and_parse(col(field.name), field.dataType) for field in schema
    }


def build_parse_failure_conditions(schema: StructType) -> dict[str, Column]:
    """Return a condition per non-string field that is true when a non-null value fails to parse."""
    return {
        name: isnotnull(name) & parsed.isNull()
        for name, parsed in build_parse_expressions(schema).items()
        if schema[name].dataType != StringType()
    }


def conform_text(
    text: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Parse string columns into the schema's types, listing those that fail in ``bad_columns``.

    Unparseable values become null, or fail the query if ``strict`` is set.
    """
    require_columns(text, schema)
    bad_columns = matched_condition_names(build_parse_failure_conditions(schema))
    if strict:
        # Assert in a filter so that column pruning cannot remove the check.
        message = concat(lit("unconvertible text in "), bad_columns)
        text = text.where(assert_true(bad_columns == "", message).isNull())
    parsed_columns = (
        parsed.alias(name) for name, parsed in build_parse_expressions(schema).items()
    )
    return text.select(*parsed_columns, bad_columns.alias("bad_columns"))


def format_dates(rows: DataFrame, column: str) -> DataFrame:
    """Replace a date column with its ``yyyy-MM-dd`` string representation."""
    return rows.withColumn(column, col(column).cast("string"))


def parse_dates(rows: DataFrame, column: str, strict: bool = True) -> DataFrame:
    """Convert a ``yyyy-MM-dd`` column to dates. Malformed values fail if ``strict``, else become null."""
    raw_value = col(column)
    parsed = parse_date(raw_value)
    if strict:
        message = concat(lit(f"{column} is not a yyyy-MM-dd day: "), raw_value)
        parsed = when(raw_value.isNotNull(), coalesce(parsed, raise_error(message)))
    return rows.withColumn(column, parsed)
