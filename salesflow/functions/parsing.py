"""Strict parsing of strings into numbers and dates.

Spark's casts are lenient: they accept ``2024-1-5`` as a date and ``49.90d`` as a number. These
parsers validate the format first and return null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, when
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

_WHITESPACE = " \t\r\n"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_AMOUNT_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an optional sign followed by ASCII digits. The value must fit in ``data_type``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number with no exponent or thousands separators."""
    number = text.try_cast("double")
    return when(text.rlike(_AMOUNT_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def trim_and_parse(text: Column, data_type: DataType) -> Column:
    """Trim whitespace and parse ``text`` as ``data_type``. For a string type, return it unchanged."""
    if isinstance(data_type, StringType):
        return text
    trimmed = btrim(text, lit(_WHITESPACE))
    if isinstance(data_type, IntegralType):
        return parse_integer(trimmed, data_type)
    if isinstance(data_type, DoubleType):
        return parse_amount(trimmed)
    if isinstance(data_type, DateType):
        return parse_date(trimmed)
    raise TypeError(f"no strict parser for {data_type.simpleString()}")
