"""Helpers for combining and labelling row conditions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return true if any of the columns is null. NaN and empty strings do not count as null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the matching conditions in order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
