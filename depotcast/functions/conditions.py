"""Boolean and conditional column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit, when
from pyspark.sql.types import DoubleType, StructField


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are no conditions."""
    return reduce(operator.and_, conditions, lit(True))


def all_present(columns: Iterable[str]) -> Column:
    """Check that all of the columns are non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def is_missing(field: StructField) -> Column:
    """Check whether the value is null or, for a double column, NaN."""
    is_null = col(field.name).isNull()
    return is_null | isnan(field.name) if field.dataType == DoubleType() else is_null


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the name of the first case whose condition is true, or null if none matches."""
    return coalesce(*(when(condition, name) for name, condition in cases.items()))


def lookup(column: str, mapping: Mapping[str, object]) -> Column:
    """Map each value of `column` to a literal or column in `mapping`, or null if unmapped."""
    return coalesce(
        *(when(col(column) == key, value) for key, value in mapping.items())
    )
