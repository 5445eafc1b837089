"""Calendar expressions. Weeks start on Monday, and no result depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    floor,
    get,
    lit,
    month,
    quarter,
    sequence,
    trunc,
    weekday,
    weekofyear,
    year,
)

from depotcast.domain import SEASONS


def date_literal(value: date | None) -> Column:
    """Return a date literal that supports predicate pushdown. ``None`` matches no rows."""
    return lit(value and value.isoformat()).cast("date")


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date or a timestamp without time zone."""
    return trunc(date_col.cast("date"), "week")


def is_monday(column: str) -> Column:
    """Check whether the date is a Monday."""
    return weekday(column) == 0


def add_weeks(date_col: Column, weeks: Column | int) -> Column:
    """Add `weeks` weeks to a date. Negative values subtract."""
    return date_add(date_col, weeks * 7)


def mondays_between(start_week: Column, end_week: Column) -> Column:
    """Return an array of the Mondays from `start_week` to `end_week`, inclusive."""
    return sequence(start_week, end_week, expr("INTERVAL 7 DAYS"))


def season_of(column: str) -> Column:
    """Return the season of a date. Seasons last three months, and winter starts in December."""
    return get(lit(list(SEASONS)), floor(month(column) % 12 / 3).cast("int"))


def calendar_parts(column: str) -> dict[str, Column]:
    """Extract the calendar year, quarter, month and ISO week from a date.

    The year is not the ISO year: 2024-12-30 is week 1 of year 2024, so never group by that pair.
    """
    return {
        "year": year(column),
        "quarter": quarter(column),
        "month": month(column),
        "week_of_year": weekofyear(column),
    }
