"""Validation and aggregation of individual rental requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, make_dt_interval

from depotcast.domain import CATEGORY, PANEL_KEY, SERIES_KEY, SKU, UNITS, WEEK
from depotcast.functions.conditions import all_present
from depotcast.functions.dates import add_weeks, week_start, mondays_between
from depotcast.functions.text import stripped

MAX_DELAY_DAYS = 14
PERIOD_WEEKS = 4


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Trim the ID columns and add the week in which the equipment was requested."""
    trimmed_ids = {column: stripped(column) for column in SERIES_KEY}
    return requests.withColumns(trimmed_ids | {WEEK: week_start(col("requested_at"))})


def is_valid() -> Column:
    """True for prepared requests with a series key, a timestamp and a non-negative quantity."""
    return all_present([*SERIES_KEY, "requested_at", "units"]) & (col("units") >= 0)


def is_late(max_delay_days: int = MAX_DELAY_DAYS) -> Column:
    """True for requests that took more than `max_delay_days` to reach the booking system.

    Lateness depends only on the row's own timestamps, not on processing time.
    """
    deadline = col("requested_at") + make_dt_interval(lit(max_delay_days))
    return col("received_at") > deadline


def aggregate_weekly_totals(requests: DataFrame) -> DataFrame:
    """Count requests and sum units per series and week. Expects deduplicated requests."""
    return requests.groupBy(*PANEL_KEY).agg(
        count("*").alias("request_count"), F.sum("units").alias(UNITS)
    )


def aggregate_period_totals(
    requests: DataFrame, categories: DataFrame, weeks: int = PERIOD_WEEKS
) -> DataFrame:
    """Total requests and units per category in sliding windows of `weeks`, starting every Monday.

    Requests are pre-aggregated by week, so only totals are exploded into the overlapping windows.
    """
    period_starts = mondays_between(add_weeks(col(WEEK), 1 - weeks), col(WEEK))
    return (
        requests.join(categories, SKU)
        .groupBy(CATEGORY, WEEK)
        .agg(count("*").alias("requests"), F.sum("units").alias("units"))
        .withColumn("period_start", explode(period_starts))
        .groupBy(CATEGORY, "period_start")
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("units").alias("total_units"),
        )
    )
