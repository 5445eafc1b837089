"""Build the weekly demand panel from individual bookings and detect gaps in a panel."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, explode, lag, lead, lit, when

from depotcast import schemas
from depotcast.domain import LOCATION, PANEL_KEY, SERIES_KEY, UNITS, WEEK
from depotcast.functions.dates import (
    add_weeks,
    date_literal,
    is_monday,
    week_start,
    mondays_between,
    season_of,
)
from depotcast.operators import bookings
from depotcast.operators.relational import explode_records
from depotcast.operators.skew import repartition_unless_skewed
from depotcast.settings import HISTORY_WEEKS
from depotcast.sources.workspace import materialize


def get_latest_received_date(requests: DataFrame) -> date | None:
    """Return the latest ``received_at`` date, which is reliable, unlike ``requested_at``."""
    return requests.select(F.max("received_at").cast("date")).first()[0]


def build_week_spine(
    spark: SparkSession, last_week: date | None, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Build a date spine of `weeks` consecutive Mondays ending with the week of `last_week`."""
    mondays = mondays_between(*_calendar_bounds(last_week, weeks))
    return spark.range(1).select(explode(mondays).alias(WEEK))


def dense_panel(
    requests: DataFrame,
    last_week: date | None = None,
    weeks: int = HISTORY_WEEKS,
    extra_series: DataFrame | None = None,
) -> DataFrame:
    """Aggregate valid, deduplicated requests by series and week, zero-filling missing weeks.

    The calendar ends with the week of `last_week`, which defaults to the latest received date.
    Series with no requests in that range are included only if listed in `extra_series`.
    """
    start_week, end_week = _calendar_bounds(
        last_week or get_latest_received_date(requests), weeks
    )
    requests_in_range = (
        bookings.prepare_requests(requests)
        .filter(bookings.is_valid())
        .filter(col("requested_at") >= start_week.cast("timestamp_ntz"))
        .filter(col("requested_at") < add_weeks(end_week, 1).cast("timestamp_ntz"))
        .select("request_id", *PANEL_KEY, "units")
    )
    deduplicated = (
        repartition_unless_skewed(requests_in_range, SERIES_KEY)
        .distinct()
        .drop("request_id")
    )
    if extra_series is not None:
        placeholders = extra_series.select(
            *SERIES_KEY, end_week.alias(WEEK), lit(0).alias("units")
        )
        deduplicated = deduplicated.unionByName(placeholders)
    return _fill_zero_weeks(
        bookings.aggregate_weekly_totals(deduplicated), start_week, end_week
    )


def _calendar_bounds(last_week: date | None, weeks: int) -> tuple[Column, Column]:
    if weeks < 1:
        raise ValueError(f"weeks must be at least 1, not {weeks}")
    end_week = week_start(date_literal(last_week))
    return add_weeks(end_week, 1 - weeks), end_week


def _fill_zero_weeks(
    totals: DataFrame, start_week: Column, end_week: Column
) -> DataFrame:
    """Zero-fill missing weeks by exploding the observed rows, so filler rows are never shuffled."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(WEEK)
    spans = totals.withColumns(
        {
            "span_start": when(
                lag(WEEK).over(series_window).isNull(), start_week
            ).otherwise(col(WEEK)),
            "span_end": coalesce(
                add_weeks(lead(WEEK).over(series_window), -1), end_week
            ),
        }
    )
    mondays = mondays_between(col("span_start"), col("span_end"))
    units = when(col("monday") == col(WEEK), col(UNITS)).otherwise(0)
    return spans.withColumn("monday", explode(mondays)).select(
        *SERIES_KEY, col("monday").alias(WEEK), units.alias(UNITS)
    )


def with_production_context(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add the production count, type and size of each row's location and week.

    Weeks without a scheduled production get a count of 0 and null labels.
    """
    active_weeks = schedule.filter(col("production_count") > 0).distinct()
    return df.join(active_weeks, [LOCATION, WEEK], "left").fillna(
        0, ["production_count"]
    )


def build_raw_demand(panel: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add production context and season to a dense panel to match the raw demand schema."""
    with_season = with_production_context(panel, schedule).withColumn(
        "season", season_of(WEEK)
    )
    return with_season.select(schemas.DEMAND.names)


def panel_gaps(demand: DataFrame) -> DataFrame:
    """Find each series' runs of missing Mondays between the table's first and last Monday.

    A single pass keeps only the rows adjacent to a gap or at either end of a series. These rows
    also contain the calendar bounds, which avoids a second scan of the panel.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(WEEK)
    week = col(WEEK)
    next_week = col("following")
    is_series_start = col("opens_series")
    boundary_rows = materialize(
        demand.filter(is_monday(WEEK))
        .select(
            *PANEL_KEY,
            lag(WEEK).over(series_window).isNull().alias("opens_series"),
            lead(WEEK).over(series_window).alias("following"),
        )
        .filter(is_series_start | ~next_week.eqNullSafe(add_weeks(week, 1)))
    )
    bounds = {
        "first_monday": boundary_rows.select(F.min(WEEK)).scalar(),
        "last_monday": boundary_rows.select(F.max(WEEK)).scalar(),
    }
    gap_before = {
        "gap_start": when(is_series_start, col("first_monday")),
        "gap_end": add_weeks(week, -1),
        "gap_kind": "leading",
    }
    gap_after = {
        "gap_start": add_weeks(week, 1),
        "gap_end": coalesce(add_weeks(next_week, -1), col("last_monday")),
        "gap_kind": when(next_week.isNull(), "trailing").otherwise("inner"),
    }
    gap_length = (datediff("gap_end", "gap_start") / 7 + 1).cast("int")
    return (
        boundary_rows.withColumns(bounds)
        .select(*SERIES_KEY, explode_records([gap_before, gap_after]))
        .select(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            gap_length.alias("missing_weeks"),
            "gap_kind",
        )
        .filter(col("missing_weeks") > 0)
    )
