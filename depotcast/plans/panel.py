"""Queries that build the weekly panel and its keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depotcast.domain import EQUIPMENT, LOCATIONS, REQUESTS
from depotcast.operators import catalog, panel
from depotcast.plans.data import PlanningData
from depotcast.settings import HISTORY_WEEKS


def week_spine(
    spark: SparkSession, input_dir: str, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Build the panel's date spine: consecutive Mondays up to the week of the latest booking."""
    requests = PlanningData(spark, input_dir).raw(REQUESTS)
    return panel.build_week_spine(
        spark, panel.get_latest_received_date(requests), weeks
    )


def dense_panel(
    spark: SparkSession,
    input_dir: str,
    last_week: date | None = None,
    weeks: int = HISTORY_WEEKS,
    full_range: bool = False,
) -> DataFrame:
    """Aggregate individual bookings into a weekly panel with no gaps.

    With `full_range`, include every catalog SKU at every known location, even without bookings.
    """
    data = PlanningData(spark, input_dir)
    extra_series = (
        catalog.build_sku_location_pairs(data.equipment, data.locations)
        if full_range
        else None
    )
    return panel.dense_panel(data.raw(REQUESTS), last_week, weeks, extra_series)


def format_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate sequential surrogate keys (SKU-001, LOC-01) for clean dimensions, in file order."""
    data = PlanningData(spark, input_dir)

    def clean_with_line_numbers(name: str) -> DataFrame:
        cleaner = data.cleaners[name]
        return cleaner.accept(cleaner.first_rows(data.raw(name)))

    return catalog.generate_surrogate_keys(
        clean_with_line_numbers(EQUIPMENT), clean_with_line_numbers(LOCATIONS)
    )
