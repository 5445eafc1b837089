"""Demand driver analysis: rankings and comparisons over the clean panel.

The panel is aggregated to one row per SKU or series before dimension joins. Means are per panel
row, include zero-demand weeks and are rounded half up. Ties are broken by key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    stddev_pop,
    try_divide,
)

from depotcast.domain import CATEGORY, LOCATION, SERIES_KEY, SKU, UNITS, WEEK
from depotcast.functions.conditions import lookup
from depotcast.functions.numbers import round_float_noise
from depotcast.operators.catalog import categories, get_location_names
from depotcast.operators.relational import with_row_number

# Report descriptions for each production size, with a default for any other label.
_SIZE_DESCRIPTIONS = {
    "Large": "High equipment need",
    "Medium": "Moderate equipment need",
    "Small": "Low equipment need",
}
_DEFAULT_SIZE_DESCRIPTION = "No active production"


def _total_demand() -> Column:
    return F.sum(UNITS).alias("total_demand")


def _avg_weekly_demand() -> Column:
    return F.round(avg(UNITS), 2).alias("avg_weekly_demand")


def sum_units_by(demand: DataFrame, *group_cols: str) -> DataFrame:
    """Sum units by `group_cols`, preserving the units column name."""
    return demand.groupBy(*group_cols).agg(F.sum(UNITS).alias(UNITS))


def filter_to_top_key(demand: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows for the key with the highest total demand.

    The key is collected first and applied as a filter, so selecting its rows needs no shuffle.
    """
    top_row = sum_units_by(demand, *key_cols).orderBy(desc(UNITS), *key_cols).first()
    for column in key_cols:
        demand = demand.filter(col(column) == lit(top_row and top_row[column]))
    return demand


def top_skus(demand: DataFrame, equipment: DataFrame, count: int = 10) -> DataFrame:
    """Return the catalog SKUs with the highest total demand."""
    per_sku = demand.groupBy(SKU).agg(
        _total_demand(), _avg_weekly_demand(), F.max(UNITS).alias("max_weekly_demand")
    )
    return (
        equipment.select(SKU, "equipment_name", CATEGORY)
        .join(per_sku, SKU)
        .orderBy(desc("total_demand"), SKU)
        .limit(count)
    )


def rank_categories(demand: DataFrame, equipment: DataFrame) -> DataFrame:
    """Rank categories by total demand. Ties share a rank and leave a gap, as in SQL ``RANK``."""
    totals = (
        sum_units_by(demand, SKU)
        .join(categories(equipment), SKU)
        .groupBy(CATEGORY)
        .agg(_total_demand())
    )
    with_sort_key = totals.withColumn("descending", -col("total_demand"))
    rank = F.min("place").over(Window.partitionBy("total_demand")).cast("int")
    return with_row_number(with_sort_key, "place", ["descending", CATEGORY]).select(
        CATEGORY, "total_demand", rank.alias("demand_rank")
    )


def compare_locations(demand: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarize demand and distinct SKUs per location name, including SKUs with zero demand."""
    return (
        demand.groupBy(*SERIES_KEY)
        .agg(F.sum(UNITS).alias(UNITS), F.count("*").alias("rows"))
        .join(get_location_names(locations), LOCATION)
        .groupBy("location_name")
        .agg(
            _total_demand(),
            F.round(F.sum(UNITS) / F.sum("rows"), 2).alias("avg_weekly_demand"),
            count_distinct(SKU).alias("distinct_skus_rented"),
        )
        .orderBy(desc("total_demand"), "location_name")
    )


def rank_skus_by_population_cv(
    demand: DataFrame, equipment: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top catalog SKUs by population coefficient of variation, to two decimals."""
    mean, stddev = avg(UNITS), stddev_pop(UNITS)
    per_sku = demand.groupBy(SKU).agg(
        F.round(mean, 2).alias("mean_weekly_demand"),
        F.round(round_float_noise(stddev), 2).alias("stddev_weekly_demand"),
        F.round(round_float_noise(try_divide(stddev, mean)), 2).alias(
            "coefficient_of_variation"
        ),
    )
    return (
        equipment.select(SKU, "equipment_name")
        .join(per_sku, SKU)
        .orderBy(desc_nulls_last("coefficient_of_variation"), SKU)
        .limit(count)
    )


def summarize_by_production_type(demand: DataFrame) -> DataFrame:
    """Summarize demand per production type; ``weeks_observed`` counts panel rows."""
    return (
        demand.groupBy("production_type")
        .agg(
            F.count("*").alias("weeks_observed"), _total_demand(), _avg_weekly_demand()
        )
        .orderBy(desc("avg_weekly_demand"), "production_type")
    )


def summarize_by_production_size(demand: DataFrame) -> DataFrame:
    """Compute mean demand per production size, with a human-readable description."""
    description = coalesce(
        lookup("production_size", _SIZE_DESCRIPTIONS), lit(_DEFAULT_SIZE_DESCRIPTION)
    )
    return (
        demand.groupBy("production_size")
        .agg(_avg_weekly_demand())
        .withColumn("interpretation", description)
        .orderBy(desc("avg_weekly_demand"), "production_size")
    )


def compute_top_sku_rolling_mean(demand: DataFrame, num_dates: int = 15) -> DataFrame:
    """Return the top SKU's earliest weekly totals with a trailing mean over up to four rows."""
    rolling_window = Window.orderBy(WEEK).rowsBetween(-3, 0)
    return (
        sum_units_by(filter_to_top_key(demand, SKU), WEEK)
        .orderBy(WEEK)
        .limit(num_dates)
        .select(
            WEEK,
            col(UNITS).alias("weekly_demand"),
            F.round(avg(UNITS).over(rolling_window), 2).alias("rolling_4wk_avg"),
        )
    )


def get_top_category_locations(
    demand: DataFrame, equipment: DataFrame, locations: DataFrame, count: int = 5
) -> DataFrame:
    """Return the (category, location name) pairs with the highest total demand."""
    return (
        sum_units_by(demand, *SERIES_KEY)
        .join(categories(equipment), SKU)
        .join(get_location_names(locations), LOCATION)
        .groupBy(CATEGORY, "location_name")
        .agg(_total_demand())
        .orderBy(desc("total_demand"), CATEGORY, "location_name")
        .limit(count)
    )
