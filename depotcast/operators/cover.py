"""Stock cover based on recent demand: a stockout risk estimate that needs no forecast."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    greatest,
    lit,
    rint,
    try_divide,
    when,
)

from depotcast.domain import (
    CATEGORY,
    LOCATION,
    RISK_STATUSES,
    SERIES_KEY,
    SKU,
    STOCK,
    UNITS,
    WEEK,
)
from depotcast.functions.dates import add_weeks, date_literal
from depotcast.functions.numbers import round_float_noise, finite
from depotcast.operators.relational import explode_records
from depotcast.settings import RECENT_WEEKS

POTENTIAL_RISK = "Potential Risk"
LIKELY_OK = "Likely OK"

# Target weeks of cover for a stocking factor of 1.
BASE_COVER_WEEKS = 4

_RECENT_MEAN = "recent_avg_weekly_demand"


def recent_demand(
    demand: DataFrame, last_week: date | None, weeks: int = RECENT_WEEKS
) -> DataFrame:
    """Aggregate demand per series over the `weeks` up to `last_week`, without zero-filling gaps."""
    return (
        demand.filter(col(WEEK) > add_weeks(date_literal(last_week), -weeks))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("recent_weeks"),
            F.sum(col(UNITS).cast("double")).alias("recent_units"),
        )
        .withColumn(_RECENT_MEAN, col("recent_units") / col("recent_weeks"))
    )


def weeks_of_cover(recent_stats: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute weeks of cover per series; null if stock is unknown or recent demand is zero."""
    # Dividing once, rather than by the mean, keeps a cover such as 1.125 exact for rounding.
    cover = try_divide(col(STOCK).cast("double") * col("recent_weeks"), "recent_units")
    return recent_stats.join(inventory, SERIES_KEY, "left").select(
        *SERIES_KEY, "recent_weeks", _RECENT_MEAN, STOCK, cover.alias("weeks_of_cover")
    )


def _join_stocked_with_dimensions(
    cover: DataFrame, equipment: DataFrame, locations: DataFrame
) -> DataFrame:
    return (
        cover.filter(col(STOCK).isNotNull())
        .join(equipment, SKU)
        .join(locations, LOCATION)
    )


def get_lowest_cover(
    cover: DataFrame,
    equipment: DataFrame,
    locations: DataFrame,
    count: int = 15,
    idle_first: bool = True,
) -> DataFrame:
    """Return the series with the fewest weeks of cover, rounded to two decimals.

    Series without recent demand have null cover and sort first unless `idle_first` is false.
    """
    ascending = asc_nulls_first if idle_first else asc_nulls_last
    return (
        _join_stocked_with_dimensions(cover, equipment, locations)
        .select(
            SKU,
            "equipment_name",
            LOCATION,
            "location_name",
            STOCK,
            F.round(_RECENT_MEAN, 2).alias(_RECENT_MEAN),
            F.round("weeks_of_cover", 2).alias("weeks_of_cover"),
        )
        .orderBy(ascending("weeks_of_cover"), *SERIES_KEY)
        .limit(count)
    )


def _estimate_lead_time_demand() -> Column:
    return col(_RECENT_MEAN) * (col("lead_time_days") / 7)


def _quick_risk_flag() -> Column:
    flag = when(col(STOCK) < _estimate_lead_time_demand(), POTENTIAL_RISK).otherwise(
        LIKELY_OK
    )
    return flag.alias("quick_risk_flag")


def estimate_stockout_risk(
    cover: DataFrame, equipment: DataFrame, locations: DataFrame, count: int = 15
) -> DataFrame:
    """Return the series with the lowest stock net of estimated lead-time demand."""
    return (
        _join_stocked_with_dimensions(cover, equipment, locations)
        .select(
            SKU,
            "equipment_name",
            CATEGORY,
            "lead_time_days",
            LOCATION,
            "location_name",
            STOCK,
            _RECENT_MEAN,
            _estimate_lead_time_demand().alias("lead_time_demand_estimate"),
            _quick_risk_flag(),
        )
        .orderBy(
            round_float_noise(col(STOCK) - col("lead_time_demand_estimate")),
            *SERIES_KEY,
        )
        .limit(count)
    )


def compare_quick_flag_to_policy(
    recent_stats: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count series and sum reorder units for every pair of quick flag and policy risk status."""
    join_keys = ["quick_risk_flag", "risk_status"]
    observed = (
        recommendations.join(recent_stats, SERIES_KEY)
        .groupBy(_quick_risk_flag(), "risk_status")
        .agg(
            F.count("*").alias("sku_locations"),
            F.sum("reorder_qty_recommended").alias("total_units_to_reorder"),
        )
    )
    combinations = explode_records(
        dict(zip(join_keys, (flag, status)))
        for flag in (POTENTIAL_RISK, LIKELY_OK)
        for status in RISK_STATUSES
    )
    return (
        recent_stats.sparkSession.range(1)
        .select(combinations)
        .join(observed, join_keys, "left")
        .fillna(0)
    )


def target_stock(recent_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each series' target stock from its stocking factor, with a minimum of one unit."""
    target_units = rint(col(_RECENT_MEAN) * BASE_COVER_WEEKS * col("stocking_factor"))
    factors = targets.filter(finite("stocking_factor").isNotNull()).distinct()
    return recent_stats.join(factors, SERIES_KEY).select(
        *SERIES_KEY,
        _RECENT_MEAN,
        "stocking_factor",
        greatest(target_units, lit(1.0)).try_cast("long").alias("target_stock"),
    )
