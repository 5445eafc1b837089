"""Aggregations for the exploratory charts. `demand` is clean demand joined with SKU categories.

Unpartitioned windows are only applied to one row per date or month, which bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    desc,
    floor,
    least,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
    year,
)

from depotcast.domain import CATEGORY, LOCATION, SKU, TYPE_COLUMNS, UNITS, WEEK
from depotcast.functions.numbers import round_float_noise
from depotcast.operators.demand import sum_units_by
from depotcast.operators.relational import explode_records

_HIGH_DEMAND_THRESHOLD = 20


def demand_histogram(
    demand: DataFrame, bin_width: int = 2, bins: int = 29
) -> DataFrame:
    """Count rows per demand bin from 0, excluding values above the last bin's inclusive edge."""
    bin_index = least(floor(col(UNITS) / bin_width), lit(bins - 1))
    counts = (
        demand.filter(col(UNITS) <= bin_width * bins)
        .groupBy(bin_index.alias("id"))
        .agg(F.count("*").alias("row_count"))
    )
    bin_low = (col("id") * bin_width).cast("int")
    return (
        demand.sparkSession.range(bins)
        .join(counts, "id", "left")
        .select(
            bin_low.alias("bin_low"),
            (bin_low + bin_width).alias("bin_high"),
            "row_count",
        )
        .fillna(0)
        .orderBy("bin_low")
    )


def zero_and_tail_share(demand: DataFrame) -> DataFrame:
    """Return the row count and the percentages of rows with zero demand and with over 20 units."""
    return demand.select(
        F.count("*").alias("row_count"),
        (avg((col(UNITS) == 0).cast("int")) * 100).alias("zero_pct"),
        (avg((col(UNITS) > _HIGH_DEMAND_THRESHOLD).cast("int")) * 100).alias(
            f"over_{_HIGH_DEMAND_THRESHOLD}_pct"
        ),
    )


def weekly_trend(demand: DataFrame, weeks: int = 8) -> DataFrame:
    """Compute total demand per date and its trailing mean over up to `weeks` dates."""
    rolling_window = Window.orderBy(WEEK).rowsBetween(1 - weeks, 0)
    return (
        demand.groupBy(WEEK)
        .agg(F.sum(UNITS).alias("total_demand"))
        .withColumn(f"rolling_{weeks}wk", avg("total_demand").over(rolling_window))
    )


def compute_weekly_average_by_year(trend: DataFrame) -> DataFrame:
    """Average the weekly totals from :func:`weekly_trend` by calendar year."""
    return trend.groupBy(year(WEEK).alias("year")).agg(
        F.count("*").alias("weeks"), avg("total_demand").alias("avg_weekly_total")
    )


def monthly_seasonality(demand: DataFrame) -> DataFrame:
    """Average demand by month across years. Ties for peak or trough go to the earlier month."""

    def is_top_ranked(sort_col: Column) -> Column:
        return row_number().over(Window.orderBy(sort_col, "month")) == 1

    peak_trough_flags = {
        "is_peak": is_top_ranked(desc("avg_units")),
        "is_trough": is_top_ranked(asc("avg_units")),
    }
    return (
        demand.groupBy("month")
        .agg(avg(UNITS).alias("avg_units"))
        .withColumns(peak_trough_flags)
    )


def find_peak_and_trough(seasonality: DataFrame) -> DataFrame:
    """Return the peak and trough months from :func:`monthly_seasonality` as one row."""
    return seasonality.select(
        F.max(when(col("is_peak"), col("month"))).alias("peak_month"),
        F.max(when(col("is_trough"), col("month"))).alias("trough_month"),
    )


def demand_totals(demand: DataFrame) -> DataFrame:
    """Compute total demand per category and per location ID in one pass, in long format."""
    members = [
        {"dimension": "category", "member": col(CATEGORY)},
        {"dimension": "location", "member": col(LOCATION)},
    ]
    return (
        sum_units_by(demand, CATEGORY, LOCATION)
        .select(explode_records(members), UNITS)
        .dropna(subset=["member"])
        .groupBy("dimension", "member")
        .agg(F.sum(UNITS).alias("total_demand"))
        .orderBy("dimension", desc("total_demand"), "member")
    )


def _volatility_sort_order() -> list[Column]:
    return [round_float_noise(col("cv")).desc_nulls_last(), col(SKU)]


def rank_skus_by_sample_cv(
    demand: DataFrame, equipment: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top catalog SKUs by sample coefficient of variation, with unrounded values."""
    return (
        demand.groupBy(SKU)
        .agg(avg(UNITS).alias("mean_units"), stddev_samp(UNITS).alias("std_units"))
        .withColumn("cv", try_divide("std_units", "mean_units"))
        .join(equipment.select(SKU, "equipment_name"), SKU)
        .orderBy(_volatility_sort_order())
        .limit(count)
    )


def category_type_pivot(demand: DataFrame) -> DataFrame:
    """Pivot mean demand to one row per category and one column per known production type."""
    production_type = col("production_type")
    means = (
        avg(when(production_type == label, col(UNITS))).alias(name)
        for label, name in TYPE_COLUMNS.items()
    )
    filtered = demand.filter(
        col(CATEGORY).isNotNull() & production_type.isin(*TYPE_COLUMNS)
    )
    return filtered.groupBy(CATEGORY).agg(*means)


def summarize_findings(
    shares: DataFrame,
    trend: DataFrame,
    seasonality: DataFrame,
    totals: DataFrame,
    volatility: DataFrame,
) -> DataFrame:
    """Combine the main finding from each chart's table into one summary row."""

    def get_first_value(df: DataFrame, column: str, *sort_cols: Column | str) -> Column:
        return df.orderBy(*sort_cols).select(column).limit(1).scalar()

    def get_top_member(dimension: str) -> Column:
        members = totals.filter(col("dimension") == dimension)
        return get_first_value(members, "member", desc("total_demand"), "member")

    yearly_averages = compute_weekly_average_by_year(trend)
    peak_and_trough = find_peak_and_trough(seasonality)
    return shares.withColumns(
        {
            "first_year_avg": get_first_value(
                yearly_averages, "avg_weekly_total", asc("year")
            ),
            "last_year_avg": get_first_value(
                yearly_averages, "avg_weekly_total", desc("year")
            ),
            "peak_month": peak_and_trough.select("peak_month").scalar(),
            "trough_month": peak_and_trough.select("trough_month").scalar(),
            "top_category": get_top_member("category"),
            "top_location_id": get_top_member("location"),
            "most_volatile_sku": get_first_value(
                volatility, SKU, *_volatility_sort_order()
            ),
        }
    )
