"""Queries on demand drivers and variability."""

from pyspark.sql import DataFrame, SparkSession

from depotcast.operators import demand, exploration, schedule, segments
from depotcast.plans.data import PlanningData


def top_skus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten SKUs by total demand."""
    data = PlanningData(spark, input_dir)
    return demand.top_skus(data.demand, data.equipment)


def category_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank equipment categories by total demand."""
    data = PlanningData(spark, input_dir)
    return demand.rank_categories(data.demand, data.equipment)


def location_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare demand and SKU assortment across locations, with location names."""
    data = PlanningData(spark, input_dir)
    return demand.compare_locations(data.demand, data.locations)


def sku_volatility_population(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten SKUs with the highest population coefficient of variation."""
    data = PlanningData(spark, input_dir)
    return demand.rank_skus_by_population_cv(data.demand, data.equipment)


def sku_volatility_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten hardest SKUs to forecast, ranked by sample coefficient of variation."""
    data = PlanningData(spark, input_dir)
    return exploration.rank_skus_by_sample_cv(data.demand, data.equipment)


def production_type_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize demand by production type."""
    return demand.summarize_by_production_type(PlanningData(spark, input_dir).demand)


def production_size_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize demand by production size."""
    return demand.summarize_by_production_size(PlanningData(spark, input_dir).demand)


def top_sku_rolling_avg(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first fifteen weeks of the highest-demand SKU, with a four-week rolling mean."""
    return demand.compute_top_sku_rolling_mean(PlanningData(spark, input_dir).demand)


def top_category_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five category-location pairs by total demand."""
    data = PlanningData(spark, input_dir)
    return demand.get_top_category_locations(
        data.demand, data.equipment, data.locations
    )


def demand_with_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return clean demand for catalog SKUs with their category. All charts use this as input."""
    return PlanningData(spark, input_dir).catalog_demand


def demand_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count panel rows by demand quantity, in bins of two units."""
    return exploration.demand_histogram(PlanningData(spark, input_dir).catalog_demand)


def zero_and_tail_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the percentages of panel rows with zero demand and with more than 20 units."""
    return exploration.zero_and_tail_share(
        PlanningData(spark, input_dir).catalog_demand
    )


def weekly_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute company-wide weekly demand and its eight-week rolling mean."""
    return exploration.weekly_trend(PlanningData(spark, input_dir).catalog_demand)


def yearly_weekly_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean company-wide weekly demand for each calendar year."""
    return exploration.compute_weekly_average_by_year(weekly_trend(spark, input_dir))


def monthly_seasonality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean demand per calendar month and flag the peak and the trough."""
    return exploration.monthly_seasonality(
        PlanningData(spark, input_dir).catalog_demand
    )


def peak_trough_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the calendar months with the highest and lowest mean demand."""
    return exploration.find_peak_and_trough(monthly_seasonality(spark, input_dir))


def demand_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute total demand per category and, separately, per location."""
    return exploration.demand_totals(PlanningData(spark, input_dir).catalog_demand)


def category_type_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot mean demand by equipment category and production type."""
    return exploration.category_type_pivot(
        PlanningData(spark, input_dir).catalog_demand
    )


def calibrate_demand_factors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each category's demand multipliers for production type and size from history."""
    data = PlanningData(spark, input_dir)
    return schedule.calibrate_factors(data.demand, data.equipment)


def sku_value_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify SKUs by their share of demand value to set planning priorities."""
    data = PlanningData(spark, input_dir)
    return segments.classify_skus_by_value(data.demand, data.equipment)


def demand_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each series by demand pattern.

    This identifies series too intermittent or erratic for safety stock that assumes normal errors.
    """
    return segments.classify_demand_patterns(PlanningData(spark, input_dir).demand)
