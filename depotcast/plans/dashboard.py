"""The three dashboard tables, built directly from the raw tables and the moving-average plan."""

from pyspark.sql import DataFrame, SparkSession

from depotcast.operators import dashboard
from depotcast.plans.data import PlanningData


def dashboard_inventory_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a denormalized table of stockout risk and recommended orders by SKU and location."""
    data = PlanningData(spark, input_dir)
    return dashboard.inventory_risk(data.recommendations, data.locations)


def dashboard_forecast_vs_actual(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return forecast and actual demand per test week, with equipment and location names."""
    data = PlanningData(spark, input_dir)
    return dashboard.forecast_vs_actual(data.backtest, data.equipment, data.locations)


def dashboard_kpi_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the dashboard KPIs: risk counts and units to reorder per category."""
    return dashboard.kpi_summary(dashboard_inventory_risk(spark, input_dir))
