"""Exploratory data analysis: source tables for six charts and a summary of key findings."""

from pyspark.sql import DataFrame, SparkSession

from depotcast.domain import CATEGORY, PANEL_KEY, UNITS
from depotcast.operators import exploration
from depotcast.plans.data import PlanningData
from depotcast.sources.workspace import OutputFolder, materialize


def explore_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the chart tables under ``exploration`` and return the key findings."""
    data = PlanningData(spark, input_dir)
    demand_df = materialize(
        data.catalog_demand.select(
            *PANEL_KEY, "month", "production_type", UNITS, CATEGORY
        )
    )
    tables = {
        "demand_histogram": exploration.demand_histogram(demand_df),
        "zero_and_tail_share": exploration.zero_and_tail_share(demand_df),
        "weekly_trend": exploration.weekly_trend(demand_df),
        "monthly_seasonality": exploration.monthly_seasonality(demand_df),
        "demand_totals": exploration.demand_totals(demand_df),
        "sku_volatility_sample": exploration.rank_skus_by_sample_cv(
            demand_df, data.equipment
        ),
        "category_type_pivot": exploration.category_type_pivot(demand_df),
    }
    saved_tables = OutputFolder(spark, output_dir).child("exploration").save_all(tables)
    return exploration.summarize_findings(
        shares=saved_tables["zero_and_tail_share"],
        trend=saved_tables["weekly_trend"],
        seasonality=saved_tables["monthly_seasonality"],
        totals=saved_tables["demand_totals"],
        volatility=saved_tables["sku_volatility_sample"],
    )
