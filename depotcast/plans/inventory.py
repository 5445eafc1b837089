"""Inventory queries: weeks of cover, stockout risk and reorder recommendations."""

from pyspark.sql import DataFrame, SparkSession

from depotcast.domain import (
    DEMAND_FACTORS,
    MOVING_AVERAGE,
    PANEL_KEY,
    SCHEDULE,
    STOCKING_TARGETS,
)
from depotcast.operators import cover, policy, schedule, transfers
from depotcast.plans.data import PlanningData
from depotcast.sources.workspace import materialize


def _compute_weeks_of_cover(data: PlanningData) -> DataFrame:
    return cover.weeks_of_cover(data.recent_demand, data.inventory)


def _compute_scheduled_demand(data: PlanningData) -> DataFrame:
    return schedule.scheduled_demand(
        data.inventory, data.equipment, data.raw(SCHEDULE), data.raw(DEMAND_FACTORS)
    )


def recent_demand_cover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each series' mean demand over the last twelve weeks and its weeks of cover."""
    return _compute_weeks_of_cover(PlanningData(spark, input_dir))


def lowest_weeks_of_cover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fifteen series with the fewest weeks of cover at their recent demand rate."""
    data = PlanningData(spark, input_dir)
    return cover.get_lowest_cover(
        _compute_weeks_of_cover(data), data.equipment, data.locations
    )


def quick_risk_flag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fifteen series with the lowest stock net of recent lead-time demand."""
    data = PlanningData(spark, input_dir)
    return cover.estimate_stockout_risk(
        _compute_weeks_of_cover(data), data.equipment, data.locations
    )


def stock_for_cover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each series' target stock from its recent demand and stocking factor."""
    data = PlanningData(spark, input_dir)
    return cover.target_stock(data.recent_demand, data.raw(STOCKING_TARGETS))


def scheduled_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate weekly demand for each stocked series from the production schedule."""
    return _compute_scheduled_demand(PlanningData(spark, input_dir)).select(
        *PANEL_KEY, "expected_demand"
    )


def upcoming_shortage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project each series' stockout from the schedule, and whether an order can arrive in time."""
    data = PlanningData(spark, input_dir)
    return schedule.upcoming_shortage(_compute_scheduled_demand(data), data.last_week)


def avg_forecast_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each series' weekly demand as its mean test-period moving-average forecast."""
    return policy.compute_mean_forecast(
        PlanningData(spark, input_dir).backtest, MOVING_AVERAGE
    )


def policy_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return stock, lead time, forecast, error and planning eligibility per stocked series."""
    return PlanningData(spark, input_dir).policy_inputs()


def risk_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count series by equipment category and risk status."""
    return policy.count_risk_by_category(PlanningData(spark, input_dir).recommendations)


def reorder_priority(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten most urgent reorders."""
    return policy.rank_reorders(PlanningData(spark, input_dir).recommendations)


def service_level_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare risk counts, order volume and purchase cost across service levels."""
    data = PlanningData(spark, input_dir)
    return policy.sweep_service_levels(data.policy_inputs(), data.equipment)


def supplier_reorder_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate reorder recommendations into one purchase summary per supplier."""
    data = PlanningData(spark, input_dir)
    return policy.compute_supplier_spend(data.recommendations, data.equipment)


def quick_flag_vs_policy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the history-based quick risk flag with the forecast-based risk status."""
    data = PlanningData(spark, input_dir)
    return cover.compare_quick_flag_to_policy(data.recent_demand, data.recommendations)


def safety_stock_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether one week's safety stock covers 95 percent of each category's test weeks."""
    data = PlanningData(spark, input_dir)
    return policy.compute_safety_stock_coverage(
        data.predictions, data.equipment, data.category_errors(), MOVING_AVERAGE
    )


def stock_transfers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan transfers that fill recommended orders from other depots' surplus stock."""
    data = PlanningData(spark, input_dir)
    return transfers.plan_transfers(materialize(data.recommendations), data.locations)
