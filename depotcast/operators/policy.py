"""Reorder point policy.

A series should hold its forecast lead time demand plus safety stock. Weekly forecast errors are
assumed to be independent, so safety stock grows with the square root of the lead time.
An order replenishes the stock up to that reorder point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    rint,
    row_number,
    sqrt,
    try_divide,
    when,
)

from depotcast.domain import (
    CATEGORY,
    CRITICAL,
    LOCATION,
    OK,
    REORDER_NOW,
    RISK_STATUSES,
    SERIES_KEY,
    SKU,
    STOCK,
    UNITS,
)
from depotcast.functions.conditions import first_match, lookup
from depotcast.functions.numbers import normal_quantile, round_half_even
from depotcast.operators.catalog import categories
from depotcast.operators.relational import explode_records, with_row_number
from depotcast.settings import SERVICE_LEVEL

READY = "ready"
MEAN_FORECAST = "avg_weekly_forecast_demand"
ORDER_QUANTITY = "reorder_qty_recommended"
STATUS_COUNT_COLUMNS = {
    CRITICAL: "critical_count",
    REORDER_NOW: "reorder_now_count",
    OK: "ok_count",
}

_ROUNDED_COLUMNS = [
    "lead_time_weeks",
    "lead_time_demand",
    "safety_stock",
    "reorder_point",
    "weeks_of_cover",
]


def compute_mean_forecast(predictions: DataFrame, forecast_col: str) -> DataFrame:
    """Average each series' forecast over the test period, so no single week drives an order."""
    return predictions.groupBy(*SERIES_KEY).agg(avg(forecast_col).alias(MEAN_FORECAST))


def policy_inputs(
    inventory: DataFrame,
    equipment: DataFrame,
    predictions: DataFrame,
    category_errors: DataFrame,
    forecast_col: str,
) -> DataFrame:
    """Join the policy inputs for every stocked series and flag missing ones in ``plan_status``.

    Category errors are joined to the catalog because there are fewer SKUs than series.
    """
    sku_attributes = (
        equipment.select(SKU, "equipment_name", CATEGORY, "lead_time_days")
        .join(category_errors.select(CATEGORY, "std_error"), CATEGORY, "left")
        .withColumn("listed", lit(True))
    )
    status = (
        when(col("listed").isNull(), "unknown_sku")
        .when(col(MEAN_FORECAST).isNull(), "no_forecast")
        .when(col("std_error").isNull(), "no_error_estimate")
        .otherwise(READY)
    )
    return (
        inventory.join(
            compute_mean_forecast(predictions, forecast_col), SERIES_KEY, "left"
        )
        .join(sku_attributes, SKU, "left")
        .select(
            *SERIES_KEY,
            STOCK,
            "equipment_name",
            CATEGORY,
            "lead_time_days",
            MEAN_FORECAST,
            "std_error",
            status.alias("plan_status"),
        )
    )


def get_unplanned_series(inputs: DataFrame) -> DataFrame:
    """Return stocked series with no recommendation and the reason. They must not count as OK."""
    return inputs.filter(col("plan_status") != READY).select(
        *SERIES_KEY, STOCK, "plan_status"
    )


def _filter_ready(inputs: DataFrame) -> DataFrame:
    return inputs.filter(col("plan_status") == READY).drop("plan_status")


def risk_status() -> Column:
    """Classify a row's stock against its ``safety_stock`` and ``reorder_point``."""
    return (
        when(col(STOCK) < col("safety_stock"), CRITICAL)
        .when(col(STOCK) < col("reorder_point"), REORDER_NOW)
        .otherwise(OK)
    )


def _apply_policy(ready_inputs: DataFrame, z_score: Column) -> DataFrame:
    lead_time_weeks = col("lead_time_days") / 7
    lead_time_demand = col(MEAN_FORECAST) * lead_time_weeks
    safety_stock = z_score * col("std_error") * sqrt(lead_time_weeks)
    policy_cols = {
        "lead_time_weeks": lead_time_weeks,
        "lead_time_demand": lead_time_demand,
        "safety_stock": safety_stock,
        "reorder_point": lead_time_demand + safety_stock,
        "weeks_of_cover": try_divide(STOCK, MEAN_FORECAST),
    }
    shortfall = greatest(col("reorder_point") - col(STOCK), lit(0.0))
    recommendation_cols = {
        "risk_status": risk_status(),
        ORDER_QUANTITY: rint(shortfall).cast("long"),
    }
    return ready_inputs.withColumns(policy_cols).withColumns(recommendation_cols)


def build_recommendations(
    inputs: DataFrame, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Compute safety stock, reorder point, risk status and order quantity per plannable series.

    Status and quantity come from unrounded values, so 'Reorder Now' may order 0 units.
    """
    unrounded = _apply_policy(
        _filter_ready(inputs), lit(normal_quantile(service_level))
    )
    return unrounded.withColumns(
        {name: round_half_even(col(name), 2) for name in _ROUNDED_COLUMNS}
    )


def status_counts(statuses: Sequence[str] = RISK_STATUSES) -> list[Column]:
    """Return aggregate expressions that count the rows in each risk status."""
    return [
        count_if(col("risk_status") == status).alias(STATUS_COUNT_COLUMNS[status])
        for status in statuses
    ]


def units_to_reorder() -> Column:
    """Return an aggregate expression that sums the recommended order quantities."""
    return coalesce(F.sum(ORDER_QUANTITY), lit(0)).alias("total_units_to_reorder")


def _urgency_rank() -> Column:
    return lookup(
        "risk_status", {status: rank for rank, status in enumerate(RISK_STATUSES)}
    )


def urgency_sort_order() -> list[Column]:
    """Return the sort keys for reorder lists: risk, then descending quantity, then series key."""
    return [_urgency_rank(), desc(ORDER_QUANTITY), col(SKU), col(LOCATION)]


def with_report_position(recommendations: DataFrame) -> DataFrame:
    """Number all rows from 1 in :func:`urgency_sort_order`, avoiding a single-partition sort."""
    with_sort_keys = recommendations.withColumns(
        {"urgency": _urgency_rank(), "descending": -col(ORDER_QUANTITY)}
    )
    numbered = with_row_number(
        with_sort_keys, "report_position", ["urgency", "descending", *SERIES_KEY]
    )
    return numbered.select("report_position", *recommendations.columns)


def compare_plans(old_plan: DataFrame, new_plan: DataFrame) -> DataFrame:
    """Return new values, previous recommendation and change type for each series in either plan."""
    status = col("risk_status")
    previous_status = col("previous_status")
    previous_values = old_plan.select(
        *SERIES_KEY,
        status.alias("previous_status"),
        col(ORDER_QUANTITY).alias("previous_qty"),
    )
    change_kind = first_match(
        {
            "added": previous_status.isNull(),
            "removed": status.isNull(),
            "changed": (status != previous_status)
            | (col(ORDER_QUANTITY) != col("previous_qty")),
            "same": lit(True),
        }
    )
    value_cols = [STOCK, MEAN_FORECAST, "std_error", "safety_stock", "reorder_point"]
    value_cols += [status, ORDER_QUANTITY, previous_status, "previous_qty"]
    return new_plan.join(previous_values, SERIES_KEY, "full").select(
        *SERIES_KEY, change_kind.alias("change_kind"), *value_cols
    )


def count_risk_by_category(recommendations: DataFrame) -> DataFrame:
    """Count the series in each risk status per category."""
    return (
        recommendations.groupBy(CATEGORY)
        .agg(
            *status_counts([OK, REORDER_NOW, CRITICAL]),
            count("*").alias("sku_locations"),
        )
        .orderBy("sku_locations", CATEGORY)
    )


def rank_reorders(recommendations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most urgent reorders, ranked from 1 after the limit is applied."""
    sort_order = urgency_sort_order()
    top_reorders = recommendations.orderBy(sort_order).limit(top_n)
    return top_reorders.select(
        row_number().over(Window.orderBy(sort_order)).alias("priority"),
        SKU,
        "equipment_name",
        LOCATION,
        STOCK,
        MEAN_FORECAST,
        "lead_time_demand",
        "safety_stock",
        "reorder_point",
        "risk_status",
        ORDER_QUANTITY,
    )


def _order_cost() -> Column:
    return F.sum(col(ORDER_QUANTITY) * col("unit_cost"))


def sweep_service_levels(
    inputs: DataFrame,
    equipment: DataFrame,
    percentages: Sequence[int] = (80, 90, 95, 99),
) -> DataFrame:
    """Compute risk counts, order volume and cost per service level and category in one pass."""
    service_levels = (
        {"service_level_pct": pct, "z": normal_quantile(pct / 100)}
        for pct in percentages
    )
    with_cost = _filter_ready(inputs).join(equipment.select(SKU, "unit_cost"), SKU)
    return (
        _apply_policy(with_cost.select("*", explode_records(service_levels)), col("z"))
        .groupBy("service_level_pct", CATEGORY)
        .agg(*status_counts(), units_to_reorder(), _order_cost().alias("reorder_cost"))
    )


def compute_supplier_spend(
    recommendations: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Aggregate recommended orders by supplier; SKUs with a null supplier form one group."""
    return (
        recommendations.filter(col(ORDER_QUANTITY) > 0)
        .join(equipment.select(SKU, "supplier", "unit_cost"), SKU)
        .groupBy("supplier")
        .agg(
            count("*").alias("order_lines"),
            count_distinct(SKU).alias("skus"),
            count_if(col("risk_status") == CRITICAL).alias("critical_lines"),
            F.sum(ORDER_QUANTITY).alias("total_units"),
            _order_cost().alias("total_cost"),
            F.max("lead_time_days").alias("max_lead_time_days"),
        )
    )


def compute_safety_stock_coverage(
    predictions: DataFrame,
    equipment: DataFrame,
    category_errors: DataFrame,
    forecast_col: str,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Measure per category how often forecast plus one week's safety stock met test-week demand.

    The policy assumes normally distributed errors; this reports the service level achieved with
    the observed errors.
    """
    buffer = normal_quantile(service_level) * col("std_error")
    category_buffers = category_errors.select(
        CATEGORY, buffer.alias("weekly_buffer")
    ).dropna()
    excess_demand = col(UNITS) - (col(forecast_col) + col("weekly_buffer"))
    return (
        predictions.join(categories(equipment).join(category_buffers, CATEGORY), SKU)
        .groupBy(CATEGORY, "weekly_buffer")
        .agg(
            count("*").alias("n_observations"),
            count_if(excess_demand <= 0).alias("covered_weeks"),
            (count_if(excess_demand <= 0) / count("*")).alias("achieved_level"),
            F.sum(greatest(excess_demand, lit(0.0))).alias("short_units"),
        )
    )
