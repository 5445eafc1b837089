"""Backtest the reorder recommendations against actual demand in the test weeks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    rint,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
)

from depotcast.domain import CATEGORY, SERIES_KEY, STOCK, UNITS, WEEK

_TOTAL_FIELDS = ("short_weeks", UNITS, "units_served", "units_ordered")


def _sum_order_quantities(orders: Column) -> Column:
    return aggregate(
        orders["quantity"], lit(0).cast("long"), lambda acc, qty: acc + qty
    )


def _build_state(on_hand: Column, orders: Column, totals: list[Column]) -> Column:
    total_cols = (
        total.cast("long").alias(name) for name, total in zip(_TOTAL_FIELDS, totals)
    )
    return struct(on_hand.alias("on_hand"), orders.alias("orders"), *total_cols)


def _next_state(state: Column, week: Column) -> Column:
    """Receive due orders, serve demand from available stock, and order up to the reorder point."""
    current_day = unix_date(week[WEEK]).cast("long")
    open_orders = F.filter(state["orders"], lambda order: order["due"] > current_day)
    inventory_position = state["on_hand"] + _sum_order_quantities(state["orders"])
    available = inventory_position - _sum_order_quantities(open_orders)
    served = least(available, week[UNITS])
    order_qty = rint(
        greatest(col("reorder_point") - (inventory_position - served), lit(0.0))
    )
    order_qty = order_qty.cast("long")
    new_order = struct(
        (current_day + col("lead_time_days")).alias("due"), order_qty.alias("quantity")
    )
    increments = ((served < week[UNITS]).cast("long"), week[UNITS], served, order_qty)
    totals = [state[name] + amount for name, amount in zip(_TOTAL_FIELDS, increments)]
    return _build_state(
        available - served, concat(open_orders, array(new_order)), totals
    )


def simulate_policy(recommendations: DataFrame, predictions: DataFrame) -> DataFrame:
    """Simulate each recommended series over its test weeks, using its stock and reorder point.

    Unmet demand is lost, not backordered, and served units are not returned. Each series has few
    test weeks, so they are collected into an array and folded within a single row.
    """
    test_weeks = predictions.groupBy(*SERIES_KEY).agg(
        sort_array(collect_list(struct(WEEK, UNITS))).alias("test_weeks")
    )
    empty_orders = array().cast("array<struct<due: long, quantity: long>>")
    initial_state = _build_state(
        col(STOCK), empty_orders, [lit(0)] * len(_TOTAL_FIELDS)
    )
    final_state = col("end")
    return (
        recommendations.join(test_weeks, SERIES_KEY)
        .withColumn("end", aggregate("test_weeks", initial_state, _next_state))
        .select(
            *SERIES_KEY,
            CATEGORY,
            size("test_weeks").cast("long").alias("weeks"),
            *(final_state[name].alias(name) for name in _TOTAL_FIELDS),
            final_state["on_hand"].alias("end_on_hand"),
            _sum_order_quantities(final_state["orders"]).alias("end_on_order"),
            try_divide(final_state["units_served"], final_state[UNITS]).alias(
                "fill_rate"
            ),
        )
    )


def compute_overall_fill_rate(results: DataFrame) -> DataFrame:
    """Sum units requested and served in :func:`simulate_policy` results and add the fill rate."""
    totals = results.select(
        *(F.sum(name).alias(name) for name in (UNITS, "units_served"))
    )
    return totals.withColumn("fill_rate", try_divide("units_served", UNITS))
