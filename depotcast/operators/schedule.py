"""Multiplicative demand model, with factors set by the planners or fitted to history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    try_divide,
    when,
)

from depotcast.domain import (
    CATEGORY,
    LOCATION,
    SERIES_KEY,
    SKU,
    STOCK,
    TYPE_COLUMNS,
    UNITS,
    WEEK,
)
from depotcast.functions.conditions import lookup
from depotcast.functions.dates import add_weeks, date_literal
from depotcast.operators.catalog import categories
from depotcast.operators.relational import repartition_by
from depotcast.operators.skew import partition_count_for_rows
from depotcast.sources.workspace import materialize

# Multipliers of a SKU's base rate: by production size, by the number of concurrent productions
# (intercept and slope), and in idle weeks. Expected demand never falls below the floor.
SIZE_FACTORS = {"Small": 0.5, "Medium": 1.0, "Large": 1.8}
ACTIVITY_INTERCEPT = 0.6
ACTIVITY_SLOPE = 0.4
IDLE_FACTOR = 0.05
DEMAND_FLOOR = 0.001

_FACTOR_KEY = [CATEGORY, "production_type", "production_size"]


def scheduled_demand(
    inventory: DataFrame, equipment: DataFrame, schedule: DataFrame, factors: DataFrame
) -> DataFrame:
    """Compute expected weekly demand for every stocked series from its location's schedule.

    Expected demand is null where a factor is unknown. Stock and lead time are passed through.
    """
    production_count = col("production_count")
    base_rate = col("baseline_rate") * col("popularity_factor")
    affinities = {label: col(name) for label, name in TYPE_COLUMNS.items()}
    active_demand = (
        base_rate
        * lookup("production_size", SIZE_FACTORS)
        * lookup("production_type", affinities)
        * (ACTIVITY_INTERCEPT + ACTIVITY_SLOPE * production_count)
    )
    implied_demand = when(production_count > 0, active_demand).otherwise(
        base_rate * IDLE_FACTOR
    )
    expected_demand = when(implied_demand < DEMAND_FLOOR, DEMAND_FLOOR).otherwise(
        implied_demand
    )
    return (
        inventory.join(equipment.join(factors, CATEGORY, "left"), SKU)
        .join(schedule.distinct(), LOCATION)
        .select(
            *SERIES_KEY,
            WEEK,
            expected_demand.alias("expected_demand"),
            STOCK,
            "lead_time_days"
        )
    )


def upcoming_shortage(scheduled: DataFrame, last_week: date | None) -> DataFrame:
    """Project each series' first stockout after `last_week`, assuming no units are returned.

    ``too_late`` is true if an order placed at the start of next week would arrive after the stockout.
    """
    running_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(WEEK)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_stockout = F.round("demand_so_far", 6) > col(STOCK)
    days_to_stockout = datediff(
        "first_short_week", add_weeks(date_literal(last_week), 1)
    )
    return (
        scheduled.filter(col(WEEK) > date_literal(last_week))
        .withColumn("demand_so_far", F.sum("expected_demand").over(running_window))
        .groupBy(*SERIES_KEY, STOCK, "lead_time_days")
        .agg(
            count_if(isnull("expected_demand")).alias("unknown_weeks"),
            coalesce(F.sum("expected_demand"), lit(0.0)).alias("upcoming_demand"),
            F.min(when(is_stockout, col(WEEK))).alias("first_short_week"),
        )
        .withColumn(
            "too_late", coalesce(days_to_stockout < col("lead_time_days"), lit(False))
        )
        .drop("lead_time_days")
    )


def calibrate_factors(
    demand: DataFrame, equipment: DataFrame, iterations: int = 10
) -> DataFrame:
    """Fit demand as a level per SKU times a factor per category, production type and size.

    Uses iterative proportional fitting: starting from factors of 1, levels and factors are
    alternately rescaled to match their marginal totals. The panel is scanned once; the iterations
    run on one row per SKU and factor key. Those rows stay partitioned by SKU, so levels are
    computed within each partition and only the factors are exchanged.
    """
    exposure = materialize(
        demand.groupBy(SKU, "production_type", "production_size")
        .agg(count("*").alias("rows"), F.sum(col(UNITS).cast("double")).alias("units"))
        .join(categories(equipment), SKU)
    )

    def divide_or_zero(units: Column, modelled: Column) -> Column:
        return coalesce(try_divide(units, modelled), lit(0.0))

    def aggregate_factors(df: DataFrame, factor: Column) -> DataFrame:
        totals = df.groupBy(*_FACTOR_KEY).agg(
            F.sum("rows").alias("row_count"), factor.alias("factor")
        )
        return materialize(totals)

    sku_window = Window.partitionBy(SKU)
    level = divide_or_zero(
        F.sum("units").over(sku_window),
        F.sum(col("rows") * col("factor")).over(sku_window),
    )
    factor = divide_or_zero(F.sum("units"), F.sum(col("rows") * col("level")))
    num_partitions = partition_count_for_rows(exposure.sparkSession, exposure.count())
    by_sku = (
        repartition_by(exposure, [SKU], num_partitions)
        .sortWithinPartitions(SKU)
        .persist()
    )
    try:
        factors = aggregate_factors(by_sku, lit(1.0))
        for _ in range(iterations):
            factors = aggregate_factors(
                by_sku.join(factors, _FACTOR_KEY).withColumn("level", level), factor
            )
    finally:
        by_sku.unpersist()
    return factors
