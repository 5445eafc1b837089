"""Segment SKUs by value and series by demand pattern for inventory planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, var_pop, when

from depotcast.domain import CATEGORY, SERIES_KEY, SKU, UNITS
from depotcast.functions.numbers import round_float_noise
from depotcast.operators.demand import sum_units_by
from depotcast.operators.relational import with_running_total
from depotcast.sources.workspace import materialize

# Cumulative shares of total demand value that class A, and classes A and B together, must reach.
CLASS_A_SHARE = 0.80
CLASS_B_SHARE = 0.95

# Cut-offs of Syntetos, Boylan and Croston (2005), "On the categorization of demand patterns".
INTERMITTENT_ADI_THRESHOLD = 1.32
SQUARED_CV_THRESHOLD = 0.49


def classify_skus_by_value(demand: DataFrame, equipment: DataFrame) -> DataFrame:
    """Assign ABC classes by demand value (units requested times unit cost).

    A SKU that straddles a threshold is assigned to the higher class.
    """
    demand_value = (col(UNITS) * col("unit_cost")).alias("demand_value")
    sku_values = materialize(
        sum_units_by(demand, SKU)
        .join(equipment, SKU)
        .select(SKU, CATEGORY, demand_value)
    )
    ranked = with_running_total(
        sku_values.withColumn("descending", -col("demand_value")),
        "value_so_far",
        col("demand_value"),
        ["descending", SKU],
    ).withColumn("all_value", sku_values.select(F.sum("demand_value")).scalar())
    preceding_share = round_float_noise(
        try_divide(col("value_so_far") - col("demand_value"), "all_value")
    )
    value_class = (
        when(preceding_share < CLASS_A_SHARE, "A")
        .when(preceding_share < CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.select(
        *sku_values.columns,
        try_divide("value_so_far", "all_value").alias("cumulative_share"),
        value_class.alias("value_class"),
    )


def classify_demand_patterns(demand: DataFrame) -> DataFrame:
    """Classify each series by average demand interval (ADI) and squared CV of its demand sizes."""
    demand_size = when(col(UNITS) > 0, col(UNITS))
    is_intermittent = col("demand_interval") > INTERMITTENT_ADI_THRESHOLD
    is_variable = round_float_noise(col("squared_cv")) > SQUARED_CV_THRESHOLD
    pattern = (
        when(col("demand_interval").isNull(), "no demand")
        .when(is_intermittent & is_variable, "lumpy")
        .when(is_intermittent, "intermittent")
        .when(is_variable, "erratic")
        .otherwise("smooth")
    )
    return (
        demand.groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("weeks"),
            try_divide(count("*"), count(demand_size)).alias("demand_interval"),
            (var_pop(demand_size) / F.pow(avg(demand_size), 2)).alias("squared_cv"),
        )
        .withColumn("pattern", pattern)
    )
