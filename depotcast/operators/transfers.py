"""Transfers of surplus stock between depots to reduce new purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, last, lead

from depotcast.domain import LOCATION, SKU, STOCK
from depotcast.operators.policy import ORDER_QUANTITY, urgency_sort_order

_SOURCE_LOCATION = "from_location_id"
_DESTINATION_LOCATION = "to_location_id"


def plan_transfers(recommendations: DataFrame, locations: DataFrame) -> DataFrame:
    """Fill recommended orders from other depots' stock above their reorder point.

    For each SKU, the most urgent order is filled first, starting from the largest surplus. The
    running totals of supply and demand are merged, and each interval between consecutive totals
    becomes a transfer. This avoids a pairwise join of depots. Only depots in `locations` are
    included, so that table bounds the size of every window partition.
    """
    eligible = recommendations.join(locations, LOCATION, "left_semi")
    surplus = floor(col(STOCK) - col("reorder_point"))
    sources = _build_allocation_queue(
        eligible, _SOURCE_LOCATION, surplus, [surplus.desc(), col(LOCATION)]
    )
    destinations = _build_allocation_queue(
        eligible, _DESTINATION_LOCATION, col(ORDER_QUANTITY), urgency_sort_order()
    )
    boundaries = (
        sources.unionByName(destinations, allowMissingColumns=True)
        .groupBy(SKU, "up_to")
        .agg(
            F.max(_SOURCE_LOCATION).alias(_SOURCE_LOCATION),
            F.max(_DESTINATION_LOCATION).alias(_DESTINATION_LOCATION),
        )
    )
    desc_window = Window.partitionBy(SKU).orderBy(desc("up_to"))
    return boundaries.select(
        SKU,
        *(
            last(name, ignorenulls=True).over(desc_window).alias(name)
            for name in (_SOURCE_LOCATION, _DESTINATION_LOCATION)
        ),
        (col("up_to") - lead("up_to", default=0).over(desc_window)).alias("units"),
    ).dropna()


def _build_allocation_queue(
    recommendations: DataFrame,
    location_alias: str,
    units: Column,
    order_by: list[Column],
) -> DataFrame:
    """Return the depots with positive `units`, with the running total per SKU in ``up_to``."""
    cumulative_window = (
        Window.partitionBy(SKU)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return recommendations.filter(units > 0).select(
        SKU,
        col(LOCATION).alias(location_alias),
        F.sum(units).over(cumulative_window).alias("up_to"),
    )
