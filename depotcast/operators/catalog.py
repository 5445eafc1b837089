"""Lookups, joins and surrogate keys for the equipment and location dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from depotcast.domain import CATEGORY, LINE_NO, LOCATION, SKU
from depotcast.functions.conditions import lookup
from depotcast.functions.text import padded_key
from depotcast.operators.relational import union_with_label, with_row_number

# Prefix and minimum number of digits for each dimension's formatted keys.
_KEY_FORMATS = {"equipment": ("SKU", 3), "location": ("LOC", 2)}


def categories(equipment: DataFrame) -> DataFrame:
    """Return the SKU-to-category lookup, excluding nulls."""
    return equipment.select(SKU, CATEGORY).dropna()


def get_location_names(locations: DataFrame) -> DataFrame:
    """Return the location-to-name lookup, excluding nulls."""
    return locations.select(LOCATION, "location_name").dropna()


def with_category(df: DataFrame, equipment: DataFrame, how: str = "inner") -> DataFrame:
    """Add each SKU's category, which may be null. A ``left`` join keeps SKUs not in the catalog."""
    return df.join(equipment.select(SKU, CATEGORY), SKU, how)


def generate_surrogate_keys(equipment: DataFrame, locations: DataFrame) -> DataFrame:
    """Generate sequential, zero-padded keys for both dimensions, in ``line_no`` order."""
    source_ids = {
        "equipment": equipment.select(col(SKU).alias("source_id"), LINE_NO),
        "location": locations.select(col(LOCATION).alias("source_id"), LINE_NO),
    }
    key_exprs = {
        dimension: padded_key(prefix, col("ordinal"), digits)
        for dimension, (prefix, digits) in _KEY_FORMATS.items()
    }
    return with_row_number(
        union_with_label(source_ids, "dimension"), "ordinal", [LINE_NO], ["dimension"]
    ).select(
        "dimension",
        "source_id",
        "ordinal",
        lookup("dimension", key_exprs).alias("formatted_key"),
    )


def build_sku_location_pairs(equipment: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the Cartesian product of SKUs and locations.

    Each SKU is exploded over location row numbers to avoid collecting all locations into one row.
    """
    numbered_locations = with_row_number(
        locations.select(LOCATION), "location_no", [LOCATION]
    )
    location_no = explode(sequence(lit(1), lit(locations.count()))).alias("location_no")
    return (
        equipment.select(SKU, location_no)
        .join(numbered_locations, "location_no")
        .select(SKU, LOCATION)
    )
