"""Idempotent, order-independent merges of late demand corrections and new stock counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from depotcast import schemas
from depotcast.domain import DEMAND, PANEL_KEY, SERIES_KEY, STOCK
from depotcast.functions.conditions import all_present, first_match
from depotcast.functions.text import stripped
from depotcast.operators.cleaning import (
    CLEANERS,
    NULL_KEY,
    OUT_OF_RANGE,
    RangeRule,
    enrich_demand,
    normalize,
)
from depotcast.operators.relational import last_per_key

UNCHANGED = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def _is_upsert() -> Column:
    return col("change_type").eqNullSafe("upsert")


def validate_corrections(corrections: DataFrame) -> DataFrame:
    """Trim the demand string columns and add a rejection ``reason`` to invalid corrections."""
    string_columns = [
        field.name for field in schemas.DEMAND if field.dataType.typeName() == "string"
    ]
    reason = first_match(
        {
            NULL_KEY: ~all_present(PANEL_KEY),
            "unknown_change_type": ~_is_upsert()
            & ~col("change_type").eqNullSafe("delete"),
            OUT_OF_RANGE: _is_upsert() & ~CLEANERS[DEMAND].in_range(),
        }
    )
    trimmed = corrections.withColumns({name: stripped(name) for name in string_columns})
    return trimmed.withColumn("reason", reason)


def get_latest_changes(
    corrections: DataFrame, previous_changes: DataFrame, stored_demand: DataFrame
) -> DataFrame:
    """Return the latest change per key across valid `corrections` and `previous_changes`.

    ``in_base`` records whether the key existed in `stored_demand` when it was first corrected.
    """
    previous_flags = previous_changes.select(*PANEL_KEY, "in_base")
    stored_keys = stored_demand.select(*PANEL_KEY, lit(True).alias("is_stored"))
    return (
        last_per_key(
            corrections.unionByName(previous_changes.drop("in_base")),
            PANEL_KEY,
            "change_id",
        )
        .join(previous_flags, PANEL_KEY, "left")
        .join(stored_keys, PANEL_KEY, "left")
        .withColumn("in_base", coalesce("in_base", "is_stored", lit(False)))
        .drop("is_stored")
    )


def get_deleted_keys(changes: DataFrame) -> DataFrame:
    """Return the deleted keys in a :func:`get_latest_changes` result."""
    return changes.filter(~_is_upsert()).select(PANEL_KEY)


def get_upserted_rows(changes: DataFrame) -> DataFrame:
    """Return the upserts in a :func:`get_latest_changes` result as clean demand rows."""
    return enrich_demand(changes.filter(_is_upsert())).select(
        schemas.CLEAN_DEMAND.names
    )


def apply_changes(demand: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`get_latest_changes` to `demand`.

    Besides the key, `demand` may contain any subset of the clean demand columns.
    """
    unchanged = demand.join(changes, PANEL_KEY, "left_anti")
    return unchanged.unionByName(get_upserted_rows(changes).select(demand.columns))


def _origin(is_unchanged: Column) -> Column:
    origin = (
        when(is_unchanged, UNCHANGED).when(col("in_base"), UPDATED).otherwise(INSERTED)
    )
    return origin.alias("origin")


def with_origin(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each merged row as kept, updated or inserted, based on the cumulative `changes`."""
    joined = merged.join(changes.select(*PANEL_KEY, "in_base"), PANEL_KEY, "left")
    return joined.select(*merged.columns, _origin(col("in_base").isNull()))


def validate_stock_counts(counts: DataFrame) -> DataFrame:
    """Trim IDs and add a rejection ``reason`` to invalid stock counts. A count of 0 is valid."""
    reason = first_match(
        {
            NULL_KEY: ~all_present(SERIES_KEY),
            "no_time": col("counted_at").isNull(),
            OUT_OF_RANGE: ~RangeRule(STOCK).holds(),
        }
    )
    return normalize(counts).withColumn("reason", reason)


def latest_count_aggregates(*columns: str) -> list[Column]:
    """Return aggregates that select the timestamp, ID and `columns` of the latest stock count.

    Ties are broken by the highest ``count_id``, which is the most recent upload.
    """
    names = ["counted_at", "count_id", *columns]
    return [F.max(struct(*names))[name].alias(name) for name in names]


def init_stock_state(snapshot: DataFrame) -> DataFrame:
    """Convert a clean stock snapshot to the initial state for :func:`apply_stock_counts`."""
    defaults = {"counted_at": lit(None), "count_id": lit(None), "in_base": lit(True)}
    return snapshot.withColumns(defaults).to(schemas.COUNTED_INVENTORY)


def apply_stock_counts(stock: DataFrame, counts: DataFrame) -> DataFrame:
    """Upsert valid `counts` into `stock`, keeping each series' latest count, timestamp and ID.

    `stock` tracks previously applied counts, so a late-arriving older count cannot overwrite them.
    """
    return (
        stock.unionByName(counts.withColumn("in_base", lit(False)))
        .groupBy(*SERIES_KEY)
        .agg(*latest_count_aggregates(STOCK), bool_or("in_base").alias("in_base"))
    )


def with_stock_origin(stock: DataFrame) -> DataFrame:
    """Label each series as kept, updated or inserted, based on the applied stock counts."""
    return stock.select(
        *SERIES_KEY, STOCK, "counted_at", _origin(col("counted_at").isNull())
    )
