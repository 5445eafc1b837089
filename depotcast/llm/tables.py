"""Helpers for building document keys and materialising an operator's intermediate tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, lit, xxhash64

from depotcast.sources.workspace import materialize

MAX_BROADCAST_ROWS = 500_000

_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held in off-heap memory and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Small row groups let downstream steps read the table in smaller splits.
    "parquet.block.size": str(4 << 20),
}
_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a numeric sort key that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID))


def row_key() -> Column:
    """Return a join key shared only by duplicate rows, even when IDs are null or not unique.

    Identical texts with different IDs get different keys, which avoids partition skew.
    """
    return concat_ws(":", col("doc_id").cast("long"), xxhash64(text_or_empty()))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and `extra_cols`."""
    return documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialise(df: DataFrame, finer: int = 1) -> DataFrame:
    """Write `df` to the shared folder and clean up the shuffle files used to compute it.

    Downstream steps recover from the written table, so executor disks hold one step at a time. If
    the input expands in memory, set `finer` to reduce the input split size by that factor.
    """
    spark = df.sparkSession
    conf_overrides = dict(_MATERIALISE_CONF)
    if finer > 1:
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        conf_overrides["spark.sql.files.maxPartitionBytes"] = str(
            max_partition_bytes // finer
        )
    original_conf = {key: spark.conf.get(key, None) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        return materialize(df)
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def broadcast_if_small(
    df: DataFrame, weight: Column | int = 1, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a materialised table of narrow rows if their total `weight` is within `limit`.

    The hint avoids shuffling the texts in a join. Larger tables are returned unchanged.
    """
    total_weight = df.agg(F.sum(lit(weight))).first()[0] or 0
    return broadcast(df) if total_weight <= limit else df
