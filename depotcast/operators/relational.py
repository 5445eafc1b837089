"""General DataFrame operations that stay distributed under data skew."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from depotcast.sources.workspace import materialize

COPIES = "copies"


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named tables, prepending a `label_col` column with each row's source table name."""
    return union_all(
        table.select(lit(name).alias(label_col), "*") for name, table in tables.items()
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that explodes a row into one row per record of literals or columns."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts rows, weighted by ``copies`` if present."""
    weight = col(COPIES) if COPIES in df.columns else lit(1)
    return coalesce(
        F.sum(weight if condition is None else when(condition, weight)), lit(0)
    )


def repartition_by(
    df: DataFrame, columns: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition by `columns` into `num_partitions`, or let Spark choose if it is unset."""
    return (
        df.repartition(num_partitions, *columns)
        if num_partitions
        else df.repartition(*columns)
    )


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest `order_col` per key. Tied rows must be exact duplicates.

    Uses an aggregation instead of a window, so duplicates are combined map-side before the shuffle.
    Each column is aggregated separately, which lets Spark prune the unused ones.
    """
    return _deduplicate_by_key(df, key_cols, lambda column: min_by(column, order_col))


def last_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the highest `order_col` per key. See :func:`first_per_key` for caveats."""
    return _deduplicate_by_key(df, key_cols, lambda column: max_by(column, order_col))


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    """Deduplicate by grouping on the key and its hash, applying `agg_func` to the other columns.

    Sorting by the hash is faster than sorting by strings. It also forces a separate shuffle on this
    side of a later join on the key, without which Spark would not split a hot key on the other side.
    """
    agg_exprs = [
        agg_func(column).alias(column)
        for column in df.columns
        if column not in key_cols
    ]
    return df.groupBy(xxhash64(*key_cols), *key_cols).agg(*agg_exprs).select(df.columns)


def mark_duplicates(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``is_repeat``, which is false only for the row with the lowest `order_col` per key.

    `partition_by` names leading key columns that are known not to be skewed. Later joins, windows
    and aggregations on them can then reuse the same shuffle and sort. Without it, first rows are
    found by aggregation, which is robust to skew.
    """
    if partition_by:
        row_number = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(order_col)
        )
        return repartition_by(df, partition_by, num_partitions).withColumn(
            "is_repeat", row_number > 1
        )
    first_rows = first_per_key(df, key_cols, order_col)
    duplicates = (
        df.join(
            first_rows.select(*key_cols, col(order_col).alias("first_order")),
            list(key_cols),
        )
        .filter(col(order_col) > col("first_order"))
        .select(*df.columns, lit(True).alias("is_repeat"))
    )
    return first_rows.withColumn("is_repeat", lit(False)).unionByName(duplicates)


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of `amount` per group. The order must be unique and group keys non-null.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned and
    each partition offsets its local running total by the totals of the preceding partitions. The
    partitioned rows are materialized first, because the sampled range boundaries would otherwise
    differ between the two reads.
    """
    partition_cols = [*group_cols, "range_no"]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range_no", spark_partition_id()
        )
    )
    cumulative_total = F.sum("range_total").over(
        Window.partitionBy(*group_cols).orderBy("range_no")
    )
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum(amount).alias("range_total"))
        .select(
            *partition_cols,
            (cumulative_total - col("range_total")).alias("range_offset")
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, partition_cols).select(
        *df.columns,
        (col("range_offset") + F.sum(amount).over(running_window)).alias(output_col)
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows consecutively from 1. The order must be unique and group keys non-null."""
    return with_running_total(df, output_col, lit(1), order_cols, group_cols)
