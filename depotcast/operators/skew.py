"""Skew-aware selection of partition keys and partition counts.

Skew is estimated from a sample, which affects only the query plan, never the result. Sampling
requires a scan, so the statistics are cached per input.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, count, grouping_id

from depotcast.operators.relational import repartition_by

_SAMPLE_FRACTION = 0.01

# A key with fewer sampled rows than this is never treated as hot, regardless of table size.
_MIN_HOT_KEY_SAMPLES = 30

_ROWS_PER_TASK = 500_000

_GROUP_SIZE_CACHE_LIMIT = 256
_group_size_cache: dict[tuple, dict[int, int]] = {}

DataFrameTransform = Callable[[DataFrame], DataFrame]


def find_unskewed_prefix(
    rows: DataFrame, columns: Sequence[str], transform: DataFrameTransform | None = None
) -> list[str]:
    """Return the shortest prefix of `columns` with no hot key in a sample of `rows`, or ``[]``.

    A key is hot if it would fill at least half of an average shuffle partition. Pass expensive
    transformations of the key values as `transform`, so that they run only on the sample.
    """
    if not columns:
        return []
    max_group_sizes = _sample_max_group_sizes(rows, columns, transform)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, estimate_partition_count(rows, columns, transform) or 1
    )
    hot_key_threshold = max(
        _MIN_HOT_KEY_SAMPLES, max_group_sizes.get(0, 0) / num_partitions / 2
    )
    unskewed_lengths = (
        n
        for n in range(1, len(columns) + 1)
        if max_group_sizes.get(n, 0) < hot_key_threshold
    )
    return list(columns[: next(unskewed_lengths, 0)])


def estimate_partition_count(
    rows: DataFrame, columns: Sequence[str], transform: DataFrameTransform | None = None
) -> int | None:
    """Apply :func:`partition_count_for_rows` to the row count estimated from the skew sample."""
    if not columns:
        return None
    sample_size = _sample_max_group_sizes(rows, columns, transform).get(0, 0)
    return partition_count_for_rows(rows.sparkSession, sample_size / _SAMPLE_FRACTION)


def partition_count_for_rows(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count that limits rows per task, or ``None`` if one task is enough.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to sort or
    group narrow rows, and it never exceeds the configured partition count.
    """
    if row_count <= _ROWS_PER_TASK:
        return None
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(row_count / _ROWS_PER_TASK / cores)


def _sample_max_group_sizes(
    rows: DataFrame, columns: Sequence[str], transform: DataFrameTransform | None
) -> dict[int, int]:
    """Map each prefix length of `columns` to the size of its largest group in the sample."""
    cache_key = (rows.semanticHash(), transform is None, *columns)
    if (max_group_sizes := _group_size_cache.get(cache_key)) is None:
        if len(_group_size_cache) >= _GROUP_SIZE_CACHE_LIMIT:
            _group_size_cache.clear()
        sample = rows.sample(_SAMPLE_FRACTION, seed=0)
        sample = transform(sample) if transform else sample
        prefix_length = (len(columns) - bit_count(grouping_id())).alias("width")
        group_sizes = sample.rollup(*columns).agg(
            prefix_length, count("*").alias("rows")
        )
        max_group_sizes = _group_size_cache[cache_key] = dict(
            group_sizes.groupBy("width").max("rows").collect()
        )
    return max_group_sizes


def repartition_unless_skewed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition `rows` so that successive aggregations on `columns` need no further shuffle.

    Skewed input is returned unchanged, so that partial aggregation runs before each shuffle.
    """
    partition_by = find_unskewed_prefix(rows, columns)
    return (
        repartition_by(rows, partition_by, estimate_partition_count(rows, columns))
        if partition_by
        else rows
    )
