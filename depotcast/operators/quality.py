"""Read-only data quality checks. Values are checked as stored, so whitespace and case matter.

Functions that take `tables` expect the raw tables keyed by name. Checks that only count rows also
accept the corresponding :class:`DemandProfile` summary in place of demand.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    grouping,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from depotcast.domain import (
    CATEGORIES,
    CATEGORY,
    DEMAND,
    EQUIPMENT,
    IDLE_LABEL,
    INVENTORY,
    LINE_NO,
    LOCATION,
    LOCATIONS,
    PANEL_KEY,
    PRODUCTION_SIZES,
    PRODUCTION_TYPES,
    RAW_KEYS,
    SEASONS,
    SERIES_KEY,
    SKU,
    STOCK,
    UNITS,
    WEEK,
)
from depotcast.functions.conditions import is_missing, lookup
from depotcast.functions.dates import is_monday
from depotcast.operators.relational import (
    COPIES,
    explode_records,
    count_rows,
    union_with_label,
    union_all,
)
from depotcast.operators.skew import (
    find_unskewed_prefix,
    repartition_unless_skewed,
    estimate_partition_count,
)
from depotcast.session import run_concurrently
from depotcast.settings import HISTORY_WEEKS
from depotcast.sources.workspace import materialize

Tables = Mapping[str, DataFrame]

_ALLOWED_LABELS = {
    CATEGORY: CATEGORIES,
    "production_type": PRODUCTION_TYPES,
    "production_size": PRODUCTION_SIZES,
    "season": SEASONS,
}
_NULL_WHEN_IDLE = ["production_type", "production_size"]


class DemandProfile:
    """Materialized summaries of raw demand, built in two scans, with rows weighted by ``copies``.

    Attributes:
        values: All columns, with non-null key values and line numbers masked by constants.
        series: One row per series, with its distinct key count in ``keys``.
        dates: One row per date.
    """

    def __init__(self, demand: DataFrame) -> None:
        placeholders = {
            SKU: lit(""),
            LOCATION: lit(""),
            WEEK: date_from_unix_date(lit(0)),
        }
        masked_cols = {
            name: when(col(name).isNotNull(), value)
            for name, value in (placeholders | {LINE_NO: lit(0).cast("long")}).items()
        }
        row_count = count("*").alias(COPIES)
        value_counts = (
            demand.withColumns(masked_cols).groupBy(demand.columns).agg(row_count)
        )
        key_counts = (
            repartition_unless_skewed(demand.select(PANEL_KEY), PANEL_KEY)
            .groupBy(PANEL_KEY)
            .agg(row_count)
            .groupingSets([SERIES_KEY, [WEEK]], *PANEL_KEY)
            .agg(
                grouping(WEEK).alias("of_series"),
                F.sum(COPIES).alias(COPIES),
                count("*").alias("keys"),
            )
        )
        jobs = (partial(materialize, summary) for summary in (value_counts, key_counts))
        self.values, key_summary = run_concurrently(demand.sparkSession, jobs)
        self.series = key_summary.filter(col("of_series") == 1).select(
            *SERIES_KEY, COPIES, "keys"
        )
        self.dates = key_summary.filter(col("of_series") == 0).select(WEEK, COPIES)


def has_unexplained_null() -> Column:
    """Return a predicate for raw demand rows with a null production type in a non-idle week."""
    return col("production_type").isNull() & ~col("production_count").eqNullSafe(0)


def count_table_rows(tables: Tables) -> DataFrame:
    """Count the rows in each table."""
    counts = {
        name: df.select(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def describe_tables(tables: Tables) -> DataFrame:
    """List each column's position, name and data type, with its table's row and column counts."""

    def describe_table(df: DataFrame) -> DataFrame:
        dtypes = df.drop(COPIES).dtypes
        columns = (
            {"position": position, "column_name": name, "data_type": dtype}
            for position, (name, dtype) in enumerate(dtypes, start=1)
        )
        return df.select(count_rows(df).alias("row_count")).select(
            explode_records(columns),
            "row_count",
            lit(len(dtypes)).alias("column_count"),
        )

    return union_with_label(
        {name: describe_table(df) for name, df in tables.items()}, "table_name"
    )


def count_missing_values(tables: Tables) -> DataFrame:
    """Count null or NaN values per column, omitting columns that have none."""

    def count_missing(df: DataFrame) -> DataFrame:
        return df.select(
            explode_records(
                {
                    "column_name": field.name,
                    "missing_count": count_rows(df, is_missing(field)),
                }
                for field in df.schema
            )
        )

    counts = union_with_label(
        {name: count_missing(df) for name, df in tables.items()}, "table_name"
    )
    return counts.filter(col("missing_count") > 0)


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the null count of each given column."""
    return df.select(
        *(count_if(isnull(name)).alias(f"null_{name}") for name in columns)
    )


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each non-null value in a column, most frequent first."""
    counts = (
        df.dropna(subset=[column]).groupBy(column).agg(count("*").alias("row_count"))
    )
    return counts.orderBy(desc("row_count"), column)


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count ``n`` and distinct row count ``versions``.

    A key with one version has only exact duplicates.
    """
    data_cols = [column for column in df.columns if column != LINE_NO]
    if (
        num_partitions := estimate_partition_count(df, key_cols)
    ) and not find_unskewed_prefix(df, key_cols):
        return _count_versions_salted(
            df.select(data_cols), key_cols, num_partitions
        ).filter(col("n") > 1)
    return (
        repartition_unless_skewed(df, key_cols)
        .groupBy(*data_cols)
        .count()
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("n"), count("*").alias("versions"))
        .filter(col("n") > 1)
    )


def _count_versions_salted(
    df: DataFrame, key_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Count rows (``n``) and ``versions`` per key, salting to bound task size despite hot keys.

    Exact duplicates are first counted per input partition, and versions per salt bucket of their
    key, so no task receives too many duplicates or versions of a single key.
    """
    data_cols = df.columns
    total = F.sum("n").alias("n")
    return (
        df.withColumn("slice", spark_partition_id())
        .repartition(num_partitions, *data_cols, "slice")
        .groupBy(*data_cols, "slice")
        .agg(count("*").alias("n"))
        .withColumn("slice", pmod(xxhash64(*data_cols), lit(num_partitions)))
        .repartition(num_partitions, *key_cols, "slice")
        .groupBy(*data_cols, "slice")
        .agg(total)
        .groupBy(*key_cols, "slice")
        .agg(total, count("*").alias("versions"))
        .repartition(num_partitions, *key_cols)
        .groupBy(*key_cols)
        .agg(total, F.sum("versions").alias("versions"))
    )


def count_duplicates(tables: Tables) -> DataFrame:
    """Count duplicate-key rows and exact duplicates per table, excluding first occurrences."""
    duplicate_counts = {
        name: find_duplicate_keys(df, RAW_KEYS[name]).select(
            F.sum(col("n") - 1).alias("repeated_keys"),
            F.sum(col("n") - col("versions")).alias("repeated_rows"),
        )
        for name, df in tables.items()
    }
    return union_with_label(duplicate_counts, "table_name").fillna(0)


def find_unmatched_ids(df: DataFrame, dimension: DataFrame, id_col: str) -> DataFrame:
    """Return the IDs with no match in the dimension table, including null, with their row counts.

    Rows are aggregated by ID before the join, so a hot key is reduced to one row for the join.
    """
    return (
        df.groupBy(id_col)
        .agg(count_rows(df).alias("orphaned_rows"))
        .join(dimension.select(id_col).distinct(), id_col, "left_anti")
        .withColumnRenamed(id_col, "orphan_id")
    )


def orphan_rows(
    demand: DataFrame, equipment: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find SKUs and locations referenced by demand but missing from the dimension tables."""
    orphans = {
        SKU: find_unmatched_ids(demand, equipment, SKU),
        LOCATION: find_unmatched_ids(demand, locations, LOCATION),
    }
    return union_with_label(orphans, "column_name")


def compute_series_coverage(demand: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count the series that occur only in the stock snapshot, only in demand, and in both."""
    sources = union_with_label(
        {"stock": inventory.select(SERIES_KEY), "demand": demand.select(SERIES_KEY)},
        "source",
    )
    series_flags = sources.groupBy(*SERIES_KEY).agg(
        bool_or(col("source") == "stock").alias("stocked"),
        bool_or(col("source") == "demand").alias("demanded"),
    )
    return series_flags.select(
        count_if(~col("demanded")).alias("stock_only_pairs"),
        count_if(~col("stocked")).alias("demand_only_pairs"),
        count_if(col("stocked") & col("demanded")).alias("shared_pairs"),
    )


def check_label_domains(equipment: DataFrame, demand: DataFrame) -> DataFrame:
    """Return each observed label with its frequency and whether it is allowed.

    Null is an unexpected label, except in the columns that are null in idle weeks.
    """
    sources = ((equipment, [CATEGORY]), (demand, [*_NULL_WHEN_IDLE, "season"]))
    labels = union_all(
        df.groupBy(columns)
        .agg(count_rows(df).alias(COPIES))
        .unpivot([COPIES], columns, "column_name", "label")
        for df, columns in sources
    )
    domain_checks = {
        name: col("label").isin(*allowed) for name, allowed in _ALLOWED_LABELS.items()
    }
    return (
        labels.filter(
            col("label").isNotNull() | ~col("column_name").isin(_NULL_WHEN_IDLE)
        )
        .groupBy("column_name", "label")
        .agg(count_rows(labels).alias("row_count"))
        .withColumn(
            "is_expected", coalesce(lookup("column_name", domain_checks), lit(False))
        )
    )


def find_context_conflicts(demand: DataFrame) -> DataFrame:
    """Find location-weeks in clean demand with conflicting or unlabelled production contexts."""
    is_unexplained = (col("production_count") > 0) & (
        col("production_type") == IDLE_LABEL
    )
    return (
        demand.groupBy(
            LOCATION, WEEK, "production_type", "production_size", "production_count"
        )
        .count()
        .groupBy(LOCATION, WEEK)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("contexts"),
            F.sum(when(is_unexplained, col("count")).otherwise(0)).alias(
                "unexplained_rows"
            ),
        )
        .filter((col("contexts") > 1) | (col("unexplained_rows") > 0))
    )


def compute_date_coverage(demand: DataFrame) -> DataFrame:
    """Return the date range, the number of distinct dates, and how many are not Mondays."""
    dates = demand.select(WEEK).distinct()
    return dates.select(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        count(WEEK).alias("weeks"),
        count_if(~is_monday(WEEK)).alias("non_monday_weeks"),
    )


def check_panel_completeness(tables: Tables, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Compare demand and inventory row counts with those expected for all SKU-location pairs."""
    sku_count = tables[EQUIPMENT].select(count_distinct(SKU)).scalar()
    location_count = tables[LOCATIONS].select(count_distinct(LOCATION)).scalar()
    rows_per_series = {DEMAND: weeks, INVENTORY: 1}
    return (
        count_table_rows({name: tables[name] for name in rows_per_series})
        .withColumn(
            "expected_rows",
            sku_count * location_count * lookup("table_name", rows_per_series),
        )
        .withColumn("shortfall", col("expected_rows") - col("row_count"))
        .withColumn("is_complete", col("shortfall") == 0)
    )


def compute_quality_metrics(
    tables: Tables, demand: DemandProfile, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Compute the quality report's metrics as ``table_name, measure, amount`` rows."""
    failure_conditions = {
        EQUIPMENT: {
            "bad_cost": col("unit_cost") <= 0,
            "bad_lead_time": col("lead_time_days") <= 0,
        },
        LOCATIONS: {},
        DEMAND: {
            "negative_units": col(UNITS) < 0,
            "negative_count": col("production_count") < 0,
            "unexplained_nulls": has_unexplained_null(),
        },
        INVENTORY: {"bad_stock": col(STOCK) <= 0},
    }
    sku_metrics = {"skus": count_distinct(SKU)}
    location_metrics = {"locations": count_distinct(LOCATION)}
    distinct_metrics_by_table = {
        EQUIPMENT: sku_metrics | {"categories": count_distinct(CATEGORY)},
        LOCATIONS: location_metrics,
        INVENTORY: {},
    }
    metrics_by_table = {}
    for name, distinct_metrics in distinct_metrics_by_table.items():
        duplicate_metrics = {
            "repeated_keys": count("*") - count_distinct(struct(*RAW_KEYS[name]))
        }
        row_metrics = _build_row_metrics(tables[name], failure_conditions[name])
        metrics_by_table[name] = _aggregate_metrics(
            tables[name], row_metrics | duplicate_metrics | distinct_metrics
        )
    duplicate_metrics = {"repeated_keys": F.sum(col(COPIES) - col("keys"))}
    date_metrics = {
        "weeks": count(WEEK),
        "non_monday_weeks": count_if(~is_monday(WEEK)),
    }
    metrics_by_table[DEMAND] = union_all(
        [
            _aggregate_metrics(
                demand.values,
                _build_row_metrics(demand.values, failure_conditions[DEMAND]),
            ),
            _aggregate_metrics(
                demand.series, duplicate_metrics | sku_metrics | location_metrics
            ),
            _aggregate_metrics(demand.dates, date_metrics),
        ]
    )
    metrics = materialize(union_with_label(metrics_by_table, "table_name"))
    return union_all([metrics, _expected_row_counts(metrics, weeks)])


def _build_row_metrics(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        "rows": count_rows(df),
        "null_cells": sum(count_rows(df, is_missing(field)) for field in df.schema),
        **{
            name: count_rows(df, condition)
            for name, condition in failure_conditions.items()
        },
    }


def _aggregate_metrics(df: DataFrame, metric_exprs: Mapping[str, Column]) -> DataFrame:
    records = ({"measure": name, "amount": expr} for name, expr in metric_exprs.items())
    return df.select(explode_records(records)).fillna(0)


def _expected_row_counts(metrics: DataFrame, weeks: int) -> DataFrame:
    def get_metric(table: str, measure: str) -> Column:
        is_match = (col("table_name") == table) & (col("measure") == measure)
        return F.max(when(is_match, col("amount")))

    series_count = get_metric(EQUIPMENT, "skus") * get_metric(LOCATIONS, "locations")
    shortfall = series_count - get_metric(INVENTORY, "rows")
    expected = [
        {
            "table_name": DEMAND,
            "measure": "expected_rows",
            "amount": series_count * weeks,
        },
        {"table_name": INVENTORY, "measure": "shortfall", "amount": shortfall},
    ]
    return metrics.select(explode_records(expected))
