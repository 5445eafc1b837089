"""Data quality and profiling queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from depotcast.domain import (
    DEMAND,
    EQUIPMENT,
    INVENTORY,
    LOCATION,
    LOCATIONS,
    PANEL_KEY,
    SERIES_KEY,
    SKU,
    STOCK,
    UNITS,
    WEEK,
)
from depotcast.operators import cleaning, constraints, panel, profiling, quality
from depotcast.plans.data import PlanningData
from depotcast.sources.tables import read_table
from depotcast.sources.workspace import materialize

# Maps each numeric business column to its source table.
NUMERIC_COLUMNS = {
    "unit_cost": EQUIPMENT,
    "lead_time_days": EQUIPMENT,
    "popularity_factor": EQUIPMENT,
    UNITS: DEMAND,
    STOCK: INVENTORY,
}

_CARDINALITY_KEYS = {
    "skus": [SKU],
    "locations": [LOCATION],
    "weeks": [WEEK],
    "series": SERIES_KEY,
    "keys": PANEL_KEY,
}


def table_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows in each of the four raw tables."""
    return quality.count_table_rows(PlanningData(spark, input_dir).raw_tables())


def table_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    """Describe the schema and size of each of the four raw tables."""
    return quality.describe_tables(PlanningData(spark, input_dir).raw_tables())


def missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null or NaN values per raw column, omitting columns with none."""
    return quality.count_missing_values(PlanningData(spark, input_dir).raw_tables())


def key_null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls in the SKU, location and units columns of raw demand."""
    return quality.count_nulls(
        read_table(spark, input_dir, DEMAND), [SKU, LOCATION, UNITS]
    )


def duplicate_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicates in each raw table, by key and by full row."""
    return quality.count_duplicates(PlanningData(spark, input_dir).raw_tables())


def duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate keys in raw demand, distinguishing exact duplicates from conflicting rows."""
    return quality.find_duplicate_keys(read_table(spark, input_dir, DEMAND), PANEL_KEY)


def date_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date range of raw demand and the number of dates that are not Mondays."""
    return quality.compute_date_coverage(read_table(spark, input_dir, DEMAND))


def panel_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare raw demand and inventory rows with a full panel of every SKU at every location."""
    return quality.check_panel_completeness(PlanningData(spark, input_dir).raw_tables())


def orphan_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find SKUs and locations in raw demand that are missing from the dimension tables."""
    data = PlanningData(spark, input_dir)
    return quality.orphan_rows(
        data.raw(DEMAND), data.raw(EQUIPMENT), data.raw(LOCATIONS)
    )


def pair_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count series with inventory but no demand history, and vice versa."""
    data = PlanningData(spark, input_dir)
    return quality.compute_series_coverage(data.raw(DEMAND), data.raw(INVENTORY))


def label_domain_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """List raw category, production type, size and season labels, flagging unexpected values."""
    data = PlanningData(spark, input_dir)
    return quality.check_label_domains(data.raw(EQUIPMENT), data.raw(DEMAND))


def constraint_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report violations of the star schema's constraints in the raw tables."""
    tables = PlanningData(spark, input_dir).raw_tables()
    return constraints.violations(tables, constraints.raw_table_specs())


def range_guard(spark: SparkSession, input_dir: str, strict: bool = False) -> DataFrame:
    """Evaluate the numeric range rules used in cleaning. With `strict`, raise on any violation."""
    tables = PlanningData(spark, input_dir).raw_tables(EQUIPMENT, DEMAND, INVENTORY)
    rule_results = cleaning.evaluate_range_rules(tables)
    if strict:
        rule_results = materialize(rule_results)
        cleaning.require_in_range(rule_results)
    return rule_results


def value_counts(
    spark: SparkSession, input_dir: str, column: str = "production_type"
) -> DataFrame:
    """Count the occurrences of each value of `column` in clean demand."""
    return quality.count_values(PlanningData(spark, input_dir).demand, column)


def panel_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ranges of consecutive missing weeks in each clean series."""
    return panel.panel_gaps(PlanningData(spark, input_dir).demand)


def context_consistency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find location-weeks in clean demand with conflicting or missing production context."""
    return quality.find_context_conflicts(PlanningData(spark, input_dir).demand)


def describe_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the raw numeric business columns."""
    data = PlanningData(spark, input_dir)
    tables_by_column = {
        column: data.raw(name) for column, name in NUMERIC_COLUMNS.items()
    }
    return profiling.Distribution(tables_by_column).describe()


def iqr_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize raw demand above the IQR fence for extreme outliers."""
    demand = read_table(spark, input_dir, DEMAND)
    return profiling.iqr_outliers(demand, profiling.Distribution({UNITS: demand}))


def top_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five largest demand outliers, with context columns that may explain them."""
    data = PlanningData(spark, input_dir)
    distribution = profiling.Distribution({UNITS: data.raw(DEMAND)})
    return profiling.top_outliers(data.raw(DEMAND), data.raw(EQUIPMENT), distribution)


def approx_demand_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles and the outlier fence of clean demand per location."""
    return profiling.approx_quantiles(PlanningData(spark, input_dir).demand)


def approx_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct SKU, location, week, series and key counts as a quick raw data check."""
    return profiling.approx_cardinality(
        read_table(spark, input_dir, DEMAND), _CARDINALITY_KEYS
    )
