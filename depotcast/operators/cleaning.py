"""Cleaning of the four raw tables.

Every table goes through the same steps:

1. Trim strings and convert blank strings, NaN and infinite values to null.
2. Drop rows with a null key column.
3. Deduplicate by key, keeping the row with the lowest ``line_no``.
4. Drop that row too if a numeric value is null or out of range. Later duplicates do not replace it.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from depotcast.domain import (
    DEMAND,
    EQUIPMENT,
    IDLE_LABEL,
    INVENTORY,
    LINE_NO,
    LOCATIONS,
    RAW_KEYS,
    SERIES_KEY,
    STOCK,
    UNITS,
    WEEK,
)
from depotcast.errors import DataQualityError
from depotcast.functions.conditions import all_of, all_present, first_match
from depotcast.functions.dates import calendar_parts
from depotcast.functions.numbers import finite
from depotcast.functions.text import stripped
from depotcast.operators import skew
from depotcast.operators.relational import (
    explode_records,
    mark_duplicates,
    union_with_label,
)

NULL_KEY = "null_key"
DUPLICATE = "repeat"
OUT_OF_RANGE = "out_of_range"


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return df.filter(col("reason").isNull()).drop("reason")


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection ``reason``."""
    return df.filter(col("reason").isNotNull())


def normalize(raw_df: DataFrame) -> DataFrame:
    """Trim all string columns and convert blank strings, NaN and infinite values to null."""
    normalizers = {"string": stripped, "double": finite}
    return raw_df.withColumns(
        {
            name: normalizers[dtype](name)
            for name, dtype in raw_df.dtypes
            if dtype in normalizers
        }
    )


def fill_idle_labels(rows: DataFrame) -> DataFrame:
    """Fill null production types and sizes with the idle label, regardless of production count."""
    return rows.fillna(IDLE_LABEL, ["production_type", "production_size"])


def enrich_demand(rows: DataFrame) -> DataFrame:
    """Label idle weeks, flag the active ones and add the calendar columns."""
    active_flag = {"is_production_active": col("production_count") > 0}
    return fill_idle_labels(rows).withColumns(active_flag | calendar_parts(WEEK))


@dataclass(frozen=True)
class RangeRule:
    """A lower bound on a numeric column. Nulls count as violations."""

    column: str
    minimum: int = 0
    inclusive: bool = True

    def holds(self) -> Column:
        """True for rows that satisfy the rule and false otherwise, never null."""
        value = col(self.column)
        meets_minimum = (
            value >= self.minimum if self.inclusive else value > self.minimum
        )
        return coalesce(meets_minimum, lit(False))


@dataclass(frozen=True)
class TableCleaner:
    """Normalizes, deduplicates, validates and enriches one table.

    Attributes:
        key: The columns that uniquely identify a row.
        rules: The range rules that numeric columns must satisfy.
        enrich: Adds the derived columns.
        gather_by: Leading key columns to partition the clean rows by, if skew allows.
    """

    key: list[str]
    rules: tuple[RangeRule, ...] = ()
    enrich: Callable[[DataFrame], DataFrame] | None = None
    gather_by: Sequence[str] = ()

    def in_range(self) -> Column:
        """True for rows that satisfy every range rule."""
        return all_of(rule.holds() for rule in self.rules)

    def _keyed(self, raw_df: DataFrame) -> DataFrame:
        return normalize(raw_df).filter(all_present(self.key))

    def _marked(self, raw_df: DataFrame) -> DataFrame:
        keys = raw_df.select(self.key)
        partition_by = skew.find_unskewed_prefix(keys, self.gather_by, self._keyed)
        num_partitions = skew.estimate_partition_count(
            keys, self.gather_by, self._keyed
        )
        return mark_duplicates(
            self._keyed(raw_df), self.key, LINE_NO, partition_by, num_partitions
        )

    def first_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return the first row for each non-null key, normalized but not yet range-checked."""
        return self._marked(raw_df).filter(~col("is_repeat")).drop("is_repeat")

    def accept(self, deduplicated_df: DataFrame) -> DataFrame:
        """Filter deduplicated rows by the range rules and enrich them, keeping ``line_no``."""
        valid_df = deduplicated_df.filter(self.in_range())
        return self.enrich(valid_df) if self.enrich else valid_df

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Apply all cleaning steps and drop ``line_no``."""
        return self.accept(self.first_rows(raw_df)).drop(LINE_NO)

    def screen(self, raw_df: DataFrame) -> DataFrame:
        """Normalize all rows and add a rejection ``reason``, which is null for valid rows."""
        reason = first_match(
            {DUPLICATE: col("is_repeat"), OUT_OF_RANGE: ~self.in_range()}
        )
        keyed_df = self._marked(raw_df).withColumn("reason", reason).drop("is_repeat")
        null_key_df = normalize(raw_df).filter(~all_present(self.key))
        return keyed_df.unionByName(null_key_df.withColumn("reason", lit(NULL_KEY)))


def cleaners(min_stock: int = 1) -> dict[str, TableCleaner]:
    """Build a cleaner for each raw table. Set `min_stock` to 0 to keep out-of-stock rows."""
    return {
        EQUIPMENT: TableCleaner(
            RAW_KEYS[EQUIPMENT],
            (
                RangeRule("unit_cost", inclusive=False),
                RangeRule("lead_time_days", inclusive=False),
            ),
        ),
        LOCATIONS: TableCleaner(RAW_KEYS[LOCATIONS]),
        DEMAND: TableCleaner(
            RAW_KEYS[DEMAND],
            (RangeRule(UNITS), RangeRule("production_count")),
            enrich=enrich_demand,
            gather_by=SERIES_KEY,
        ),
        INVENTORY: TableCleaner(RAW_KEYS[INVENTORY], (RangeRule(STOCK, min_stock),)),
    }


CLEANERS = cleaners()


def evaluate_range_rules(
    raw_tables: Mapping[str, DataFrame],
    table_cleaners: Mapping[str, TableCleaner] = CLEANERS,
) -> DataFrame:
    """Report rows checked, violations and the first failing line per rule, after deduplication."""

    def evaluate_table(raw_df: DataFrame, cleaner: TableCleaner) -> DataFrame:
        return cleaner.first_rows(raw_df).select(
            explode_records(
                {
                    "column_name": rule.column,
                    "rows_checked": count("*"),
                    "violations": count_if(~rule.holds()),
                    "first_line_no": F.min(when(~rule.holds(), col(LINE_NO))),
                }
                for rule in cleaner.rules
            )
        )

    results_by_table = {
        name: evaluate_table(raw_df, table_cleaners[name])
        for name, raw_df in raw_tables.items()
        if table_cleaners[name].rules
    }
    return union_with_label(results_by_table, "table_name").withColumn(
        "passed", col("violations") == 0
    )


def require_in_range(rule_results: DataFrame) -> None:
    """Raise ``DataQualityError`` listing any rules that failed in :func:`evaluate_range_rules`."""
    failures = [
        f"{rule.table_name}.{rule.column_name} in {rule.violations} rows, "
        f"first on line {rule.first_line_no}"
        for rule in rule_results.filter(~col("passed")).collect()
    ]
    if failures:
        raise DataQualityError(
            f"Values are missing or out of range: {'; '.join(failures)}"
        )
