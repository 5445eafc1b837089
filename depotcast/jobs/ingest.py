"""Jobs that ingest individual bookings or delivered CSV files into the raw layer.

All jobs write ``raw/NAME.parquet``, so ``raw`` can serve as an input folder.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from depotcast import schemas
from depotcast.domain import DEMAND, DEMAND_LINES, LINE_NO, RAW_KEYS, SCHEDULE
from depotcast.operators import csv_records, panel, profiling
from depotcast.operators.relational import union_with_label
from depotcast.plans.panel import dense_panel
from depotcast.session import run_concurrently
from depotcast.settings import HISTORY_WEEKS
from depotcast.sources.csv_files import read_lines
from depotcast.sources.delivery import CsvDelivery, read_records
from depotcast.sources.tables import read_table
from depotcast.sources.workspace import OutputFolder, materialize, scratch_scope

RAW_DEMAND = f"raw/{DEMAND}.parquet"
MALFORMED_LINES = "quarantine/malformed_lines"


def build_demand_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_week: date | None = None,
    weeks: int = HISTORY_WEEKS,
    full_range: bool = False,
) -> DataFrame:
    """Build the raw weekly panel from individual bookings and the production schedule."""
    panel_df = dense_panel(spark, input_dir, last_week, weeks, full_range)
    demand_df = panel.build_raw_demand(panel_df, read_table(spark, input_dir, SCHEDULE))
    # There are no duplicate keys, so line numbers only need to be unique.
    numbered_df = demand_df.select(monotonically_increasing_id().alias(LINE_NO), "*")
    return OutputFolder(spark, output_dir).save(RAW_DEMAND, numbered_df).drop(LINE_NO)


def ingest_demand_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Parse demand CSV lines into typed records and quarantine the malformed lines.

    `input_dir` contains the table of raw lines or, with `from_files`, the CSV files themselves.
    """
    output = OutputFolder(spark, output_dir)
    with scratch_scope(spark, output_dir):
        if from_files:
            lines_df = read_lines(spark, input_dir)
        else:
            lines_df = read_table(spark, input_dir, DEMAND_LINES)
        classified_df = materialize(
            csv_records.classify_lines(lines_df, schemas.DEMAND)
        )
        valid_df = classified_df.filter(col("verdict") == csv_records.RECORD)
        malformed_df = classified_df.filter(col("verdict") == csv_records.MALFORMED)
        saved_tables = output.save_all(
            {
                RAW_DEMAND: valid_df.select(LINE_NO, *schemas.DEMAND.names),
                MALFORMED_LINES: malformed_df.select(lines_df.columns),
            }
        )
    return saved_tables[RAW_DEMAND].drop(LINE_NO)


def load_csv_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    extra_demand_path: str | None = None,
    multiline_demand: bool = False,
) -> DataFrame:
    """Load the four raw tables from standard CSV exports and return a profile of each column.

    `input_dir` contains one ``NAME.csv`` per table, and `extra_demand_path` optionally points to
    more demand files. Integers may be formatted like 3.0. Values that fail to cast become null and
    are listed under ``reports``; records with unclosed quotes or the wrong field count go to
    ``quarantine``. Demand files must have one record per line, unless `multiline_demand` is set,
    which allows multiline records in the main demand files only.
    """
    output = OutputFolder(spark, output_dir)

    def load_table(name: str) -> DataFrame:
        schema = schemas.INPUTS[name][1:]
        multiline = name != DEMAND or multiline_demand
        batches = [read_records(spark, f"{input_dir}/{name}.csv", schema, multiline)]
        if name == DEMAND and extra_demand_path:
            batches.append(read_lines(spark, extra_demand_path))
        delivery = CsvDelivery(batches, schema)
        output.save(
            f"quarantine/malformed_records/{name}", delivery.malformed_records()
        )
        return profiling.loaded_columns(
            output.save(f"raw/{name}.parquet", delivery.rows()).drop(LINE_NO),
            output.save(
                f"reports/unconverted_cells/{name}", delivery.unconverted_cells()
            ),
        )

    with scratch_scope(spark, output_dir):
        profiles = run_concurrently(
            spark, (partial(load_table, name) for name in RAW_KEYS)
        )
    return output.save(
        "reports/loaded_columns",
        union_with_label(dict(zip(RAW_KEYS, profiles)), "table_name"),
    )
