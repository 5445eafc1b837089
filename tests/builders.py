"""Builders for test rows and tables. Columns a test does not specify get default values."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotcast import schemas
from depotcast.operators.cleaning import CLEANERS


def week(week_number: int) -> date:
    """Return the Monday `week_number` weeks after 2025-01-06."""
    return date(2025, 1, 6) + timedelta(weeks=week_number)


def week_timestamp(week_number: int, **offset: float) -> datetime:
    """Return the start of a week plus an offset such as ``days=2``."""
    return datetime.combine(week(week_number), datetime.min.time()) + timedelta(
        **offset
    )


def item(sku="A", **values) -> dict:
    return {
        "sku_id": sku,
        "equipment_name": f"Item {sku}",
        "equipment_category": "Camera",
        "unit_cost": 100.0,
        "supplier": "Supplier",
        "lead_time_days": 14,
        "popularity_factor": 1.0,
    } | values


def depot(location="X", **values) -> dict:
    return {"location_id": location, "location_name": f"Depot {location}"} | values


def stock(quantity, sku="A", location="X") -> dict:
    return {"sku_id": sku, "location_id": location, "on_hand_qty": quantity}


def schedule_row(week_number, location="X", **values) -> dict:
    return {
        "location_id": location,
        "week_start_date": week(week_number),
        "production_type": "Television",
        "production_size": "Medium",
        "production_count": 1,
    } | values


def demand(week_number, units, sku="A", location="X", **values) -> dict:
    demand_fields = {"sku_id": sku, "season": "Winter", "units_requested": units}
    return schedule_row(week_number, location) | demand_fields | values


def series(
    units: Iterable[int | None], sku="A", location="X", start=0, **values
) -> list[dict]:
    """Build demand rows for consecutive weeks; ``None`` skips a week."""
    weeks = enumerate(units, start)
    return [
        demand(n, value, sku, location, **values)
        for n, value in weeks
        if value is not None
    ]


def booking(request_id, requested_at, units=1, sku="A", location="X", **values) -> dict:
    return {
        "request_id": request_id,
        "sku_id": sku,
        "location_id": location,
        "requested_at": requested_at,
        "received_at": requested_at,
        "units": units,
    } | values


def correction(change_id, change_type, week_number, units, **values) -> dict:
    change_fields = {"change_id": change_id, "change_type": change_type}
    return change_fields | demand(week_number, units, **values)


def shelf_count(count_id, counted_at, quantity, sku="A", location="X") -> dict:
    return {"count_id": count_id, "counted_at": counted_at} | stock(
        quantity, sku, location
    )


def add_line_numbers(rows: Iterable[dict]) -> list[dict]:
    """Default each row's ``line_no`` to its 1-based position."""
    return [{"line_no": line_no} | row for line_no, row in enumerate(rows, start=1)]


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        add_line_numbers(rows), to_arrow_schema(schemas.INPUTS[table_name])
    )


def raw(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), schemas.INPUTS[table_name]
    )


def clean(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create an input DataFrame and apply the table's cleaning rules."""
    return CLEANERS[table_name].clean(raw(spark, table_name, rows))


def create_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_input_file(input_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to an input table."""
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_inputs(input_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write the tables to an input directory and return its path."""
    for table_name, rows in tables.items():
        append_input_file(input_dir, table_name, rows)
    return str(input_dir)
