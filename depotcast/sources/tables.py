"""Readers for input tables, each a ``NAME.parquet`` or ``NAME.csv`` file or folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from depotcast import schemas
from depotcast.domain import DEMAND, LINE_NO
from depotcast.errors import DataQualityError
from depotcast.sources.delivery import CsvDelivery, read_records
from depotcast.sources.files import StoragePath

log = logging.getLogger(__name__)


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of an input table, or ``None`` if missing. Parquet is preferred to CSV."""
    paths = (f"{folder}/{name}.parquet", f"{folder}/{name}.csv")
    return next((path for path in paths if StoragePath(spark, path).exists()), None)


def read_csv_delivery(
    spark: SparkSession, folder: str, name: str
) -> CsvDelivery | None:
    """Read a CSV input table with its parse errors; return ``None`` if it is missing or not CSV.

    Demand, the largest table, has no free text and must have one record per line, so its files are
    always splittable.
    """
    path = find_table(spark, folder, name)
    if path is None or not path.endswith(".csv"):
        return None
    schema = StructType(
        [field for field in schemas.INPUTS[name] if field.name != LINE_NO]
    )
    return CsvDelivery(
        [read_records(spark, path, schema, line_breaks=name != DEMAND)], schema
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema.

    CSV records are assigned ``line_no`` in file order. Values that fail to cast become null and
    trigger a warning; malformed records raise :class:`DataQualityError`.
    """
    schema = schemas.INPUTS[name]
    path = find_table(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    delivery = read_csv_delivery(spark, folder, name)
    if malformed_count := delivery.malformed_records().count():
        raise DataQualityError(
            f"{path} has {malformed_count} malformed records; load_csv_delivery sets them aside"
        )
    if cast_failure_count := delivery.unconverted_cells().count():
        log.warning(
            "%d cells of %s are read as null; validation lists them",
            cast_failure_count,
            path,
        )
    return delivery.rows().select(schema.names)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a folder; a glob pattern also matches a single-file table.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def compute_file_signature(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and mtime of all files under `paths`; return ``None`` if none exist."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.select(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
