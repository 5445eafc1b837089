"""CSV input and output: UTF-8 with a header, quotes escaped by doubling, nulls as empty fields."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructType

from depotcast.domain import LINE_NO
from depotcast.sources.files import StoragePath
from depotcast.sources.workspace import materialize

DIALECT = {
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write one CSV file with a header per partition, overwriting any previous export."""
    StoragePath(df.sparkSession, folder).require_replaceable()
    df.write.options(**DIALECT).csv(folder, mode="overwrite", header=True, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or malformed record."""
    reader = spark.read.options(**DIALECT, multiLine=True)
    return reader.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed lines from text files as ``line_no, file_name, raw_line``."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return with_line_numbers(lines.select("_metadata", col("value").alias("raw_line")))


def with_line_numbers(df: DataFrame, with_path: bool = False) -> DataFrame:
    """Add 1-based line numbers to ``_metadata, raw_line`` rows, ordered by file path and position.

    Spark's row IDs are consecutive within a file split, so only the per-split row counts need
    sorting, never the records themselves. Set `with_path` to include ``file_path`` in the output.
    """
    split_key = ["file_path", "file_block_start"]
    metadata_cols = (f"_metadata.{name}" for name in (*split_key, "file_name"))
    records = materialize(
        df.select(
            "raw_line", *metadata_cols, monotonically_increasing_id().alias("row_id")
        )
    )
    last_line = F.sum("records").over(Window.orderBy(*split_key))
    offsets = (
        records.groupBy(*split_key)
        .agg(count("*").alias("records"), F.max("row_id").alias("last_id"))
        .select(*split_key, (last_line - col("last_id")).alias("shift"))
    )
    source_cols = ["file_path", "file_name"] if with_path else ["file_name"]
    return records.join(materialize(offsets), split_key).select(
        (col("row_id") + col("shift")).alias(LINE_NO), *source_cols, "raw_line"
    )
