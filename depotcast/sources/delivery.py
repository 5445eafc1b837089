"""Parse externally produced CSV files, retaining malformed records and cast failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from depotcast.domain import LINE_NO
from depotcast.errors import DataQualityError
from depotcast.functions import csv
from depotcast.sources.csv_files import read_lines
from depotcast.sources.multiline import read_multiline_records
from depotcast.sources.workspace import materialize


def read_records(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool
) -> DataFrame:
    """Read CSV records as ``line_no, file_name, raw_line``, failing on a header mismatch.

    Files are split across tasks at line boundaries. If `line_breaks` is set and any quoted fields
    span multiple lines, those records are reassembled.
    """
    records = read_lines(spark, path)
    if (
        line_breaks
        and not records.filter(csv.has_unclosed_quote(col("raw_line"))).isEmpty()
    ):
        records = read_multiline_records(spark, path, len(schema))
    has_header = min_by(csv.is_header("raw_line", schema), LINE_NO)
    files = (
        records.filter(col("raw_line") != "")
        .groupBy("file_name")
        .agg(has_header.alias("headed"))
    )
    if invalid_file := files.filter(~col("headed")).first():
        raise DataQualityError(
            f"{invalid_file.file_name} lacks the header {','.join(schema.names)}"
        )
    return records


class CsvDelivery:
    """A parsed CSV input table, exposing its typed rows, cast failures and malformed records.

    Args:
        batches: DataFrames of ``line_no, file_name, raw_line`` records, concatenated in order.
        schema: Expected record schema.
    """

    def __init__(self, batches: Sequence[DataFrame], schema: StructType) -> None:
        records = batches[0]
        for batch in batches[1:]:
            offset = records.select(F.max(LINE_NO)).first()[0] or 0
            records = records.unionByName(
                batch.withColumn(LINE_NO, col(LINE_NO) + offset)
            )
        self.schema = schema
        self._records = materialize(
            self._typed(records.filter(~csv.is_blank_or_header("raw_line", schema)))
        )

    def _typed(self, records: DataFrame) -> DataFrame:
        """Parse and cast each record once, retaining the raw text only on failure."""
        line = col("raw_line")
        num_fields = len(self.schema)
        fields = when(csv.is_plain(line), split(line, ","))
        parsed_df = records.withColumn(
            "fields", fields.otherwise(csv.parse_fields(line, num_fields))
        )
        is_well_formed = array_size("fields").eqNullSafe(num_fields)
        raw_values = [
            when(is_well_formed, nullif(get("fields", i), lit("")))
            for i in range(num_fields)
        ]
        typed_values = {
            f"value_{i}": csv.try_cast_text(
                raw_values[i], field.dataType, whole_decimals=True
            )
            for i, field in enumerate(self.schema)
        }
        return parsed_df.withColumns(typed_values).select(
            LINE_NO,
            "file_name",
            when(~is_well_formed, line).alias("raw_line"),
            *typed_values,
            *(
                when(isnull(f"value_{i}"), raw_values[i]).alias(f"text_{i}")
                for i in range(num_fields)
            ),
        )

    def rows(self) -> DataFrame:
        """Return the typed records with their ``line_no``. Values that fail to cast are null."""
        values = (
            col(f"value_{i}").alias(name) for i, name in enumerate(self.schema.names)
        )
        return self._records.filter(isnull("raw_line")).select(LINE_NO, *values)

    def unconverted_cells(self) -> DataFrame:
        """Return ``line_no, file_name, column_name, text`` for each cell that failed to cast."""
        raw_values = {
            name: col(f"text_{i}") for i, name in enumerate(self.schema.names)
        }
        cells = (
            struct(lit(name).alias("column_name"), text.alias("text"))
            for name, text in raw_values.items()
        )
        invalid_df = self._records.filter(coalesce(*raw_values.values()).isNotNull())
        return invalid_df.select(LINE_NO, "file_name", inline(array(*cells))).dropna(
            subset="text"
        )

    def malformed_records(self) -> DataFrame:
        """Return ``line_no, file_name, raw_line`` for each malformed record.

        A record is malformed if it has an unclosed quote or the wrong number of fields.
        """
        return self._records.filter(isnotnull("raw_line")).select(
            LINE_NO, "file_name", "raw_line"
        )
