"""Strict validation of incoming CSV lines: a record is rejected if any field is invalid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from depotcast.functions.conditions import all_of
from depotcast.functions.csv import try_cast_text, is_blank_or_header, parse_fields

RECORD = "record"
SKIPPED = "skipped"
MALFORMED = "malformed"


def classify_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Classify each ``raw_line`` in a ``verdict`` column and parse valid lines using `schema`.

    Blank lines and headers are skipped at any position. Any other line is a record if it has one
    field per column and each is empty or castable to the column's type. Otherwise it is malformed.
    """
    parsed = lines.withColumn("fields", parse_fields(col("raw_line"), len(schema)))
    fields = col("fields")
    typed_cols = {
        field.name: try_cast_text(fields[i], field.dataType)
        for i, field in enumerate(schema)
    }
    all_castable = all_of(
        fields[i].isNull() | value.isNotNull()
        for i, value in enumerate(typed_cols.values())
    )
    line_status = (
        when(is_blank_or_header("raw_line", schema), SKIPPED)
        .when(fields.isNotNull() & all_castable, RECORD)
        .otherwise(MALFORMED)
    )
    return parsed.withColumns({"verdict": line_status, **typed_cols}).drop("fields")
