"""Expressions that parse CSV records and cast their fields.

Spark's CSV reader silently repairs many problems that ingest validation must detect: padded
numbers, short dates and unclosed quotes. Input files are therefore read as text and parsed here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from depotcast.functions.text import stripped

# A quote opens a quoted field only as its first character; elsewhere it is a literal. Possessive
# quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,\r\n]*+)'
_INTEGER = r"[+-]?\d++"
_TYPE_PATTERNS = {
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"(?i)[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity|nan)",
}


def count_separators(line: Column) -> Column:
    """Count the consecutive well-formed, comma-terminated fields at the start of the line."""
    return regexp_count(line, lit(rf"\G{_FIELD},"))


def is_complete(line: Column) -> Column:
    """Check whether every field in the line is well-formed, regardless of field count."""
    return line.rlike(rf"\A(?:{_FIELD},)*+{_FIELD}\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def is_plain(record: Column) -> Column:
    """Check that the record has no quotes or line breaks, so every comma is a delimiter."""
    return ~(record.contains('"') | record.contains("\r") | record.contains("\n"))


def parse_fields(record: Column, num_fields: int) -> Column:
    """Parse a record into an array of strings, with null for empty fields.

    Return null unless the record has exactly `num_fields` well-formed fields.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        text = when(field.startswith('"'), unescaped).otherwise(field)
        return when(~field.isin("", '""'), text)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    is_well_formed = record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z")
    return when(is_well_formed, transform(fields, unquote))


def is_header(line_col: str, schema: StructType) -> Column:
    """Check whether `line_col` is the schema's header row, with quoted or unquoted names."""
    header_pattern = ",".join(f'(?:"{name}"|{name})' for name in schema.names)
    prefix = schema.names[0]
    has_prefix = col(line_col).startswith(prefix) | col(line_col).startswith(
        f'"{prefix}"'
    )
    return has_prefix & col(line_col).rlike(rf"\A{header_pattern}\z")


def is_blank_or_header(line_col: str, schema: StructType) -> Column:
    """Check whether `line_col` is blank or a header row. Both are ignored anywhere in a file."""
    return stripped(line_col).isNull() | is_header(line_col, schema)


def try_cast_text(
    text: Column, data_type: DataType, whole_decimals: bool = False
) -> Column:
    """Cast text to `data_type`, or null if invalid. `whole_decimals` accepts 3.0 as integer 3."""
    if whole_decimals and isinstance(data_type, IntegralType):
        text = when(
            text.rlike(rf"\A{_INTEGER}(?:\.0++)?\z"), substring_index(text, ".", 1)
        )
    elif pattern := _TYPE_PATTERNS.get(data_type.simpleString()):
        text = when(text.rlike(rf"\A{pattern}\z"), text)
    return text.try_cast(data_type)
