"""CSV delivery fields are cast once, with the same result for quoted and unquoted records."""

from pyspark.sql.types import StructType

from depotcast.sources.delivery import CsvDelivery
from tests.builders import create_dataframe
from tests.comparison import assert_rows


def test_reads_rows_and_cast_failures_without_recasting(spark, capsys):
    # Synthetic records, some of them intentionally malformed.
    lines = [
        "a,3.0",
        '"a","3.0"',
        ",",
        '"",""',
        " b ,2.5",
        "c,3.0.0",
        "d",
        "e,1,",
        "f\r,1",
    ]
    records = [(line_no, "f.csv", line) for line_no, line in enumerate(lines, start=1)]
    batch_df = create_dataframe(
        spark, "line_no long, file_name string, raw_line string", records
    )
    delivery = CsvDelivery(
        [batch_df], StructType().add("name", "string").add("units", "long")
    )
    parsed_df = delivery.rows()
    cast_failures_df = delivery.unconverted_cells()
    expected = [
        ("a", 3),
        ("a", 3),
        (None, None),
        (None, None),
        (" b ", None),
        ("c", None),
    ]
    assert_rows(
        parsed_df, [(line_no, *row) for line_no, row in enumerate(expected, start=1)]
    )
    assert_rows(
        cast_failures_df, [(5, "f.csv", "units", "2.5"), (6, "f.csv", "units", "3.0.0")]
    )
    assert_rows(delivery.malformed_records(), records[6:])
    parsed_df.explain()
    cast_failures_df.explain()
    assert "RLIKE" not in capsys.readouterr().out
