import csv
from datetime import date

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depotcast import schemas
from depotcast.domain import DEMAND, EQUIPMENT, INVENTORY, LOCATIONS
from depotcast.errors import DataQualityError
from depotcast.jobs.ingest import ingest_demand_csv, load_csv_delivery
from depotcast.operators.csv_records import classify_lines
from depotcast.plans.dashboard import dashboard_inventory_risk
from depotcast.sources.csv_files import read_csv, read_lines, write_csv
from depotcast.sources.tables import read_table
from tests.builders import create_dataframe
from tests.comparison import assert_rows

HEADER = ",".join(schemas.DEMAND.names)
DAY = date(2025, 1, 6)

# All lines below, both valid and malformed, are synthetic test data.
RECORDS = {
    "A,X,2025-01-06,T,S,1,W,2": ("A", "X", DAY, "T", "S", 1, "W", 2),
    '" A ","a, ""b""",,"",\\,,,': (" A ", 'a, "b"', None, None, "\\", None, None, None),
    'A,X,"2025-01-06",,,"-1",,""': ("A", "X", DAY, None, None, -1, None, None),
    'A,5" X,,The "Big" One,,,,': ("A", '5" X', None, 'The "Big" One', *(None,) * 4),
    ",,,,,,,": (None,) * 8,
    '#A,\t,,"""",null,+007,,': ("#A", "\t", None, '"', "null", 7, None, None),
    ",,,,,,,9223372036854775807": (*(None,) * 7, 2**63 - 1),
    '"' + 'x"",' * 20_000 + '",X,,,,,,': ('x",' * 20_000, "X", *(None,) * 6),
}
SKIPPED_LINES = [
    "",
    " \t\u3000",
    HEADER,
    ",".join(f'"{name}"' for name in schemas.DEMAND.names),
]
MALFORMED_LINES = [
    "A,X,2025-01-06,T,S,1,W",
    "A,X,2025-01-06,T,S,1,W,2,",
    'A,X,2025-01-06,T,S,1,W,"2',
    '"A"B,X,2025-01-06,T,S,1,W,2',
    "A,X,2025-02-30,T,S,1,W,2",
    "A,X,2025-1-6,T,S,1,W,2",
    "A,X,06/01/2025,T,S,1,W,2",
    "A,X, 2025-01-06,T,S,1,W,2",
    "A,X,2025-01-06,T,S,1 ,W,2",
    "A,X,2025-01-06,T,S,1,W,2.0",
    "A,X,2025-01-06,T,S,one,W,2",
    "A,X,2025-01-06,T,S,1,W,9223372036854775808",
    "#" * 100_000,
]


def test_classifies_lines_as_record_skipped_or_malformed(spark):
    lines_df = create_dataframe(
        spark,
        "raw_line string",
        [(line,) for line in [*RECORDS, *SKIPPED_LINES, *MALFORMED_LINES]],
    )
    classified_rows = classify_lines(lines_df, schemas.DEMAND).collect()
    assert {
        row[0]: row[2:] for row in classified_rows if row.verdict == "record"
    } == RECORDS
    assert [
        row[0] for row in classified_rows if row.verdict == "skipped"
    ] == SKIPPED_LINES
    assert [
        row[0] for row in classified_rows if row.verdict == "malformed"
    ] == MALFORMED_LINES


def test_ingests_files_into_raw_layer(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text(
        f"\ufeff{HEADER}\r\nA,X,2025-01-06,T,S,1,W,2\r\n"
    )
    (tmp_path / "in/2.csv").write_text(f"{HEADER}\njunk\nB,X,2025-01-06,T,S,1,W,3")
    ingest_demand_csv(spark, str(tmp_path / "in"), str(tmp_path), from_files=True)
    raw_df = read_table(spark, str(tmp_path / "raw"), DEMAND)
    assert_rows(
        raw_df.select("line_no", "sku_id", "units_requested"),
        [(2, "A", 2), (5, "B", 3)],
    )
    malformed_df = spark.read.parquet(str(tmp_path / "quarantine/malformed_lines"))
    assert_rows(malformed_df, [(4, "2.csv", "junk")])


def test_preserves_line_order_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, numbers in {
        "a": range(1, 4),
        "b": range(4, 700),
        "c": range(700, 720),
    }.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    lines_df = read_lines(spark, str(tmp_path)).select("line_no", "raw_line")
    assert_rows(lines_df, [(number, str(number)) for number in range(1, 720)])


special_char_text = st.none() | st.text(
    'a ,"\\\n\r\t#\x00\ufeff\u00e9\U0001f3a5', min_size=1
)
nullable_floats = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(special_char_text, nullable_floats, special_char_text), min_size=60
    )
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    output_dir = str(tmp_path_factory.mktemp("csv") / "table")
    df = create_dataframe(spark, "a string, b double, c string", rows)
    write_csv(df, output_dir)
    actual_rows = map(tuple, read_csv(spark, output_dir, df.schema).collect())
    assert sorted(actual_rows, key=repr) == sorted(rows, key=repr)


def test_output_is_readable_by_standard_csv_parser(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
        None,
    ]
    write_csv(
        create_dataframe(spark, "n int, text string", enumerate(texts)).coalesce(1),
        str(tmp_path),
    )
    (path,) = tmp_path.glob("*.csv")
    with open(path, newline="", encoding="utf-8") as file:
        assert [record["text"] or None for record in csv.DictReader(file)] == texts


@pytest.mark.parametrize(
    "content",
    [
        "sku_id,location_id,on_hand_qty\nA,X,1,2\n",
        "location_id,sku_id,on_hand_qty\nX,A,1\n",
    ],
)
def test_read_fails_on_malformed_record_or_header_mismatch(spark, tmp_path, content):
    (tmp_path / f"{INVENTORY}.csv").write_text(content)
    with pytest.raises(DataQualityError, match="1 malformed records|lacks the header"):
        read_table(spark, str(tmp_path), INVENTORY).collect()


@pytest.fixture
def dirty_delivery(tmp_path):
    records = {
        EQUIPMENT: 'A,"Two\r\nlines, ""quoted""",Grip,1e2,,7.00,nan\r\nB,b,Grip,cheap,,2.5,-0.0',
        LOCATIONS: 'X,"never closed\nY, Yard \n\nZ,a,b\n',
        DEMAND: "A,X,2025-02-30,,,1.0,W,9223372036854775807\nA,X,2025-01-06,,, 1,W,1\n",
        INVENTORY: "",
    }
    for name, text in records.items():
        header = ",".join(schemas.INPUTS[name].names[1:])
        (tmp_path / f"{name}.csv").write_bytes(f"\ufeff{header}\n{text}".encode())
    return str(tmp_path)


def test_load_keeps_rows_with_invalid_values_and_quarantines_malformed_records(
    spark, dirty_delivery
):
    profile_df = load_csv_delivery(spark, dirty_delivery, dirty_delivery)
    column_stats = {row[:2]: row[2:] for row in profile_df.collect()}
    assert len(column_stats) == 20
    assert column_stats[EQUIPMENT, "lead_time_days"] == (2, 0, 1, 1, 7)
    assert column_stats[EQUIPMENT, "supplier"] == (2, 2, 0, 0, None)
    assert column_stats[DEMAND, "production_count"] == (2, 0, 1, 1, 1)
    assert column_stats[DEMAND, "units_requested"] == (2, 0, 0, 2, None)
    assert column_stats[INVENTORY, "on_hand_qty"] == (0, 0, 0, 0, None)
    equipment_df = read_table(spark, f"{dirty_delivery}/raw", EQUIPMENT).orderBy(
        "line_no"
    )
    assert equipment_df.select("equipment_name", "unit_cost").collect() == [
        ('Two\r\nlines, "quoted"', 100.0),
        ("b", None),
    ]
    assert_rows(
        read_table(spark, f"{dirty_delivery}/raw", LOCATIONS), [(3, "Y", " Yard ")]
    )
    assert_rows(
        spark.read.parquet(
            f"{dirty_delivery}/quarantine/malformed_records/{LOCATIONS}"
        ),
        [(2, f"{LOCATIONS}.csv", 'X,"never closed'), (5, f"{LOCATIONS}.csv", "Z,a,b")],
    )
