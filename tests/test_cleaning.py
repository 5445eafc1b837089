import math
from datetime import date

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from depotcast.domain import (
    DEMAND,
    EQUIPMENT,
    IDLE_LABEL,
    INVENTORY,
    LOCATIONS,
    RAW_KEYS,
)
from depotcast.errors import DataQualityError
from depotcast.operators.cleaning import CLEANERS, cleaners
from depotcast.plans.data import PlanningData
from depotcast.plans.quality import range_guard
from tests.builders import clean, demand, depot, item, raw, stock, write_inputs
from tests.comparison import assert_rows


@pytest.fixture
def faulty_dir(tmp_path):
    tables = {
        EQUIPMENT: [item(), item("B", unit_cost=0.0)],
        LOCATIONS: [depot()],
        DEMAND: [
            demand(0, 1),
            demand(0, 2, " A"),
            demand(1, -1),
            demand(1, 3),
            demand(2, 1, ""),
        ],
        INVENTORY: [stock(4), stock(0, "B")],
    }
    return write_inputs(tmp_path / "in", tables)


def test_deduplication_keeps_lowest_line_number_after_trimming(spark):
    rows = [stock(2) | {"line_no": 9}, stock(1, "\tA") | {"line_no": 4}, stock(3, "a")]
    assert_rows(clean(spark, INVENTORY, rows), [("A", "X", 1), ("a", "X", 3)])


def test_valid_duplicate_does_not_replace_invalid_first_row(spark):
    costs = {
        "zero": 0.0,
        "null": None,
        "nan": math.nan,
        "infinite": math.inf,
        "fine": 5.0,
    }
    rows = [item(sku, unit_cost=cost) for sku, cost in costs.items()] + [
        item(s) for s in costs
    ]
    assert_rows(
        clean(spark, EQUIPMENT, rows).select("sku_id", "unit_cost"), [("fine", 5.0)]
    )


def test_demand_cleaning_fills_labels_and_adds_calendar_columns(spark):
    day = date(2024, 12, 30)
    row = demand(
        0, 0, week_start_date=day, production_type=" ", production_size=None, season=""
    )
    expected = ("A", "X", day, IDLE_LABEL, IDLE_LABEL, 1, None, 0, True, 2024, 4, 12, 1)
    assert_rows(clean(spark, DEMAND, [row]), [expected])


def test_keeps_zero_stock_rows_when_min_stock_is_zero(spark):
    raw_df = raw(spark, INVENTORY, [stock(0), stock(-1, "B")])
    assert_rows(CLEANERS[INVENTORY].clean(raw_df), [])
    assert_rows(cleaners(min_stock=0)[INVENTORY].clean(raw_df), [("A", "X", 0)])


@pytest.mark.parametrize("name", RAW_KEYS)
def test_cleaning_is_idempotent(spark, odd_dir, name):
    data = PlanningData(spark, odd_dir)
    cleaned_df = data.clean(name)
    numbered_df = cleaned_df.withColumn("line_no", monotonically_increasing_id())
    assert_rows(
        CLEANERS[name].clean(numbered_df.select(data.raw(name).columns)),
        cleaned_df.collect(),
    )


def test_strict_range_guard_reports_each_violated_rule(spark, faulty_dir):
    with pytest.raises(DataQualityError) as exc_info:
        range_guard(spark, faulty_dir, strict=True)
    columns = [
        "unit_cost",
        "lead_time_days",
        "units_requested",
        "production_count",
        "on_hand_qty",
    ]
    reported_columns = [column for column in columns if column in str(exc_info.value)]
    assert reported_columns == ["unit_cost", "units_requested", "on_hand_qty"]
