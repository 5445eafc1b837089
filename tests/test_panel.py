from datetime import timedelta

import pytest

from depotcast.domain import DEMAND, EQUIPMENT, LOCATIONS, REQUESTS, SCHEDULE
from depotcast.jobs.ingest import build_demand_panel
from depotcast.operators import panel
from depotcast.plans.data import PlanningData
from depotcast.plans.panel import dense_panel
from tests.builders import (
    booking,
    clean,
    demand,
    depot,
    item,
    week_timestamp,
    raw,
    series,
    schedule_row,
    week,
    write_inputs,
)
from tests.comparison import assert_rows


def test_dense_panel_filters_deduplicates_and_zero_fills(spark):
    requests = [
        booking(1, week_timestamp(1), 2),
        booking(1, week_timestamp(1), 2),
        booking(2, week_timestamp(2, microseconds=-1), 3, " A"),
        booking(3, week_timestamp(3), 4),
        booking(4, week_timestamp(5), 9),
        booking(5, week_timestamp(0, microseconds=-1), 9, "early"),
        booking(6, week_timestamp(2), -1, "negative"),
    ]
    panel_df = panel.dense_panel(
        raw(spark, REQUESTS, requests), week(4) + timedelta(days=3), weeks=5
    )
    assert_rows(
        panel_df,
        [("A", "X", week(n), units) for n, units in enumerate([0, 5, 0, 4, 0])],
    )


def test_panel_is_empty_without_bookings(spark):
    assert_rows(panel.dense_panel(raw(spark, REQUESTS, [])), [])


def test_week_spine_requires_at_least_one_week(spark):
    with pytest.raises(ValueError, match="at least 1"):
        panel.build_week_spine(spark, week(0), weeks=0)


def test_full_range_includes_every_sku_location_pair(spark, tmp_path):
    tables = {
        REQUESTS: [
            booking(1, week_timestamp(0), 2),
            booking(2, week_timestamp(0), 1, "unlisted"),
        ],
        EQUIPMENT: [item("A"), item("B")],
        LOCATIONS: [depot("X"), depot("Y")],
    }
    panel_df = dense_panel(
        spark, write_inputs(tmp_path, tables), weeks=1, full_range=True
    )
    expected = [
        ("A", "X", 2),
        ("A", "Y", 0),
        ("B", "X", 0),
        ("B", "Y", 0),
        ("unlisted", "X", 1),
    ]
    assert_rows(panel_df.drop("week_start_date"), expected)


def test_rebuilt_panel_overwrites_previous_output_and_can_be_cleaned(spark, tmp_path):
    schedule = [
        schedule_row(0),
        schedule_row(0),
        schedule_row(1, production_count=0),
        schedule_row(2, production_count=-2),
    ]
    data_dir = write_inputs(
        tmp_path, {REQUESTS: [booking(1, week_timestamp(3), 2)], SCHEDULE: schedule}
    )
    for weeks in (9, 4):
        build_demand_panel(spark, data_dir, data_dir, weeks=weeks)
    cleaned_df = PlanningData(spark, f"{data_dir}/raw").demand
    assert_rows(
        cleaned_df.select(
            "week_start_date", "is_production_active", "production_count"
        ),
        [
            (week(0), True, 1),
            (week(1), False, 0),
            (week(2), False, 0),
            (week(3), False, 0),
        ],
    )


def test_detects_leading_inner_and_trailing_gaps(spark):
    tuesday_row = demand(0, 1, "B", week_start_date=week(3) + timedelta(days=1))
    rows = series([1] * 8) + series([None, 1, 1, None, None, 1], "B") + [tuesday_row]
    assert_rows(
        panel.panel_gaps(clean(spark, DEMAND, rows)),
        [
            ("B", "X", week(0), week(0), 1, "leading"),
            ("B", "X", week(3), week(4), 2, "inner"),
            ("B", "X", week(6), week(7), 2, "trailing"),
        ],
    )
