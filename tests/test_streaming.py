"""Streaming results match batch results regardless of input batching, failures and restarts."""

from pathlib import Path

import pytest

from depotcast.domain import DEMAND, EQUIPMENT, LOCATIONS, REQUESTS, STOCK_COUNTS
from depotcast.sources.tables import read_table_stream
from depotcast.sources.workspace import OutputFolder, get_application_folder
from depotcast.streaming.bookings import RollingDemandJob, WeeklyDemandJob
from depotcast.streaming.demand import CleanDemandJob, NextWeekBaselinesJob
from depotcast.streaming.quality import QualityMonitorJob, stream_quality_monitor
from depotcast.streaming.stock import StockRiskJob
from tests.builders import (
    booking,
    append_input_file,
    demand,
    week_timestamp,
    raw,
    series,
    week,
)
from tests.comparison import assert_matches_sql, assert_rows

# Maps each stream to its source table, job class and the static tables the job needs.
STREAMS = {
    "stream_clean_demand": (DEMAND, CleanDemandJob, lambda data: []),
    "stream_next_week_baselines": (DEMAND, NextWeekBaselinesJob, lambda data: []),
    "stream_quality_monitor": (
        DEMAND,
        QualityMonitorJob,
        lambda data: [data.raw(EQUIPMENT), data.raw(LOCATIONS)],
    ),
    "stream_weekly_demand": (REQUESTS, WeeklyDemandJob, lambda data: []),
    "stream_rolling_demand": (
        REQUESTS,
        RollingDemandJob,
        lambda data: [data.equipment],
    ),
    "stream_stock_risk": (
        STOCK_COUNTS,
        StockRiskJob,
        lambda data: [data.recommendations],
    ),
}


def test_quality_counts_match_when_dimensions_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("depotcast.streaming.quality._MAX_BROADCAST_IDS", 0)
    assert_matches_sql(
        stream_quality_monitor(spark, odd_dir), "stream_quality_monitor", odd_dir
    )


def test_micro_batches_clean_up_intermediate_tables(spark, tmp_path):
    def list_scratch_tables():
        return set(Path(get_application_folder(spark)).glob("scratch*/*"))

    tables_before = list_scratch_tables()
    for week_index in range(2):
        append_input_file(tmp_path, DEMAND, [demand(week_index, 1)])
    job = NextWeekBaselinesJob(OutputFolder(spark, str(tmp_path / "out")))
    assert (
        job.catch_up(
            read_table_stream(spark, str(tmp_path), DEMAND, files_per_batch=1)
        ).count()
        == 1
    )
    assert list_scratch_tables() == tables_before


def test_late_row_with_lower_line_number_supersedes_existing_row(spark, tmp_path):
    job = CleanDemandJob(OutputFolder(spark, str(tmp_path)))
    job.apply(raw(spark, DEMAND, [demand(0, 5, line_no=8), demand(1, 6, line_no=9)]), 0)
    job.apply(
        raw(spark, DEMAND, [demand(0, -1), demand(1, 7), demand(2, 1, sku=" ")]), 1
    )
    job.apply(raw(spark, DEMAND, [demand(0, 4, line_no=10)]), 2)
    assert_rows(job.result().select("line_no", "units_requested"), [(2, 7)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("line_no", "reason"),
        [
            (1, "out_of_range"),
            (3, "null_key"),
            (8, "repeat"),
            (9, "repeat"),
            (10, "repeat"),
        ],
    )


def test_baseline_window_includes_older_week_after_retraction(spark, tmp_path):
    job = NextWeekBaselinesJob(OutputFolder(spark, str(tmp_path)))
    job.apply(raw(spark, DEMAND, series([9, 4, 4, 4, 4, 100])), 0)
    job.apply(raw(spark, DEMAND, [demand(5, None, line_no=0)]), 1)
    assert_rows(job.result(), [("A", "X", week(4), 4.0, 4.0, 0.0)])


def test_booking_is_late_only_after_fourteen_days(spark, tmp_path):
    # Daylight saving time starts within this two-week window.
    bookings = [
        booking(1, week_timestamp(8), 2, received_at=week_timestamp(10)),
        booking(
            2, week_timestamp(8), 3, received_at=week_timestamp(10, microseconds=1)
        ),
        booking(3, week_timestamp(8), None),
    ]
    job = WeeklyDemandJob(OutputFolder(spark, str(tmp_path)))
    job.apply(raw(spark, REQUESTS, bookings), 0)
    job.apply(raw(spark, REQUESTS, []), 1)
    assert_rows(job.result(), [("A", "X", week(8), 1, 2)])
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows(
        quarantine_df.select("request_id", "reason"), [(2, "late"), (3, "invalid")]
    )
