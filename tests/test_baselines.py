import math

import pytest

from depotcast.domain import DEMAND, EQUIPMENT, SCHEDULE
from depotcast.errors import DataQualityError, NotEnoughHistoryError
from depotcast.operators import baselines, evaluation, split
from tests.builders import clean, demand, create_dataframe, raw, series, week
from tests.comparison import assert_rows


def test_baselines_skip_missing_weeks_and_are_computed_per_series(spark):
    rows = series([2, 4, None, 6, 8, 10, 0]) + series([99] * 7, location="Y")
    panel_df = baselines.with_baselines(clean(spark, DEMAND, rows)).filter(
        "location_id = 'X'"
    )
    forecasts = panel_df.orderBy("week_start_date").collect()
    assert [row.naive_forecast for row in forecasts] == [None, 2, 4, 6, 8, 10]
    assert [row.ma4_forecast for row in forecasts] == [None, None, None, None, 5, 7]


def test_moving_average_column_name_includes_window_size(spark):
    panel_df = baselines.with_baselines(
        clean(spark, DEMAND, series([2, 4, 9])), weeks=2
    )
    assert_rows(panel_df.select("ma2_forecast"), [(None,), (None,), (3.0,)])


def test_cutoff_ignores_dates_removed_by_cleaning(spark):
    rows = series([1] * 5 + [-1] * 30)
    assert split.cutoff_date(
        clean(spark, DEMAND, rows), 3, raw(spark, DEMAND, rows)
    ) == week(2)


def test_cutoff_raises_on_insufficient_history(spark):
    rows = series([1] * 9 + [-1])
    with pytest.raises(NotEnoughHistoryError, match="demand has 9"):
        split.cutoff_date(clean(spark, DEMAND, rows), raw=raw(spark, DEMAND, rows))


def test_raises_on_train_test_overlap(spark):
    split_ranges = [("train", week(0), week(5)), ("test", week(5), week(9))]
    summary_df = create_dataframe(
        spark, "data_split string, first_week date, last_week date", split_ranges
    )
    with pytest.raises(DataQualityError, match="into the test period"):
        split.require_no_overlap(summary_df)


def test_horizon_forecasts_recursively(spark):
    rows = (
        series([50, 2, 4, 6, 8])
        + series([1] * 4, "closed")
        + series([1] * 3, "new", start=2)
    )
    forecast_df = baselines.forecast_horizon(
        clean(spark, DEMAND, rows), week(4), weeks=2
    )
    assert_rows(
        forecast_df, [("A", "X", 1, week(5), 5.0), ("A", "X", 2, week(6), 5.75)]
    )


@pytest.mark.parametrize(
    ("actuals", "expected"),
    [
        ([0, 2, 4], (4 / 3, math.sqrt(10 / 3), 2 / 3)),
        ([0, 0, 0], (4 / 3, math.sqrt(2), None)),
    ],
)
def test_accuracy_metrics(spark, actuals, expected):
    df = create_dataframe(
        spark, "units_requested long, naive_forecast double", zip(actuals, [1, 2, 1])
    )
    assert_rows(evaluation.compare_models(df), [("Naive (last week)", 3, *expected)])


@pytest.mark.parametrize(
    ("residuals", "edges", "filled"),
    [
        ([0, 3, 5, 117, 120], (0, 120), {0: 1, 1: 2, 39: 2}),
        ([2, 2], (1.5, 2.5), {20: 2}),
    ],
)
def test_residual_bins_are_half_open_except_the_last(spark, residuals, edges, filled):
    df = create_dataframe(
        spark, "units_requested long, f double", [(value, 0) for value in residuals]
    )
    bins = evaluation.build_residual_histogram(df, "f").collect()
    assert (len(bins), bins[0].bin_low, bins[-1].bin_high) == (40, *edges)
    assert {row.bin_index: row.row_count for row in bins if row.row_count} == filled


def test_histogram_is_empty_without_predictions(spark):
    empty_df = create_dataframe(spark, "units_requested long, f double", [])
    assert_rows(evaluation.build_residual_histogram(empty_df, "f"), [])
