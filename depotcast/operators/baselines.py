"""Baseline forecasts: naive (previous week's demand) and moving average.

Lags are row-based within each series, so a missing week is skipped rather than treated as 0. A
clean series has one row per date, so window partition size is bounded by the number of dates,
regardless of SKU or location volume.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    lead,
    row_number,
    sort_array,
    sqrt,
    struct,
)

from depotcast.domain import MOVING_AVERAGE, NAIVE, PANEL_KEY, SERIES_KEY, UNITS, WEEK
from depotcast.functions.conditions import first_match
from depotcast.functions.dates import add_weeks, date_literal
from depotcast.operators.relational import explode_records
from depotcast.operators.split import is_training
from depotcast.operators.updates import apply_changes

NUM_LAGS = 4
PREDICTION_COLUMNS = [*PANEL_KEY, UNITS, NAIVE, MOVING_AVERAGE]


def get_lag_column_names(num_lags: int = NUM_LAGS) -> list[str]:
    """Return the lag column names, where ``lag_n`` holds the demand n rows earlier."""
    return [f"lag_{offset}" for offset in range(1, num_lags + 1)]


def with_lags(demand: DataFrame, num_lags: int = NUM_LAGS) -> DataFrame:
    """Add `num_lags` lagged demand columns per series, using one shuffle and one sort."""
    window = Window.partitionBy(*SERIES_KEY).orderBy(WEEK)
    return demand.withColumns(
        {
            name: F.lag(UNITS, offset).over(window)
            for offset, name in enumerate(get_lag_column_names(num_lags), 1)
        }
    )


def has_lag_columns(demand: DataFrame) -> bool:
    """Return whether the DataFrame has the columns added by :func:`with_lags`."""
    return set(get_lag_column_names()) <= set(demand.columns)


def has_min_history(num_lags: int = NUM_LAGS) -> Column:
    """True for rows with at least `num_lags` earlier rows in their series."""
    return col(get_lag_column_names(num_lags)[-1]).isNotNull()


def moving_average(num_lags: int = NUM_LAGS) -> Column:
    """Return the mean of the first `num_lags` lags, or null if any is null."""
    return (
        sum(col(name).cast("double") for name in get_lag_column_names(num_lags))
        / num_lags
    )


def rolling_stddev(num_lags: int = NUM_LAGS) -> Column:
    """Return the sample standard deviation of the first `num_lags` lags, or null if any is null."""
    deviations = [
        col(name) - moving_average(num_lags) for name in get_lag_column_names(num_lags)
    ]
    return sqrt(sum(deviation * deviation for deviation in deviations) / (num_lags - 1))


def build_baseline_columns(weeks: int = NUM_LAGS) -> dict[str, Column]:
    """Build the naive forecast and the moving average over `weeks` from the lag columns."""
    return {NAIVE: moving_average(1), f"ma{weeks}_forecast": moving_average(weeks)}


def with_baselines(
    demand: DataFrame, weeks: int = NUM_LAGS, keep_lags: bool = False
) -> DataFrame:
    """Add both one-step-ahead baselines to every row, optionally keeping the lag columns."""
    lagged = with_lags(demand, weeks).withColumns(build_baseline_columns(weeks))
    lag_cols = get_lag_column_names(weeks)
    return (
        lagged.select(*lagged.drop(*lag_cols).columns, *lag_cols)
        if keep_lags
        else lagged.drop(*lag_cols)
    )


def backtest(baselines: DataFrame, cutoff: date) -> DataFrame:
    """Return the test-period rows from :func:`with_baselines` that have both forecasts."""
    has_forecasts = col(MOVING_AVERAGE).isNotNull()
    return baselines.filter(~is_training(cutoff) & has_forecasts).select(
        PREDICTION_COLUMNS
    )


def get_last_rows_per_series(panel: DataFrame, num_rows: int) -> DataFrame:
    """Return the last `num_rows` rows per series, which fully cover the last `num_rows` dates."""
    lead_week = lead(WEEK, num_rows).over(Window.partitionBy(*SERIES_KEY).orderBy(WEEK))
    return (
        panel.withColumn("in_tail", lead_week.isNull())
        .filter("in_tail")
        .drop("in_tail")
    )


def preview_forecasts(series: DataFrame, num_rows: int = 8) -> DataFrame:
    """Return the earliest rows of one series that have both forecasts, for spot checks."""
    predictions = with_baselines(series).select(PREDICTION_COLUMNS).dropna()
    return predictions.orderBy(WEEK).limit(num_rows)


def collect_recent_history(demand: DataFrame) -> DataFrame:
    """Collect each series' last ``NUM_LAGS`` dates and units into ``latest``, newest first."""
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc(WEEK))
    return (
        demand.withColumn("age", row_number().over(newest_first))
        .filter(col("age") <= NUM_LAGS)
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(struct(WEEK, UNITS)), asc=False).alias("latest"))
    )


def with_next_lags(history: DataFrame) -> DataFrame:
    """Add ``last_week`` and the next row's lags to the output of :func:`collect_recent_history`."""
    lags = {
        name: get("latest", i)[UNITS] for i, name in enumerate(get_lag_column_names())
    }
    return history.withColumns({"last_week": get("latest", 0)[WEEK], **lags})


def get_forecastable_series(demand: DataFrame, last_week: date | None) -> DataFrame:
    """Return next week's lags for the series that reach `last_week` and have enough history.

    If the input already has lag columns, only the rows for `last_week` are read.
    """
    if has_lag_columns(demand):
        shifted_lags = (
            col(old).alias(new)
            for old, new in pairwise([UNITS, *get_lag_column_names()])
        )
        lagged = demand.select(*SERIES_KEY, col(WEEK).alias("last_week"), *shifted_lags)
    else:
        lagged = with_next_lags(collect_recent_history(demand))
    is_current = col("last_week") == date_literal(last_week)
    return lagged.filter(is_current & has_min_history())


def forecast_horizon(
    demand: DataFrame, last_week: date | None, weeks: int = 12
) -> DataFrame:
    """Forecast `weeks` ahead recursively, feeding each forecast into the next moving average.

    Every step is a fixed linear combination of the latest actuals, so the weights are precomputed
    and all steps come from a single projection.
    """
    weight_matrix = [
        [float(lag == i) for lag in range(NUM_LAGS)] for i in reversed(range(NUM_LAGS))
    ]
    for _ in range(weeks):
        weight_matrix.append(
            [sum(weights) / NUM_LAGS for weights in zip(*weight_matrix[-NUM_LAGS:])]
        )
    steps = (
        {
            "weeks_ahead": step,
            WEEK: add_weeks(col("last_week"), step),
            "forecast": sum(
                weight * col(name)
                for weight, name in zip(step_weights, get_lag_column_names())
            ),
        }
        for step, step_weights in enumerate(weight_matrix[NUM_LAGS:], start=1)
    )
    return get_forecastable_series(demand, last_week).select(
        *SERIES_KEY, explode_records(steps)
    )


def baseline_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the baseline rows added, removed or changed by demand corrections, with new values.

    `existing` only needs to contain the corrected series, but must include their full history.
    """
    values = struct(UNITS, NAIVE, MOVING_AVERAGE)
    recomputed = with_baselines(
        apply_changes(existing.select(*PANEL_KEY, UNITS), changes)
    )
    old, new = col("old"), col("new")
    change_kind = first_match(
        {"added": old.isNull(), "removed": new.isNull(), "changed": old != new}
    )
    return (
        existing.select(*PANEL_KEY, values.alias("old"))
        .join(recomputed.select(*PANEL_KEY, values.alias("new")), PANEL_KEY, "full")
        .select(*PANEL_KEY, change_kind.alias("change_kind"), "new.*")
        .dropna(subset=["change_kind"])
    )
