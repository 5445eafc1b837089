"""Per-series linear trend and annual seasonality, fitted by least squares."""

import math
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count_if,
    covar_pop,
    date_diff,
    greatest,
    inline,
    lit,
    sin,
    struct,
    try_divide,
    when,
)

from depotcast.domain import PANEL_KEY, SERIES_KEY, UNITS, WEEK
from depotcast.functions.dates import date_literal
from depotcast.operators.split import is_training

_TERMS = ("years", "sine", "cosine")


def _build_regression_terms(cutoff: date) -> dict[str, Column]:
    years = date_diff(WEEK, date_literal(cutoff)) / 365
    return dict(
        zip(_TERMS, (years, sin(2 * math.pi * years), cos(2 * math.pi * years)))
    )


def _covariance_column_name(*names: str) -> str:
    return "_by_".join(sorted(names))


def _determinant(columns: list[str]) -> Column:
    """Return the determinant of the 3x3 matrix of covariances between the terms and `columns`."""
    a, b, c = (
        [col(_covariance_column_name(term, name)) for term in _TERMS]
        for name in columns
    )
    return sum(a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3))


def forecast_trend_season(
    demand: DataFrame, cutoff: date, min_rows: int = 52
) -> DataFrame:
    """Forecast each test row from its series' training rows, without zero-filling missing weeks.

    Series with at least `min_rows` training rows use the fitted model, clipped at 0. Shorter series
    fall back to their mean, and series with no training rows get a null forecast. The ``method``
    column records which case applied.

    One aggregation computes each series' means and covariances, and Cramer's rule solves for the
    slopes, so all series are fitted in a single pass.
    """
    variables = _build_regression_terms(cutoff) | {UNITS: col(UNITS).cast("double")}
    train_values = {
        name: when(is_training(cutoff), value) for name, value in variables.items()
    }
    moments = demand.groupBy(*SERIES_KEY).agg(
        count_if(is_training(cutoff)).alias("train_rows"),
        collect_list(when(~is_training(cutoff), struct(WEEK, UNITS))).alias(
            "test_rows"
        ),
        *(avg(value).alias(f"mean_{name}") for name, value in train_values.items()),
        *(
            covar_pop(train_values[x], train_values[y]).alias(
                _covariance_column_name(x, y)
            )
            for x, y in combinations_with_replacement(train_values, 2)
        ),
    )
    slopes = {
        f"slope_{term}": try_divide(
            _determinant([UNITS if name == term else name for name in _TERMS]),
            _determinant(list(_TERMS)),
        )
        for term in _TERMS
    }
    mean = col(f"mean_{UNITS}")
    has_enough_history = col("train_rows") >= min_rows
    trend_season_effect = sum(
        col(f"slope_{term}") * (value - col(f"mean_{term}"))
        for term, value in _build_regression_terms(cutoff).items()
    )
    prediction = greatest(mean + coalesce(trend_season_effect, lit(0.0)), lit(0.0))
    method = (
        when(has_enough_history, "trend_season")
        .when(mean.isNotNull(), "mean")
        .otherwise("none")
    )
    return (
        moments.withColumns(slopes)
        .select("*", inline("test_rows"))
        .select(
            *PANEL_KEY,
            UNITS,
            "train_rows",
            method.alias("method"),
            when(has_enough_history, prediction).otherwise(mean).alias("forecast"),
        )
    )
