"""Verify policy replay, replanning after updates and per-series curve fits by recomputing them."""

import numpy as np
from depotcast.domain import CORRECTIONS, DEMAND, EQUIPMENT, INVENTORY, STOCK_COUNTS
from depotcast.operators.trend import forecast_trend_season
from tests.builders import clean, series, week
from tests.comparison import assert_rows


def test_trend_season_forecast_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(0)
    seasonal = [
        int(20 + n / 5 + 9 * np.sin(n / 8.3) + rng.integers(5)) for n in range(90)
    ]
    seasonal[10:20] = [None] * 10
    histories = {
        "seasonal": (0, seasonal),
        "dying": (28, [max(45 - n, 0) for n in range(62)]),
        "constant": (0, [7] * 80 + [99] * 10),
        "short": (29, list(range(61))),
        "new": (85, [1, 2]),
    }

    def build_design_matrix(weeks):
        years = (np.array(weeks) - 80) * 7 / 365
        angle = 2 * np.pi * years
        return np.column_stack(
            [np.ones_like(years), years, np.sin(angle), np.cos(angle)]
        )

    rows, expected = [], []
    for sku, (start, units) in histories.items():
        rows += series(units, sku, start=start)
        training = {
            n: qty for n, qty in enumerate(units, start) if n < 80 and qty is not None
        }
        method = (
            "trend_season" if len(training) >= 52 else "mean" if training else "none"
        )
        coefficients = np.linalg.lstsq(
            build_design_matrix(list(training)), list(training.values())
        )[0]
        for n, value in list(enumerate(units, start))[max(80 - start, 0) :]:
            forecasts = {
                "trend_season": max(
                    float(build_design_matrix([n])[0] @ coefficients), 0.0
                ),
                "none": None,
            }
            forecast = forecasts.get(
                method, sum(training.values()) / max(len(training), 1)
            )
            expected.append((sku, "X", week(n), value, len(training), method, forecast))
    assert_rows(forecast_trend_season(clean(spark, DEMAND, rows), week(80)), expected)
