import math
import sys
from datetime import date, datetime
from statistics import NormalDist

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from depotcast.functions import dates, numbers, text
from tests.builders import create_dataframe


def evaluate(spark, data_type, values, expression):
    df = create_dataframe(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def test_whitespace_matches_unicode_definition():
    python_only_whitespace = set("\x1c\x1d\x1e\x1f")
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(text.WHITESPACE) == python_whitespace - python_only_whitespace


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(text.WHITESPACE + "!~a\x7f\x00\u00e9\u200b\U0001f3a5" * 3), min_size=40
    )
)
def test_stripped_matches_python_strip(spark, values):
    expected = [value.strip(text.WHITESPACE) or None for value in values]
    assert evaluate(spark, "string", [*values, None], text.stripped("x")) == [
        *expected,
        None,
    ]


def test_padded_key_does_not_truncate_long_numbers(spark):
    key = text.padded_key("SKU", col("x"), 3)
    assert evaluate(spark, "long", [7, 1234], key) == ["SKU-007", "SKU-1234"]


def test_rounds_half_to_even(spark):
    rounded = numbers.round_half_even(col("x"), 2)
    assert evaluate(spark, "double", [0.125, 0.375, 1.005], rounded) == [
        0.12,
        0.38,
        1.0,
    ]


def test_non_finite_values_become_null(spark):
    values = [-1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, "double", values, numbers.finite("x")) == [-1.5] + [None] * 4


@pytest.mark.parametrize("level", [0.5, 0.8, 0.9, 0.95, 0.975, 0.99])
def test_normal_quantile_inverts_cdf(level):
    assert NormalDist().cdf(numbers.normal_quantile(level)) == pytest.approx(
        level, abs=1e-15
    )


def test_week_starts_at_monday_midnight(spark):
    timestamps = [datetime(2025, 3, 9, 23, 59, 59, 999999), datetime(2025, 3, 10)]
    week_starts = evaluate(
        spark, "timestamp_ntz", timestamps, dates.week_start(col("x"))
    )
    assert week_starts == [date(2025, 3, 3), date(2025, 3, 10)]


def test_seasons_begin_in_december_march_june_and_september(spark):
    days = [date(2025, month, 1) for month in (12, *range(1, 12))]
    expected = ["Winter"] * 3 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3
    assert evaluate(spark, "date", days, dates.season_of("x")) == expected
