"""Rounding and other numeric helpers.

Reports use half-up rounding, like Spark's ``round``. Stock quantities use half-even (banker's)
rounding to avoid an upward bias in order totals.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

# Standard normal quantiles for common service levels. Other levels fall back to the standard
# library's approximation, which can differ in the last digits.
_NORMAL_QUANTILES = {
    0.80: 0.8416212335729143,
    0.90: 1.2815515655446004,
    0.95: 1.6448536269514722,
    0.99: 2.3263478740408408,
}


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < math.inf, col(column))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale the double by a power of ten, round half to even, and scale it back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_float_noise(value: Column) -> Column:
    """Round to nine decimals so results do not depend on floating-point summation order."""
    return F.round(value, 9)


def normal_quantile(probability: float) -> float:
    """Return the standard normal quantile (inverse CDF) for the given probability."""
    return _NORMAL_QUANTILES.get(probability) or NormalDist().inv_cdf(probability)
