"""Aggregate expressions that measure forecast accuracy.

Per-row percentage errors (as in MAPE) are omitted because many weeks have zero demand.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide

from depotcast.domain import UNITS


def error(forecast: str) -> Column:
    """Return actual demand minus the forecast. A positive error means under-forecasting."""
    return col(UNITS) - col(forecast)


def mae(forecast: str) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(error(forecast)))


def rmse(forecast: str) -> Column:
    """Return the root mean squared error."""
    return sqrt(avg(error(forecast) * error(forecast)))


def wape(forecast: str) -> Column:
    """Return the weighted absolute percentage error as a fraction, or null with no demand."""
    return try_divide(
        F.sum(F.abs(error(forecast))), F.sum(F.abs(col(UNITS).cast("double")))
    )


ACCURACY_METRICS = {"mae": mae, "rmse": rmse, "wape": wape}
