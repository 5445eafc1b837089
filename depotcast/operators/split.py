"""Time-based train/test split of the panel. All series hold out the same latest dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from depotcast.domain import WEEK
from depotcast.errors import DataQualityError, NotEnoughHistoryError
from depotcast.functions.dates import date_literal
from depotcast.settings import TEST_WEEKS

TRAIN = "train"
TEST = "test"


def get_latest_dates(
    demand: DataFrame, count: int, raw: DataFrame | None = None
) -> list[date]:
    """Return up to `count` of the latest distinct demand dates, newest first.

    If `demand` is cleaned on the fly, also pass the `raw` table. A single-column scan of its dates
    determines the lookback window, so only the most recent history has to be cleaned.
    """
    if raw is None:
        dates = demand.select(WEEK).dropna().distinct().orderBy(desc(WEEK))
        return [day for (day,) in dates.take(count)]

    lookback = count + 2
    while True:
        raw_dates = get_latest_dates(raw, lookback)
        start_date = date_literal(min(raw_dates, default=None))
        clean_dates = get_latest_dates(demand.filter(col(WEEK) >= start_date), count)
        if len(clean_dates) == count or len(raw_dates) < lookback:
            return clean_dates
        lookback *= 4


def last_week(demand: DataFrame, raw: DataFrame | None = None) -> date | None:
    """Return the latest demand date, or ``None`` if there are no dates."""
    return max(get_latest_dates(demand, 1, raw), default=None)


def cutoff_date(
    demand: DataFrame, test_weeks: int = TEST_WEEKS, raw: DataFrame | None = None
) -> date:
    """Return the first date of the test period."""
    dates = get_latest_dates(demand, test_weeks, raw)
    if len(dates) < test_weeks:
        raise NotEnoughHistoryError(
            f"A test period of {test_weeks} weeks needs as many dates; demand has {len(dates)}"
        )
    return dates[-1]


def is_training(cutoff: date) -> Column:
    """Return a predicate that is true for rows before the test period."""
    return col(WEEK) < date_literal(cutoff)


def data_split(cutoff: date) -> Column:
    """Return a column that labels each row as train or test."""
    return when(is_training(cutoff), TRAIN).otherwise(TEST).alias("data_split")


def summarize_split(demand: DataFrame, cutoff: date) -> DataFrame:
    """Return the date range, week count and row count of the train and test sets."""
    return (
        demand.groupBy(WEEK)
        .count()
        .groupBy(data_split(cutoff))
        .agg(
            date_literal(cutoff).alias("cutoff_date"),
            F.count("*").alias("weeks"),
            F.min(WEEK).alias("first_week"),
            F.max(WEEK).alias("last_week"),
            F.sum("count").alias("row_count"),
        )
    )


def require_no_overlap(summary: DataFrame) -> None:
    """Raise if a :func:`summarize_split` result shows training overlapping the test period."""
    splits = {row.data_split: row for row in summary.collect()}
    if len(splits) == 2 and splits[TRAIN].last_week >= splits[TEST].first_week:
        raise DataQualityError(
            f"Training runs to {splits[TRAIN].last_week}, into the test period that begins on "
            f"{splits[TEST].first_week}"
        )
