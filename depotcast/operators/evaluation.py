"""Forecast accuracy evaluation. `predictions` holds actual demand and one column per forecast."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    date_diff,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sign,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from depotcast.domain import (
    CATEGORY,
    MODEL_NAMES,
    MOVING_AVERAGE,
    NAIVE,
    PANEL_KEY,
    SERIES_KEY,
    SKU,
    UNITS,
    WEEK,
)
from depotcast.functions.conditions import all_of
from depotcast.functions.metrics import ACCURACY_METRICS, error, mae, wape
from depotcast.functions.numbers import round_float_noise
from depotcast.operators import baselines
from depotcast.operators.catalog import categories, with_category
from depotcast.operators.relational import explode_records, union_with_label
from depotcast.operators.split import is_training
from depotcast.settings import TEST_WEEKS
from depotcast.sources.workspace import materialize


def get_forecast_columns(predictions: DataFrame) -> list[str]:
    """Return the forecast columns present, ordered from the simplest model to the most complex."""
    return [column for column in MODEL_NAMES if column in predictions.columns]


def _get_model_name(forecast_col: str) -> str:
    return forecast_col.removesuffix("_forecast")


def compare_models(predictions: DataFrame) -> DataFrame:
    """Compute one row of accuracy metrics per model, evaluated on the same rows in one pass."""
    return predictions.select(
        explode_records(
            {
                "model": MODEL_NAMES[forecast_col],
                "n_observations": count("*"),
                **{
                    name: metric(forecast_col)
                    for name, metric in ACCURACY_METRICS.items()
                },
            }
            for forecast_col in get_forecast_columns(predictions)
        )
    )


def build_scorecard(
    predictions: DataFrame, equipment: DataFrame, forecast_col: str
) -> DataFrame:
    """Score each model overall and per category, with bias and error stddev for `forecast_col`."""
    metrics = [
        count("*").alias("n_observations"),
        *(
            metric(column).alias(f"{_get_model_name(column)}_{name}")
            for column in get_forecast_columns(predictions)
            for name, metric in ACCURACY_METRICS.items()
        ),
        avg(error(forecast_col)).alias(f"{_get_model_name(forecast_col)}_mean_error"),
        stddev_samp(error(forecast_col)).alias(
            f"{_get_model_name(forecast_col)}_std_error"
        ),
    ]
    metrics_by_scope = {
        "overall": predictions.select(lit("All").alias(CATEGORY), *metrics),
        "category": predictions.join(categories(equipment), SKU)
        .groupBy(CATEGORY)
        .agg(*metrics),
    }
    return union_with_label(metrics_by_scope, "scope")


def compute_error_by_category(
    predictions: DataFrame, equipment: DataFrame, forecast_col: str
) -> DataFrame:
    """Pool errors per category, since one series has too few test weeks for a stable stddev.

    ``std_error`` is the sample standard deviation of the errors, used to size safety stock.
    """
    return (
        predictions.join(categories(equipment), SKU)
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("n_observations"),
            avg(error(forecast_col)).alias("mean_error"),
            stddev_samp(error(forecast_col)).alias("std_error"),
            mae(forecast_col).alias("mae"),
            wape(forecast_col).alias("wape"),
        )
    )


def compute_error_autocorrelation(
    predictions: DataFrame, equipment: DataFrame, forecast_col: str
) -> DataFrame:
    """Compute the autocorrelation of forecast errors per category and lag in whole weeks.

    Safety stock scales with the square root of lead time only if errors are uncorrelated. The
    correlation is null if either side is constant. Pairs are formed within each series, which has
    only a few test rows.
    """
    lag_days = date_diff(f"later.{WEEK}", f"earlier.{WEEK}")
    error_cols = ("earlier.error", "later.error")
    both_vary = all_of(F.min(column) < F.max(column) for column in error_cols)
    pearson = try_divide(
        covar_pop(*error_cols), stddev_pop(error_cols[0]) * stddev_pop(error_cols[1])
    )
    return (
        predictions.groupBy(*SERIES_KEY)
        .agg(
            collect_list(struct(WEEK, error(forecast_col).alias("error"))).alias(
                "errors"
            )
        )
        .join(categories(equipment), SKU)
        .withColumn("earlier", explode("errors"))
        .withColumn("later", explode("errors"))
        .filter((lag_days > 0) & (lag_days % 7 == 0))
        .groupBy(CATEGORY, (lag_days / 7).cast("int").alias("lag_weeks"))
        .agg(
            count("*").alias("pairs"),
            when(both_vary, sign(pearson) * least(F.abs(pearson), lit(1.0))).alias(
                "autocorrelation"
            ),
        )
    )


def summarize_residuals(
    predictions: DataFrame, equipment: DataFrame, forecast_col: str
) -> DataFrame:
    """Return coverage counts, the residual mean and stddev, and the largest actual or forecast."""
    return with_category(predictions, equipment, "left").select(
        count("*").alias("row_count"),
        count_distinct(WEEK).alias("weeks"),
        count_distinct(SKU).alias("skus"),
        count_distinct(CATEGORY).alias("categories"),
        avg(error(forecast_col)).alias("mean_residual"),
        stddev_samp(error(forecast_col)).alias("std_residual"),
        F.max(greatest(UNITS, forecast_col)).alias("max_value"),
    )


def build_actual_vs_predicted(predictions: DataFrame, forecast_col: str) -> DataFrame:
    """Return the points for an actual vs. predicted plot, with a shared axis limit."""
    max_value = predictions.select(F.max(greatest(UNITS, forecast_col))).scalar()
    return predictions.select(
        *PANEL_KEY,
        col(UNITS).alias("actual_demand"),
        col(forecast_col).alias("forecast"),
        max_value.alias("max_value"),
    )


def build_residual_histogram(
    predictions: DataFrame, forecast_col: str, bins: int = 40
) -> DataFrame:
    """Count residuals in equal-width bins from min to max. The last bin includes its upper edge.

    If all residuals are equal, the bins span one unit centered on that value.
    """
    residuals = predictions.select(error(forecast_col).alias("residual"))
    low, high = residuals.select(F.min("residual"), F.max("residual")).first()
    all_bins = predictions.sparkSession.range(0 if low is None else bins)
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5

    # Multiply before dividing so that a residual on a bin edge falls in the bin that starts there.
    bin_index = least(
        floor((col("residual") - low) * bins / (high - low)), lit(bins - 1)
    )
    counts = residuals.groupBy(bin_index.alias("id")).agg(count("*").alias("row_count"))
    return (
        all_bins.join(counts, "id", "left")
        .select(
            col("id").cast("int").alias("bin_index"),
            (low + (high - low) * col("id") / bins).alias("bin_low"),
            (low + (high - low) * (col("id") + 1) / bins).alias("bin_high"),
            coalesce("row_count", lit(0)).alias("row_count"),
        )
        .orderBy("bin_index")
    )


def backtest_rolling_origin(
    panel: DataFrame, fold_weeks: int = TEST_WEEKS
) -> DataFrame:
    """Evaluate both baselines over consecutive date folds, numbered from newest to oldest.

    `panel` is the full demand history with baselines. It is aggregated to one row per date before
    folds are assigned, so the unpartitioned window is bounded by the number of dates.
    """
    forecast_cols = [NAIVE, MOVING_AVERAGE]
    has_forecasts = col(MOVING_AVERAGE).isNotNull()
    sum_exprs = {"rows": lit(1), "units": col(UNITS).cast("double")}
    for forecast_col in forecast_cols:
        sum_exprs[f"{forecast_col}_absolute"] = F.abs(error(forecast_col))
        sum_exprs[f"{forecast_col}_squared"] = error(forecast_col) * error(forecast_col)
    per_date = panel.groupBy(WEEK).agg(
        *(
            F.sum(when(has_forecasts, expr)).alias(name)
            for name, expr in sum_exprs.items()
        )
    )

    date_index = row_number().over(Window.orderBy(desc(WEEK))) - 1
    model_errors = (
        {
            "model": _get_model_name(forecast_col),
            "absolute": col(f"{forecast_col}_absolute"),
            "squared": col(f"{forecast_col}_squared"),
        }
        for forecast_col in forecast_cols
    )
    return (
        per_date.withColumn("fold", floor(date_index / fold_weeks).cast("int") + 1)
        .filter(col("rows") > 0)
        .select("fold", WEEK, "rows", "units", explode_records(model_errors))
        .groupBy("fold", "model")
        .agg(
            F.min(WEEK).alias("first_week"),
            F.max(WEEK).alias("last_week"),
            F.sum("rows").alias("n_observations"),
            (F.sum("absolute") / F.sum("rows")).alias("mae"),
            sqrt(F.sum("squared") / F.sum("rows")).alias("rmse"),
            try_divide(F.sum("absolute"), F.sum("units")).alias("wape"),
        )
    )


def sweep_moving_average_windows(
    demand: DataFrame,
    equipment: DataFrame,
    cutoff: date,
    window_sizes: Sequence[int] = (1, 2, 4, 8, 16),
) -> DataFrame:
    """Score each moving average window per category, on the test rows that all can forecast."""
    max_size = max(window_sizes)
    forecast_cols = {size: f"ma{size}_forecast" for size in window_sizes}
    scores = (
        {
            "ma_weeks": size,
            "n_observations": count("*"),
            "mae": mae(forecast_col),
            "wape": wape(forecast_col),
        }
        for size, forecast_col in forecast_cols.items()
    )
    rank_window = Window.partitionBy(CATEGORY).orderBy("mae", "ma_weeks")
    return (
        baselines.with_lags(demand, max_size)
        .filter(~is_training(cutoff) & baselines.has_min_history(max_size))
        .withColumns(
            {
                name: baselines.moving_average(size)
                for size, name in forecast_cols.items()
            }
        )
        .join(categories(equipment), SKU)
        .groupBy(CATEGORY)
        .agg(explode_records(scores))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def correlate_volatility_with_error(panel: DataFrame, cutoff: date) -> DataFrame:
    """Compute training volatility and test error per SKU, and their correlation across SKUs.

    `panel` is the full demand history with baselines. Both metrics are computed in one pass.
    """
    units = col(UNITS).cast("double")
    training_units = when(is_training(cutoff), units)
    is_test_row = ~is_training(cutoff) & col(MOVING_AVERAGE).isNotNull()
    absolute_error = F.sum(when(is_test_row, F.abs(error(MOVING_AVERAGE))))
    per_sku = materialize(
        panel.groupBy(SKU)
        .agg(
            try_divide(stddev_samp(training_units), avg(training_units)).alias("cv"),
            try_divide(absolute_error, F.sum(when(is_test_row, units))).alias("wape"),
        )
        .dropna()
    )
    stddevs = [stddev_pop("cv"), stddev_pop("wape")]
    both_vary = round_float_noise(least(*stddevs)) > 0
    correlation = when(both_vary, covar_pop("cv", "wape") / (stddevs[0] * stddevs[1]))
    return per_sku.withColumn("correlation", per_sku.select(correlation).scalar())
