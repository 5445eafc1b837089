"""Access to the input tables and the intermediate results shared across queries."""

from collections.abc import Callable, Mapping
from contextvars import copy_context
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from depotcast import schemas
from depotcast.domain import (
    DEMAND,
    EQUIPMENT,
    INVENTORY,
    LOCATIONS,
    MOVING_AVERAGE,
    RAW_KEYS,
)
from depotcast.operators import (
    baselines,
    catalog,
    cleaning,
    cover,
    evaluation,
    policy,
    split,
)
from depotcast.session import run_concurrently
from depotcast.settings import WITH_MOVING_AVERAGE, PlanningSettings
from depotcast.sources.processed import (
    has_processed_layer,
    get_processed_paths,
    read_processed,
)
from depotcast.sources.tables import compute_file_signature, find_table, read_table
from depotcast.sources.workspace import OutputFolder, materialize


class PlanningData:
    """Lazy access to the raw tables, the clean tables and the moving-average plan.

    Raw tables are cleaned on the fly, so a query cleans only the columns and dates that it uses.
    `input_dir` may also be a run's output directory, whose clean tables are then read directly.
    Tables passed in `clean_tables`, such as corrected demand, override those in the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: PlanningSettings = WITH_MOVING_AVERAGE,
        clean_tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.settings = settings
        self.cleaners = cleaning.cleaners(settings.min_stock)
        self._given = dict(clean_tables or {})
        self._raw: dict[str, DataFrame] = {}
        self._own_scope = copy_context()

    def _kept(self, build: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Build a reusable table in this instance's context, so it outlives the caller's scope."""
        return self._own_scope.copy().run(build, *args)

    def raw(self, name: str) -> DataFrame:
        """Return a raw input table by name."""
        if name not in self._raw:
            self._raw[name] = self._kept(read_table, self.spark, self.input_dir, name)
        return self._raw[name]

    def raw_tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the named raw tables, defaulting to the four inputs of a planning run."""
        return {name: self.raw(name) for name in names or RAW_KEYS}

    def clean(self, name: str) -> DataFrame:
        """Return the cleaned version of one of the four raw tables."""
        if name in self._given:
            return self._given[name]
        if self._is_run_output:
            return read_processed(OutputFolder(self.spark, self.input_dir), name)
        return self.cleaners[name].clean(self.raw(name))

    def cleaned_once(self) -> "PlanningData":
        """Return an instance with the clean tables and backtest materialized for repeated reads.

        The baselines are materialized with the panel because they reuse the cleaning shuffle.
        """
        if self._is_run_output:
            return self
        tables = {name: self.clean(name) for name in RAW_KEYS}
        tables[DEMAND] = baselines.with_baselines(tables[DEMAND])
        tasks = (partial(materialize, df) for df in tables.values())
        materialized = dict(zip(tables, run_concurrently(self.spark, tasks)))
        panel = materialized[DEMAND]
        materialized[DEMAND] = panel.select(schemas.CLEAN_DEMAND.names)
        data = PlanningData(self.spark, self.input_dir, self.settings, materialized)
        data.predictions = materialize(baselines.backtest(panel, data.cutoff))
        return data

    @cached_property
    def signature(self) -> int:
        """A hash of the clean tables' source files, which changes whenever any file changes."""
        if self._is_run_output:
            paths = get_processed_paths(OutputFolder(self.spark, self.input_dir))
        else:
            paths = [
                path
                for n in RAW_KEYS
                if (path := find_table(self.spark, self.input_dir, n))
            ]
        signature = compute_file_signature(self.spark, paths)
        if signature is None:
            raise FileNotFoundError(
                f"{self.input_dir} holds neither raw nor cleaned tables"
            )
        return signature

    @cached_property
    def _is_run_output(self) -> bool:
        has_raw_demand = find_table(self.spark, self.input_dir, DEMAND) is not None
        return not has_raw_demand and has_processed_layer(
            OutputFolder(self.spark, self.input_dir)
        )

    @property
    def _raw_demand(self) -> DataFrame | None:
        return (
            None if DEMAND in self._given or self._is_run_output else self.raw(DEMAND)
        )

    @cached_property
    def equipment(self) -> DataFrame:
        """The clean equipment catalog."""
        return self.clean(EQUIPMENT)

    @cached_property
    def locations(self) -> DataFrame:
        """The clean locations table."""
        return self.clean(LOCATIONS)

    @cached_property
    def demand(self) -> DataFrame:
        """The clean weekly demand panel."""
        return self.clean(DEMAND)

    @cached_property
    def inventory(self) -> DataFrame:
        """The clean stock snapshot."""
        return self.clean(INVENTORY)

    @cached_property
    def catalog_demand(self) -> DataFrame:
        """Clean demand for the SKUs in the catalog, with their category."""
        return catalog.with_category(self.demand, self.equipment)

    @cached_property
    def last_week(self) -> date | None:
        """The latest date of clean demand."""
        return split.last_week(self.demand, self._raw_demand)

    @cached_property
    def cutoff(self) -> date:
        """The first date of the test period."""
        return split.cutoff_date(
            self.demand, self.settings.test_weeks, self._raw_demand
        )

    @cached_property
    def recent_demand(self) -> DataFrame:
        """Each series' demand in the last twelve weeks."""
        return cover.recent_demand(self.demand, self.last_week)

    @cached_property
    def backtest(self) -> DataFrame:
        """The test rows with both baseline forecasts, unmaterialized for single-read queries."""
        return baselines.backtest(baselines.with_baselines(self.demand), self.cutoff)

    @cached_property
    def predictions(self) -> DataFrame:
        """The materialized :attr:`backtest`, so multiple consumers share one scan of the panel.

        The last rows of each series include the latest dates, so the cutoff is derived from them.
        """
        test_weeks = self.settings.test_weeks
        panel = baselines.with_baselines(self.demand).select(
            baselines.PREDICTION_COLUMNS
        )
        latest_rows = self._kept(
            materialize, baselines.get_last_rows_per_series(panel, test_weeks)
        )
        return baselines.backtest(
            latest_rows, split.cutoff_date(latest_rows, test_weeks)
        )

    def category_errors(self, forecast: str = MOVING_AVERAGE) -> DataFrame:
        """Compute a baseline forecast's test errors per category."""
        return evaluation.compute_error_by_category(
            self.predictions, self.equipment, forecast
        )

    def policy_inputs(self, forecast: str = MOVING_AVERAGE) -> DataFrame:
        """Build the reorder policy inputs for each stocked series from a baseline forecast."""
        errors = self.category_errors(forecast)
        return policy.policy_inputs(
            self.inventory, self.equipment, self.predictions, errors, forecast
        )

    @cached_property
    def recommendations(self) -> DataFrame:
        """The reorder recommendations based on the moving-average forecast."""
        return policy.build_recommendations(
            self.policy_inputs(), self.settings.service_level
        )
