"""Settings and defaults for a planning run."""

from dataclasses import dataclass

HISTORY_WEEKS = 130
TEST_WEEKS = 10
RECENT_WEEKS = 12
SERVICE_LEVEL = 0.95


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters and partitioning settings for the random forest demand model.

    Attributes:
        rows_per_partition: Number of training rows per task. Does not affect the fitted model.
        trees_per_group: Number of trees stored per table.
        bins: Number of bins per numeric feature. Trees split on bin boundaries.
    """

    trees: int = 200
    max_depth: int = 12
    min_rows_per_leaf: int = 5
    seed: int = 42
    rows_per_partition: int = 500_000
    trees_per_group: int = 25
    bins: int = 32

    def __post_init__(self) -> None:
        for name, minimum in {
            "trees": 1,
            "max_depth": 0,
            "min_rows_per_leaf": 1,
            "bins": 2,
        }.items():
            if (value := getattr(self, name)) < minimum:
                raise ValueError(f"{name} must be at least {minimum}, not {value}")


@dataclass(frozen=True)
class PlanningSettings:
    """Settings that, together with the input tables, fully determine a run's outputs.

    Attributes:
        test_weeks: Number of most recent dates held out to measure forecast error.
        service_level: Target probability of avoiding a stockout during the lead time.
        min_stock: Minimum on-hand quantity accepted by cleaning; 0 includes out-of-stock items.
        strict: Fail on an out-of-range or rejected row instead of quarantining it.
        forest: Random forest settings, or ``None`` to use the four-week moving average.
        export_rows_per_file: Row limit for a single-file CSV export. Larger exports are split
            across files in row order.
    """

    test_weeks: int = TEST_WEEKS
    service_level: float = SERVICE_LEVEL
    min_stock: int = 1
    strict: bool = False
    forest: ForestSettings | None = ForestSettings()
    export_rows_per_file: int = 1_000_000

    def __post_init__(self) -> None:
        if self.test_weeks < 1:
            raise ValueError(f"test_weeks must be at least 1, not {self.test_weeks}")
        if not 0 < self.service_level < 1:
            raise ValueError(
                f"service_level must lie between 0 and 1, not {self.service_level}"
            )


WITH_FOREST = PlanningSettings()
WITH_MOVING_AVERAGE = PlanningSettings(forest=None)
