"""Run context shared by the planning stages: inputs, settings, output folder and progress."""

import hashlib
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from depotcast.domain import RANDOM_FOREST, MOVING_AVERAGE
from depotcast.plans.data import PlanningData
from depotcast.settings import PlanningSettings
from depotcast.sources.journal import Journal
from depotcast.sources.processed import get_progress_journal
from depotcast.sources.workspace import (
    OutputFolder,
    get_application_folder,
    scratch_scope,
    get_shared_folder,
)

log = logging.getLogger(__name__)

# Stages in execution order. Each setting is listed under the first stage that depends on it.
_STAGE_SETTINGS = {
    "validate": (),
    "clean": ("min_stock", "strict"),
    "forecast": ("test_weeks", "forest"),
    "evaluate": (),
    "plan": ("service_level",),
    "load": (),
    "export": ("export_rows_per_file",),
}
STAGES = tuple(_STAGE_SETTINGS)


def stages_before(stage: str) -> tuple[str, ...]:
    """Return the stages that precede `stage`."""
    return STAGES[: STAGES.index(stage)]


def get_prerequisites(stage: str) -> tuple[str, ...]:
    """Return the upstream stages that `stage` depends on, excluding report-only validation."""
    return tuple(name for name in stages_before(stage) if name != "validate")


class Run:
    """A pipeline run against one output folder, with a journal of its completed stages."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        settings: PlanningSettings,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.data = PlanningData(spark, input_dir, settings)
        self.output = OutputFolder(spark, output_dir)
        self._progress = get_progress_journal(self.output)
        self._has_application_folder = output_dir is None or bool(
            get_shared_folder(spark)
        )

    @property
    def forecast(self) -> str:
        """The forecast column that this run uses for inventory planning."""
        return RANDOM_FOREST if self.settings.forest else MOVING_AVERAGE

    def fingerprint(self, stage: str) -> str:
        """Hash the input file signature and the settings that the stage's outputs depend on."""
        setting_names = [
            name
            for dep in (*get_prerequisites(stage), stage)
            for name in _STAGE_SETTINGS[dep]
        ]
        hash_inputs = (
            self.data.signature,
            [getattr(self.settings, name) for name in setting_names],
        )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    def has_finished(self, stage: str) -> bool:
        """Check whether the stage completed in this folder with the current inputs and settings."""
        return (self._progress.latest() or {}).get(stage) == self.fingerprint(stage)

    @contextmanager
    def stage(self, stage: str) -> Iterator[None]:
        """Invalidate the stage and its dependents, then mark it complete if the block succeeds.

        Intermediate tables created in the block are deleted on exit.
        """
        unaffected_stages = {
            name: fingerprint
            for name, fingerprint in (self._progress.latest() or {}).items()
            if name != stage and stage not in get_prerequisites(name)
        }
        fingerprint = self.fingerprint(stage)
        self._progress.append(unaffected_stages)
        log.info("Stage %s started in %s", stage, self.output.root)
        with scratch_scope(self.spark, self.output.root):
            yield
        self._progress.append(unaffected_stages | {stage: fingerprint})

    def offer(self, stage: str) -> None:
        """Register a completed stage for reuse by this application's jobs with no output folder."""
        if self._has_application_folder:
            self._offers(stage).append({"folder": self.output.root})

    def offered(self, stage: str) -> "Run | None":
        """Return the latest run registered for this stage and fingerprint, if still valid."""
        if latest_entry := self._offers(stage).latest():
            previous_run = Run(
                self.spark, self.data.input_dir, latest_entry["folder"], self.settings
            )
            if previous_run.has_finished(stage):
                return previous_run
        return None

    def _offers(self, stage: str) -> Journal:
        folder = f"{get_application_folder(self.spark)}/finished/{stage}-{self.fingerprint(stage)}"
        return Journal(self.spark, folder)


@contextmanager
def open_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    settings: PlanningSettings,
) -> Iterator[Run]:
    """Yield a run for one job. On exit, delete its intermediate data and keep its outputs."""
    with scratch_scope(spark, output_dir):
        yield Run(spark, input_dir, output_dir, settings)
