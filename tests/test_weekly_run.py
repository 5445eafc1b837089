from dataclasses import replace
from threading import Event

import pandas as pd
import pytest

from depotcast.domain import DEMAND, EQUIPMENT, INVENTORY, LOCATIONS
from depotcast.jobs.run import STAGES, Run
from depotcast.settings import WITH_MOVING_AVERAGE, ForestSettings, PlanningSettings
from tests.builders import append_input_file, series, write_inputs

FOREST_SETTINGS = PlanningSettings(forest=ForestSettings(trees=2, max_depth=4))


def read_export(output_dir, name, subdir="exports"):
    (csv_path,) = (output_dir / subdir / name).glob("*.csv")
    return pd.read_csv(csv_path, keep_default_na=False)


def enforce_call_order(monkeypatch, blocked, trigger):
    """Patch `blocked` to wait until `trigger` is called; each is an (object, attribute name) pair."""
    triggered = Event()
    blocked_fn = getattr(*blocked)
    trigger_fn = getattr(*trigger)

    def wait_then_call(*args):
        assert triggered.wait(60), f"{trigger[1]} waits for {blocked[1]}"
        return blocked_fn(*args)

    monkeypatch.setattr(*blocked, wait_then_call)
    monkeypatch.setattr(*trigger, lambda *args: triggered.set() or trigger_fn(*args))


def test_finished_stages_are_invalidated_when_dependencies_change(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", {DEMAND: series([1])})

    def create_run(**overrides):
        return Run(
            spark, input_dir, str(tmp_path), replace(WITH_MOVING_AVERAGE, **overrides)
        )

    def get_finished_stages(run):
        return [stage for stage in STAGES if run.has_finished(stage)]

    run = create_run()
    for stage in STAGES:
        with run.stage(stage):
            assert not run.has_finished(stage)
    assert get_finished_stages(create_run()) == list(STAGES)
    assert get_finished_stages(create_run(service_level=0.9)) == [
        "validate",
        "clean",
        "forecast",
        "evaluate",
    ]
    assert get_finished_stages(create_run(test_weeks=4)) == ["validate", "clean"]

    with run.stage("validate"):
        assert get_finished_stages(run) == list(STAGES[1:])
    with run.stage("forecast"):
        assert get_finished_stages(run) == ["validate", "clean"]
    append_input_file(tmp_path / "in", DEMAND, series([2]))
    assert get_finished_stages(create_run()) == []
