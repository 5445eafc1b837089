"""Tests that calibration broadcasts only per-cell factors between iterations."""

from depotcast.domain import DEMAND, EQUIPMENT
from depotcast.operators import schedule
from depotcast.sources.workspace import materialize
from tests.builders import clean, item, series
from tests.comparison import assert_rows


def test_iterations_do_not_broadcast_per_sku_data(spark, monkeypatch, capsys):
    rows = [
        row
        for level, sku in enumerate("ABC", start=1)
        for row in series([level], sku)
        + series([3 * level], sku, start=1, production_size="Large")
    ]
    plans = []

    def capture_plan_and_materialize(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(schedule, "materialize", capture_plan_and_materialize)
    tables = clean(spark, DEMAND, rows), clean(spark, EQUIPMENT, map(item, "ABC"))
    factors_df = schedule.calibrate_factors(*tables, iterations=2)
    assert_rows(
        factors_df.select("production_size", "factor"),
        [("Medium", 0.5), ("Large", 1.5)],
    )
    joins = [line for plan in plans[1:] for line in plan.splitlines() if "Join" in line]
    assert joins and not any("sku_id" in line for line in joins)
