import pandas as pd
import pytest

from depotcast import cli, queries
from depotcast.domain import RISK_STATUSES


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(queries.discover_queries())


def test_csv_export_preserves_sort_order(odd_dir, tmp_path):
    assert (
        cli.main(["query", "dashboard_inventory_risk", odd_dir, "--csv", str(tmp_path)])
        == 0
    )
    saved = pd.concat(map(pd.read_csv, sorted(tmp_path.glob("*/*.csv"))))
    assert list(saved.risk_status) == sorted(saved.risk_status, key=RISK_STATUSES.index)


def test_stage_reports_missing_upstream_stages(odd_dir, tmp_path, capsys):
    assert cli.main(["run", odd_dir, str(tmp_path), "--stages", "evaluate"]) == 1
    assert "needs clean, forecast to finish first" in capsys.readouterr().err


def test_stages_run_individually_from_saved_outputs(odd_dir, tmp_path):
    command = [
        "run",
        odd_dir,
        str(tmp_path),
        "--moving-average",
        "--test-weeks",
        "3",
        "--stages",
    ]
    assert cli.main([*command, "clean"]) == 0
    assert cli.main([*command, "forecast"]) == 0
    assert (
        pd.read_parquet(
            tmp_path / "forecast/test_predictions"
        ).week_start_date.nunique()
        == 3
    )


def test_sql_requires_published_star_schema(tmp_path, capsys):
    assert cli.main(["sql", str(tmp_path), "--statement", "FROM dim_location"]) == 1
    assert "No star schema" in capsys.readouterr().err


def test_report_requires_completed_run(tmp_path, capsys):
    assert cli.main(["report", str(tmp_path)]) == 1
    assert "no finished planning run" in capsys.readouterr().err
