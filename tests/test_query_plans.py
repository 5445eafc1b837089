"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from depotcast import queries
from depotcast.domain import DEMAND, EQUIPMENT
from depotcast.operators.cleaning import CLEANERS
from tests.builders import demand, item, raw, series, write_inputs


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name, input_dir=sample_dir):
        queries.discover_queries()[name](spark, input_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan):
    """Return the physical plan's operator names, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["avg_forecast_demand"])
def test_cleaning_and_series_transforms_share_one_shuffle_and_sort(plan_of, name):
    operators = get_operator_names(plan_of(name))
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


@pytest.mark.usefixtures("many_partitions")
def test_large_catalog_join_does_not_reshuffle_panel(plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plan_of("demand_with_category")
    )
    assert sum("units_requested" in columns for columns in shuffle_inputs) == 1


def test_unused_columns_are_pruned(plan_of):
    plan = plan_of("top_skus")
    assert "season" not in plan and "supplier" not in plan
    assert "note" not in plan_of("dense_panel")


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("recent_demand_cover", "week_start_date"),
        ("upcoming_shortage", "week_start_date"),
        ("dense_panel", "requested_at"),
        ("top_outliers", "units_requested"),
    ],
)
def test_range_filters_are_pushed_down(plan_of, name, column):
    assert re.search(
        rf"PushedFilters: .*GreaterThan(OrEqual)?\({column},", plan_of(name)
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    ["dashboard_inventory_risk", "dense_panel", "panel_gaps", "scheduled_demand"],
)
def test_no_forced_broadcast_cartesian_product_or_python_udf(plan_of, name):
    forbidden_pattern = re.compile("Broadcast|Cartesian|Python|Pandas")
    assert not list(filter(forbidden_pattern.search, get_operator_names(plan_of(name))))


@pytest.fixture(scope="module")
def hot_sku_dir(tmp_path_factory):
    panel = [row for n in range(300) for row in series(range(n, n + 20), str(n))]
    panel += [row for n in range(300) for row in series(range(n, n + 20), "0", f"L{n}")]
    tables = {DEMAND: panel, EQUIPMENT: [item(str(n)) for n in range(300)]}
    return write_inputs(tmp_path_factory.mktemp("hot"), tables)


@pytest.fixture
def splits_skew(configure, many_partitions, capsys):
    """Return a check for AQE skew join splitting, with thresholds lowered for small tables."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )

    def uses_skew_join(df):
        df.collect()
        df.explain()
        return "skew=true" in capsys.readouterr().out

    return uses_skew_join


@pytest.mark.parametrize("name", ["weekly_trend"])
def test_join_on_hot_sku_splits_skewed_partition(spark, hot_sku_dir, splits_skew, name):
    assert splits_skew(queries.discover_queries()[name](spark, hot_sku_dir))


def test_quarantining_hot_key_duplicates_splits_skewed_partition(spark, splits_skew):
    rows = [demand(0, 1, str(n)) for n in range(5_000)] + [demand(0, 1)] * 5_000
    assert splits_skew(CLEANERS[DEMAND].screen(raw(spark, DEMAND, rows)))
