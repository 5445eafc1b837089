"""Rows per task stay bounded even when the session is configured with few shuffle partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from depotcast.domain import DEMAND, RAW_KEYS
from depotcast.operators import skew
from depotcast.plans import quality
from depotcast.plans.data import PlanningData
from tests.builders import demand, series, write_inputs


@pytest.fixture
def panel_dir(spark, monkeypatch, configure, tmp_path):
    """Write 20,000 keys with two rows each and set a target of 2,000 rows per task."""
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 2_000, raising=False)
    configure({"spark.sql.shuffle.partitions": "2"})
    rows = [row for sku in range(4_000) for row in series([1] * 5, str(sku))]
    tables = dict.fromkeys(RAW_KEYS, []) | {DEMAND: rows * 2}
    return write_inputs(tmp_path, tables)


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_duplicate_key_detection_bounds_task_size(spark, panel_dir):
    partition_sizes = count_rows_per_partition(quality.duplicate_keys(spark, panel_dir))
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1_500


def test_duplicate_count_bounds_task_size(spark, panel_dir, capsys):
    counts_df = quality.duplicate_count(spark, panel_dir)
    assert (DEMAND, 20_000, 20_000) in map(tuple, counts_df.collect())
    counts_df.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_duplicate_checks_bound_task_size_with_hot_key(
    spark, monkeypatch, configure, tmp_path
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 2_000)
    configure({"spark.sql.shuffle.partitions": "2"})
    rows = [row for sku in range(4_000) for row in series([1] * 5, str(sku))] * 2
    rows += [demand(0, number % 5_000 or None, sku=None) for number in range(20_000)]
    input_dir = write_inputs(tmp_path, dict.fromkeys(RAW_KEYS, []) | {DEMAND: rows})
    counts = quality.duplicate_count(spark, input_dir).collect()
    assert (DEMAND, 20_000 + 19_999, 20_000 + 15_000) in map(tuple, counts)
    partition_sizes = count_rows_per_partition(quality.duplicate_keys(spark, input_dir))
    assert sum(partition_sizes) == 20_001 and max(partition_sizes) < 1_500


def test_demand_validation_bounds_task_size(spark, panel_dir):
    data = PlanningData(spark, panel_dir)
    partition_sizes = count_rows_per_partition(
        data.cleaners[DEMAND].screen(data.raw(DEMAND))
    )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 3_000
