import pytest

from depotcast.domain import CORRECTIONS, DEMAND, INVENTORY, STOCK_COUNTS, UNITS, WEEK
from depotcast.jobs import updates
from depotcast.operators import baselines
from depotcast.sources.workspace import OutputFolder
from tests.builders import (
    correction,
    week_timestamp,
    series,
    shelf_count,
    stock,
    week,
    write_inputs,
)
from tests.comparison import assert_matches_sql, assert_rows, count_written_rows


def test_merge_applies_latest_valid_correction(spark, tmp_path):
    corrections = [
        correction(2, "upsert", 0, 20, sku=" A"),
        correction(1, "delete", 0, None),
        correction(3, "upsert", 0, -1),
        correction(4, "delete", 1, None),
        correction(5, "Upsert", 2, 50),
        correction(6, "upsert", 9, 60),
        correction(7, "delete", 30, None),
        correction(8, "delete", 2, None, sku=None),
    ]
    data_dir = write_inputs(
        tmp_path, {DEMAND: series([1, 2, 3]), CORRECTIONS: corrections}
    )
    merged_df = updates.merge_demand_corrections(spark, data_dir, data_dir)
    assert_rows(
        merged_df.select(WEEK, UNITS, "origin"),
        [(week(0), 20, "updated"), (week(2), 3, "kept"), (week(9), 60, "inserted")],
    )
    assert_rows(
        spark.read.parquet(f"{data_dir}/quarantine/{CORRECTIONS}").select(
            "change_id", "reason"
        ),
        [(3, "out_of_range"), (5, "unknown_change_type"), (8, "null_key")],
    )


def test_baseline_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    updates.merge_demand_corrections(spark, odd_dir, output.root)
    assert not updates.refresh_baselines(spark, odd_dir, output.root).isEmpty()
    merged_df = updates.get_demand_table(output).read()
    assert len(merged_df.columns) == 13

    updates.merge_demand_corrections(spark, odd_dir, output.root)
    assert updates.refresh_baselines(spark, odd_dir, output.root).isEmpty()
    assert_rows(updates.get_demand_table(output).read(), merged_df.collect())
    rebuilt_df = baselines.with_baselines(merged_df).select(
        baselines.PREDICTION_COLUMNS
    )
    assert_rows(updates.get_baselines_table(output).read(), rebuilt_df.collect())


def test_late_arriving_corrections_do_not_overwrite_newer_changes(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path / "out"))
    batches = {
        "newer": [correction(3, "upsert", 0, 30), correction(4, "delete", 1, None)],
        "older": [correction(1, "delete", 0, None), correction(2, "upsert", 1, 20)],
    }
    for name, corrections in batches.items():
        input_dir = write_inputs(
            tmp_path / name, {DEMAND: series([1, 2]), CORRECTIONS: corrections}
        )
        merged_df = updates.merge_demand_corrections(spark, input_dir, output.root)
        updates.refresh_baselines(spark, input_dir, output.root)
    assert_rows(merged_df.select(WEEK, UNITS), [(week(0), 30)])
    assert_rows(
        updates.get_baselines_table(output).read().select(WEEK, UNITS), [(week(0), 30)]
    )


def test_late_arriving_stock_count_does_not_overwrite_newer_count(spark, tmp_path):
    batches = {
        "first": [
            shelf_count(1, week_timestamp(2), 7),
            shelf_count(2, week_timestamp(2), 0),
        ],
        "second": [shelf_count(3, week_timestamp(1), 9), shelf_count(4, None, 9)],
    }
    for name, counts in batches.items():
        tables = {INVENTORY: [stock(5), stock(6, "B")], STOCK_COUNTS: counts}
        input_dir = write_inputs(tmp_path / name, tables)
        result_df = updates.upsert_stock_counts(spark, input_dir, str(tmp_path / "out"))
        assert_rows(
            result_df,
            [("A", "X", 0, week_timestamp(2), "updated"), ("B", "X", 6, None, "kept")],
        )
        assert count_written_rows(tmp_path / "out/current") == 3
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine" / STOCK_COUNTS))
    assert_rows(quarantine_df.select("count_id", "reason"), [(4, "no_time")])


@pytest.mark.parametrize("name", ["merge_demand_corrections", "upsert_stock_counts"])
def test_rerun_preserves_origin_values(spark, odd_dir, tmp_path, name):
    for _ in range(2):
        assert_matches_sql(
            getattr(updates, name)(spark, odd_dir, str(tmp_path)), name, odd_dir
        )


def test_merge_writes_one_row_per_correction_and_tracks_origin_across_deletes(
    spark, tmp_path
):
    corrections = [correction(1, "delete", 0, None), correction(2, "upsert", 50, 1)]
    for run_number, change in enumerate(
        [*corrections, correction(3, "upsert", 0, 1)], start=1
    ):
        tables = {DEMAND: series([1] * 20), CORRECTIONS: [change]}
        input_dir = write_inputs(tmp_path / str(run_number), tables)
        merged_df = updates.merge_demand_corrections(spark, input_dir, str(tmp_path))
        assert count_written_rows(tmp_path / "current" / DEMAND) == 20 + run_number
    changed_df = merged_df.filter("origin != 'kept'").select(WEEK, "origin")
    assert_rows(changed_df, [(week(0), "updated"), (week(50), "inserted")])
