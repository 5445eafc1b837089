"""Incremental updates to stored tables.

Each table gets an initial load from the raw input and is then updated incrementally. Updates are
atomic: after a failure at any point, a table contains either its old or its new version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from depotcast import schemas
from depotcast.domain import (
    CORRECTIONS,
    DEMAND,
    INVENTORY,
    PANEL_KEY,
    SERIES_KEY,
    STOCK_COUNTS,
    WEEK,
)
from depotcast.jobs.run import Run, open_run
from depotcast.operators import baselines, updates
from depotcast.operators.cleaning import get_rejected_rows, get_valid_rows
from depotcast.settings import WITH_MOVING_AVERAGE
from depotcast.sources.versioned import (
    VersionedTable,
    partition_by_month,
    bucket_by_series,
)
from depotcast.sources.workspace import OutputFolder, materialize

_BASELINES = "baseline_forecasts"


def get_demand_table(output: OutputFolder) -> VersionedTable:
    """Return the table of cleaned demand with all corrections applied so far."""
    folder = output.child(f"current/{DEMAND}")
    return VersionedTable(
        folder, schemas.CLEAN_DEMAND, partition_by_month(WEEK), PANEL_KEY
    )


def get_baselines_table(output: OutputFolder) -> VersionedTable:
    """Return the table of baseline forecasts computed from corrected demand."""
    folder = output.child(f"current/{_BASELINES}")
    return VersionedTable(
        folder, schemas.BASELINE_PREDICTIONS, partition_by_month(WEEK), PANEL_KEY
    )


def get_inventory_table(output: OutputFolder) -> VersionedTable:
    """Return the table of each series' on-hand stock and the stock count it came from."""
    folder = output.child(f"current/{INVENTORY}")
    return VersionedTable(
        folder, schemas.COUNTED_INVENTORY, bucket_by_series(), SERIES_KEY
    )


def _get_changelog_table(output: OutputFolder, name: str) -> VersionedTable:
    """Return the changelog table, which holds the latest change for each key.

    It prevents a late-arriving change from overwriting a newer one.
    """
    folder = output.child(f"current/{name}_changes")
    return VersionedTable(folder, schemas.APPLIED_CORRECTIONS, year(WEEK), PANEL_KEY)


def _get_latest_changes(run: Run, name: str, table: VersionedTable) -> DataFrame:
    """Return the latest change across all batches for each key in the incoming corrections.

    Also quarantines invalid corrections and updates the changelog.
    """
    validated_df = updates.validate_corrections(run.data.raw(CORRECTIONS))
    run.output.save(f"quarantine/{CORRECTIONS}", get_rejected_rows(validated_df))
    incoming_df = get_valid_rows(validated_df)
    changelog = _get_changelog_table(run.output, name)
    keys_df = incoming_df.select(PANEL_KEY)
    existing_df = table.matching(keys_df, table.slices_of(keys_df))
    changes_df = materialize(
        updates.get_latest_changes(
            incoming_df, changelog.matching(keys_df), existing_df
        )
    )
    changelog.upsert(changes_df)
    return changes_df


def correct_demand(run: Run) -> DataFrame:
    """Merge incoming corrections into the run's demand table and return the updated table."""
    table = get_demand_table(run.output)
    if not table.exists():
        table.replace(run.data.demand)
    changes_df = _get_latest_changes(run, DEMAND, table)
    table.upsert(
        updates.get_upserted_rows(changes_df), updates.get_deleted_keys(changes_df)
    )
    return table.read()


def count_stock(run: Run) -> DataFrame:
    """Upsert incoming stock counts into the run's inventory table and return the updated table."""
    table = get_inventory_table(run.output)
    if not table.exists():
        table.replace(updates.init_stock_state(run.data.inventory))
    validated_df = updates.validate_stock_counts(run.data.raw(STOCK_COUNTS))
    run.output.save(f"quarantine/{STOCK_COUNTS}", get_rejected_rows(validated_df))
    counts_df = get_valid_rows(validated_df)
    existing_df = table.matching(counts_df.select(SERIES_KEY))
    table.upsert(
        updates.apply_stock_counts(existing_df, counts_df)
        .select(table.columns)
        .subtract(existing_df)
    )
    return table.read()


def merge_demand_corrections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply upserts and deletes to the demand table and return it with each row's origin."""
    with open_run(spark, input_dir, output_dir, WITH_MOVING_AVERAGE) as run:
        merged_df = correct_demand(run).select(schemas.DEMAND.names)
        return updates.with_origin(
            merged_df, _get_changelog_table(run.output, DEMAND).read()
        )


def refresh_baselines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored baselines for corrected series only and return the changed rows."""
    with open_run(spark, input_dir, output_dir, WITH_MOVING_AVERAGE) as run:
        table = get_baselines_table(run.output)
        if not table.exists():
            table.replace(
                baselines.with_baselines(run.data.demand).select(table.columns)
            )
        changes_df = _get_latest_changes(run, _BASELINES, table)
        affected_series_df = materialize(table.matching(changes_df.select(SERIES_KEY)))
        diff_df = run.output.save(
            "reports/baseline_changes",
            baselines.baseline_changes(affected_series_df, changes_df),
        )
        is_removed = col("change_kind") == "removed"
        table.upsert(
            diff_df.filter(~is_removed).drop("change_kind"), diff_df.filter(is_removed)
        )
        return diff_df


def upsert_stock_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each series' latest stock count and return the snapshot with each row's origin."""
    with open_run(spark, input_dir, output_dir, WITH_MOVING_AVERAGE) as run:
        return updates.with_stock_origin(count_stock(run))
