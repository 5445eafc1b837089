"""Streaming jobs that maintain the clean demand table and next week's baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from depotcast import schemas
from depotcast.domain import DEMAND, LINE_NO, PANEL_KEY, SERIES_KEY, UNITS, WEEK
from depotcast.operators import baselines
from depotcast.operators.cleaning import (
    CLEANERS,
    OUT_OF_RANGE,
    normalize,
    get_rejected_rows,
)
from depotcast.sources.tables import read_table_stream
from depotcast.sources.versioned import (
    VersionedTable,
    partition_by_month,
    bucket_by_series,
)
from depotcast.sources.workspace import OutputFolder, materialize
from depotcast.streaming.feed_job import FeedJob

_CLEANER = CLEANERS[DEMAND]


class _DeduplicationJob(FeedJob):
    """Deduplicates across batches, keeping the row with the lowest ``line_no`` for each key.

    Out-of-range rows are stored too, so that their later duplicates are still rejected.
    """

    def __init__(self, output: OutputFolder) -> None:
        super().__init__(output)
        self.first_rows = VersionedTable(
            output.child("first_rows"),
            schemas.INPUTS[DEMAND],
            partition_by_month(WEEK),
            PANEL_KEY,
        )

    def contest(self, batch_df: DataFrame) -> DataFrame:
        """Validate the batch together with the stored rows that share its keys."""
        keys_df = normalize(batch_df.select(PANEL_KEY)).dropna()
        existing_df = materialize(
            self.first_rows.matching(keys_df, self.first_rows.slices_of(batch_df))
        )
        combined_df = existing_df.withColumn(
            "set_aside_before", ~_CLEANER.in_range()
        ).unionByName(batch_df.withColumn("set_aside_before", lit(False)))
        return materialize(_CLEANER.screen(combined_df))

    def settle(self, validated_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the row with the lowest ``line_no`` so far for each batch key."""
        is_first = col("reason").isNull() | (col("reason") == OUT_OF_RANGE)
        deduplicated_df = validated_df.filter(is_first).select(self.first_rows.columns)
        self.first_rows.upsert(deduplicated_df, batch_id=batch_id)
        return deduplicated_df


class CleanDemandJob(_DeduplicationJob):
    """Maintains the clean demand table, accepting late rows and keeping the lowest ``line_no``."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine rejected rows before the upsert, so a replay rejects the same rows."""
        if self.first_rows.has_batch(batch_id):
            return
        validated_df = self.contest(batch_df)
        rejected_df = (
            get_rejected_rows(validated_df)
            .filter(~col("set_aside_before"))
            .drop("set_aside_before")
        )
        self.set_aside(rejected_df, batch_id)
        self.settle(validated_df, batch_id)

    def result(self) -> DataFrame:
        return _CLEANER.accept(self.first_rows.read()).select(
            *schemas.DEMAND.names, LINE_NO
        )


class NextWeekBaselinesJob(_DeduplicationJob):
    """Maintains each series' forecasts for the week after its latest row.

    The latest four rows are stored with the forecasts, which is enough for incremental updates.
    History is read only for series where one of those four is superseded by an out-of-range row
    with a lower ``line_no``.
    """

    def __init__(self, output: OutputFolder) -> None:
        super().__init__(output)
        self.forecasts = VersionedTable(
            output.child("forecasts"),
            schemas.NEXT_WEEK_BASELINES,
            bucket_by_series(),
            SERIES_KEY,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the deduplicated rows and their forecasts. Both writes are idempotent."""
        deduplicated_df = self.settle(self.contest(batch_df), batch_id)
        affected_keys_df = materialize(deduplicated_df.select(SERIES_KEY).distinct())
        recent_df = baselines.collect_recent_history(
            self._candidates(deduplicated_df, affected_keys_df)
        )
        baselines_df = baselines.with_next_lags(recent_df).withColumns(
            baselines.build_baseline_columns()
            | {"rolling_4wk_std": baselines.rolling_stddev()}
        )
        forecasts_df = materialize(baselines_df.select(self.forecasts.columns))
        self.forecasts.upsert(
            forecasts_df,
            affected_keys_df.join(forecasts_df, SERIES_KEY, "left_anti"),
            batch_id,
        )

    def _candidates(
        self, deduplicated_df: DataFrame, affected_keys_df: DataFrame
    ) -> DataFrame:
        """Return clean rows for the affected series, including the latest four of each."""
        columns = [*PANEL_KEY, UNITS]
        existing_df = self.forecasts.matching(affected_keys_df).select(
            *SERIES_KEY, inline("latest")
        )
        candidates_df = existing_df.join(
            deduplicated_df, PANEL_KEY, "left_anti"
        ).unionByName(_CLEANER.accept(deduplicated_df).select(columns))
        invalidated_df = existing_df.join(
            deduplicated_df.filter(~_CLEANER.in_range()), PANEL_KEY, "left_semi"
        )
        reload_keys_df = materialize(invalidated_df.select(SERIES_KEY))
        if reload_keys_df.isEmpty():
            return candidates_df
        history_df = _CLEANER.accept(self.first_rows.matching(reload_keys_df)).select(
            columns
        )
        return candidates_df.join(reload_keys_df, SERIES_KEY, "left_anti").unionByName(
            history_df
        )

    def result(self) -> DataFrame:
        return self.forecasts.read().drop("latest")


def stream_clean_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all available demand files into the clean demand table."""
    job = CleanDemandJob(OutputFolder(spark, output_dir).child("streams/clean_demand"))
    return job.catch_up(read_table_stream(spark, input_dir, DEMAND))


def stream_next_week_baselines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each series' next naive and moving-average forecasts from available demand files."""
    job = NextWeekBaselinesJob(
        OutputFolder(spark, output_dir).child("streams/next_week_baselines")
    )
    return job.catch_up(read_table_stream(spark, input_dir, DEMAND))
