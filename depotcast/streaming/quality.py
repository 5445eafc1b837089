"""Streaming data quality metrics for the raw demand feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
)

from depotcast import schemas
from depotcast.domain import (
    DEMAND,
    EQUIPMENT,
    LINE_NO,
    LOCATION,
    LOCATIONS,
    SERIES_KEY,
    SKU,
    UNITS,
    WEEK,
)
from depotcast.functions.conditions import all_present
from depotcast.operators.quality import has_unexplained_null
from depotcast.sources.tables import read_table_stream, read_table
from depotcast.sources.versioned import VersionedTable
from depotcast.sources.workspace import OutputFolder, materialize
from depotcast.streaming.feed_job import FeedJob

_MAX_BROADCAST_IDS = 500_000
_NUM_SALT_BUCKETS = 16


class _KnownIds:
    """Snapshot of a dimension table's ids, taken when the stream starts."""

    def __init__(self, dimension: DataFrame, id_column: str) -> None:
        self._column = id_column
        self._ids = materialize(dimension.select(id_column).distinct())
        self._is_small = self._ids.count() <= _MAX_BROADCAST_IDS

    def flag_orphans(self, df: DataFrame) -> DataFrame:
        """Set ``is_orphan`` for non-null ids missing from the dimension, keeping existing flags.

        Spark does not split skewed joins in a stateful stream, so a dimension that is too large to
        broadcast is replicated and salted to spread each hot key over several partitions.
        """
        lookup_df = self._ids.withColumn("known", lit(True))
        if self._is_small:
            joined_df = df.join(broadcast(lookup_df), self._column, "left")
        else:
            replicated_df = lookup_df.withColumn(
                "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
            )
            salted_df = df.withColumn("salt", pmod(F.hash(LINE_NO), _NUM_SALT_BUCKETS))
            joined_df = salted_df.join(
                replicated_df.hint("merge"), [self._column, "salt"], "left"
            )
        is_unmatched = col(self._column).isNotNull() & col("known").isNull()
        return joined_df.withColumn(
            "is_orphan", col("is_orphan") | is_unmatched
        ).select(df.columns)


class QualityMonitorJob(FeedJob):
    """Counts failed checks per week in a streaming aggregation with one state row per date."""

    output_mode = "complete"

    def __init__(
        self, output: OutputFolder, equipment: DataFrame, locations: DataFrame
    ) -> None:
        super().__init__(output)
        self.counts = VersionedTable(
            output.child("counts"), schemas.WEEKLY_FAULTS, lit(0)
        )
        self._dimensions = [_KnownIds(equipment, SKU), _KnownIds(locations, LOCATION)]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        flagged_df = stream_df.withColumn("is_orphan", lit(False))
        for dimension in self._dimensions:
            flagged_df = dimension.flag_orphans(flagged_df)
        failure_conditions = {
            "null_id_rows": ~all_present(SERIES_KEY),
            "null_units_rows": col(UNITS).isNull(),
            "negative_rows": (col(UNITS) < 0) | (col("production_count") < 0),
            "unexplained_rows": has_unexplained_null(),
            "orphan_rows": col("is_orphan"),
        }
        counts = (
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        )
        return flagged_df.groupBy(WEEK).agg(count("*").alias("row_count"), *counts)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Overwrite the counts table. Each batch holds all counts, so replays are idempotent."""
        self.counts.replace(batch_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def stream_quality_monitor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count data quality issues per week in the available raw demand files."""
    job = QualityMonitorJob(
        OutputFolder(spark, output_dir).child("streams/quality_monitor"),
        read_table(spark, input_dir, EQUIPMENT),
        read_table(spark, input_dir, LOCATIONS),
    )
    return job.catch_up(read_table_stream(spark, input_dir, DEMAND))
