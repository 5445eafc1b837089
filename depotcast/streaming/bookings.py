"""Streaming booking aggregations that deduplicate events and exclude late or invalid bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from depotcast import schemas
from depotcast.domain import CATEGORY, PANEL_KEY, REQUESTS, UNITS, WEEK
from depotcast.functions.conditions import first_match
from depotcast.operators import bookings, catalog
from depotcast.plans.data import PlanningData
from depotcast.sources.tables import read_table_stream
from depotcast.sources.versioned import VersionedTable, partition_by_month
from depotcast.sources.workspace import OutputFolder, materialize
from depotcast.streaming.feed_job import IdempotentAggregationJob


class _BookingJob(IdempotentAggregationJob):
    def __init__(self, output: OutputFolder, totals: VersionedTable) -> None:
        seen_requests = VersionedTable(
            output.child("seen"), schemas.SEEN_REQUESTS, partition_by_month(WEEK)
        )
        super().__init__(output, seen_requests, totals)

    def screen(self, batch_df: DataFrame) -> DataFrame:
        rejection_reason = first_match(
            {"invalid": ~bookings.is_valid(), "late": bookings.is_late()}
        )
        # Notes are long, so keep them only for rejected bookings that need investigation.
        note = when(rejection_reason.isNotNull(), col("note"))
        return bookings.prepare_requests(batch_df).withColumns(
            {"reason": rejection_reason, "note": note}
        )


class WeeklyDemandJob(_BookingJob):
    """Maintains booking counts and unit totals per series and week."""

    def __init__(self, output: OutputFolder) -> None:
        folder = output.child("totals")
        totals = VersionedTable(
            folder, schemas.WEEKLY_BOOKINGS, partition_by_month(WEEK), PANEL_KEY
        )
        super().__init__(output, totals)

    def summarize(self, events: DataFrame) -> DataFrame:
        return bookings.aggregate_weekly_totals(events)

    def combine(self, totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("request_count", UNITS))
        return totals.groupBy(*PANEL_KEY).agg(*sums)

    def result(self) -> DataFrame:
        return self.totals.read()


class RollingDemandJob(_BookingJob):
    """Maintains booking totals per category over four-week sliding windows starting each Monday."""

    def __init__(self, output: OutputFolder, equipment: DataFrame) -> None:
        partition_expr = partition_by_month("period_start")
        key = [CATEGORY, "period_start"]
        super().__init__(
            output,
            VersionedTable(
                output.child("totals"), schemas.PERIOD_BOOKINGS, partition_expr, key
            ),
        )
        self._categories = materialize(catalog.categories(equipment))

    def summarize(self, events: DataFrame) -> DataFrame:
        return bookings.aggregate_period_totals(events, self._categories)

    def combine(self, totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("request_count", "total_units"))
        return totals.groupBy(CATEGORY, "period_start").agg(*sums)

    def result(self) -> DataFrame:
        avg_weekly_demand = col("total_units") / bookings.PERIOD_WEEKS
        return self.totals.read().withColumn("avg_weekly_demand", avg_weekly_demand)


def stream_weekly_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all available bookings into weekly demand per series."""
    job = WeeklyDemandJob(
        OutputFolder(spark, output_dir).child("streams/weekly_demand")
    )
    return job.catch_up(read_table_stream(spark, input_dir, REQUESTS))


def stream_rolling_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all available bookings by category and four-week sliding window."""
    output = OutputFolder(spark, output_dir).child("streams/rolling_demand")
    job = RollingDemandJob(output, PlanningData(spark, input_dir).equipment)
    return job.catch_up(read_table_stream(spark, input_dir, REQUESTS))
