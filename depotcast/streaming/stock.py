"""Streaming job that updates stockout risk as stock counts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from depotcast import schemas
from depotcast.domain import CRITICAL, SERIES_KEY, STOCK, STOCK_COUNTS
from depotcast.operators import policy, updates
from depotcast.plans.data import PlanningData
from depotcast.sources.tables import read_table_stream
from depotcast.sources.versioned import (
    VersionedTable,
    partition_by_month,
    bucket_by_series,
)
from depotcast.sources.workspace import OutputFolder, materialize
from depotcast.streaming.feed_job import IdempotentAggregationJob


class StockRiskJob(IdempotentAggregationJob):
    """Maintains the latest stock count and risk status of each series with a recommendation.

    Risk is classified against the series' published safety stock and reorder point.
    """

    def __init__(self, output: OutputFolder, recommendations_df: DataFrame) -> None:
        ledger = VersionedTable(
            output.child("seen"), schemas.SEEN_COUNTS, partition_by_month("counted_at")
        )
        status_table = VersionedTable(
            output.child("status"), schemas.STOCK_RISK, bucket_by_series(), SERIES_KEY
        )
        super().__init__(output, ledger, status_table)
        planned_status = col("risk_status").alias("planned_status")
        self._levels = materialize(
            recommendations_df.select(
                *SERIES_KEY, "safety_stock", "reorder_point", planned_status
            )
        )

    def screen(self, batch_df: DataFrame) -> DataFrame:
        unmatched_reason = when(col("planned_status").isNull(), "no_recommendation")
        counts_df = updates.validate_stock_counts(batch_df).join(
            self._levels, SERIES_KEY, "left"
        )
        return counts_df.withColumn("reason", coalesce("reason", unmatched_reason))

    def summarize(self, messages_df: DataFrame) -> DataFrame:
        status = policy.risk_status()
        risk_columns = {
            "risk_status": status,
            "critical_counts": (status == CRITICAL).cast("long"),
        }
        return messages_df.withColumns(risk_columns).select(schemas.STOCK_RISK.names)

    def combine(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(*SERIES_KEY).agg(
            *updates.latest_count_aggregates(STOCK, "risk_status", "planned_status"),
            F.sum("critical_counts").alias("critical_counts"),
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("count_id")


def stream_stock_risk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the available stock counts against the moving-average plan's reorder points."""
    output = OutputFolder(spark, output_dir).child("streams/stock_risk")
    job = StockRiskJob(output, PlanningData(spark, input_dir).recommendations)
    return job.catch_up(read_table_stream(spark, input_dir, STOCK_COUNTS))
