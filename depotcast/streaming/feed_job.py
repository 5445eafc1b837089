"""Base classes for streaming jobs: checkpointing, quarantine and exactly-once aggregation."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from depotcast.operators.cleaning import get_rejected_rows, get_valid_rows
from depotcast.session import run_concurrently
from depotcast.sources.versioned import VersionedTable
from depotcast.sources.workspace import OutputFolder, materialize, scratch_scope


class FeedJob(ABC):
    """Incrementally updates a stored table from a streaming source.

    The checkpoint, tables and quarantine share one folder, and a job restarted on that folder
    resumes from the checkpoint. Results are independent of arrival order and batch boundaries,
    so no job uses a watermark, which would drop late rows.
    """

    output_mode = "append"

    def __init__(self, output: OutputFolder) -> None:
        self.spark = output.spark
        self.output = output

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as the batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Poll for new files every `interval`; if omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.output.path("checkpoint"))
            .foreachBatch(self._apply_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark, self.output.root):
            self.apply(batch_df, batch_id)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def set_aside(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Write rows to their batch's quarantine partition, so a replay overwrites them."""
        self.output.save(f"quarantine/batch_id={batch_id}", rejected_df)


class IdempotentAggregationJob(FeedJob):
    """Maintains aggregates over messages that may be redelivered at any time.

    Processed ids are kept in a ledger table rather than in executor state, which could never be
    evicted. Duplicates share a timestamp, so a batch reads only the monthly partitions its messages
    fall in, and duplicates within the batch are combined before the shuffle.
    """

    def __init__(
        self, output: OutputFolder, ledger: VersionedTable, totals: VersionedTable
    ) -> None:
        super().__init__(output)
        self.ledger = ledger
        self.totals = totals

    @abstractmethod
    def screen(self, batch_df: DataFrame) -> DataFrame:
        """Add a rejection ``reason`` column, which is null for valid messages."""

    @abstractmethod
    def summarize(self, messages_df: DataFrame) -> DataFrame:
        """Convert new messages to increments with the schema of the totals table."""

    @abstractmethod
    def combine(self, totals: DataFrame) -> DataFrame:
        """Merge the existing and new totals for each key."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the totals before the ledger, so a replay treats the same messages as new."""
        if self.ledger.has_batch(batch_id):
            return
        validated_df = self.screen(batch_df)
        new_messages_df, _ = run_concurrently(
            self.spark,
            [
                lambda: self._unseen(get_valid_rows(validated_df)),
                lambda: self.set_aside(get_rejected_rows(validated_df), batch_id),
            ],
        )
        if not self.totals.has_batch(batch_id):
            increments_df = materialize(self.summarize(new_messages_df))
            keys_df = increments_df.select(self.totals.key)
            existing_df = self.totals.matching(keys_df, self.totals.slices_of(keys_df))
            self.totals.upsert(
                self.combine(existing_df.unionByName(increments_df)), batch_id=batch_id
            )
        self.ledger.append(new_messages_df.select(self.ledger.columns), batch_id)

    def _unseen(self, messages_df: DataFrame) -> DataFrame:
        """Return the distinct messages that are not yet in the ledger.

        The ledger is first filtered to the batch's ids, so a small batch does not shuffle it.
        """
        id_columns = self.ledger.columns
        ledger_df = self.ledger.read(self.ledger.slices_of(messages_df))
        seen_df = ledger_df.join(
            messages_df.select(id_columns).distinct(), id_columns, "left_semi"
        )
        return materialize(
            messages_df.distinct().join(seen_df, id_columns, "left_anti")
        )
