"""An append-only commit log."""

import json

from pyspark.sql import SparkSession

from depotcast.sources.files import StoragePath


class Journal:
    """A commit log of sequentially numbered JSON files. The latest entry is the current state.

    A job writes its data first, then commits by appending an entry. Data that no entry references
    is uncommitted, regardless of where the job stopped. Optimistic concurrency control prevents
    lost updates: an append fails if another writer has committed since this one last read the log.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._newest = 0
        self._catch_up()

    def latest(self) -> dict | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        self._catch_up()
        return (
            json.loads(self._entry(self._newest).read_text()) if self._newest else None
        )

    def append(self, entry: dict) -> None:
        """Commit `entry` as the current state."""
        self._entry(self._newest + 1).create_text(json.dumps(entry))
        self._newest += 1

    def _catch_up(self) -> None:
        """Find the latest entry by exponential search; streaming journals get too large to list."""
        step = 1
        while step:
            if self._entry(self._newest + step).exists():
                self._newest += step
                step *= 2
            else:
                step //= 2

    def _entry(self, entry_no: int) -> StoragePath:
        return StoragePath(self._spark, f"{self._folder}/{entry_no:010d}.json")
