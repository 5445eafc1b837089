"""Versioned Parquet tables that support incremental updates."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, month, pmod, year
from pyspark.sql.types import StructType

from depotcast.domain import SERIES_KEY
from depotcast.sources.files import StoragePath
from depotcast.sources.journal import Journal
from depotcast.sources.workspace import OutputFolder

# A partition that reaches this many folders is compacted into one.
_MAX_APPENDS = 32
# Maximum number of key values pushed down to the scan so it can skip non-matching Parquet pages.
_MAX_PUSHDOWN_VALUES = 200


def partition_by_month(column: str) -> Column:
    """Return a yyyyMM partition expression, for tables whose updates mostly hit recent months."""
    return year(column) * 100 + month(column)


def bucket_by_series(slices: int = 16) -> Column:
    """Return a hash bucket expression for tables with one row per series.

    Buckets are evenly sized even when the data is skewed towards one depot.
    """
    return pmod(F.hash(*SERIES_KEY), slices)


class VersionedTable:
    """A partitioned Parquet table with atomic commits.

    Rows are divided into partitions (*slices*), such as calendar months, by the integer expression
    `partition_expr`. An update writes only its own rows to a new folder, then commits that folder
    to the journal. A failure before the commit leaves the previous version current, and DataFrames
    of earlier versions remain readable.

    Tables with a `key` are merge-on-read: a partition's first folder is its base, later folders
    hold deltas, and reads return the latest row per key. A partition with many folders is compacted
    by the next update.

    Updates accept a streaming micro-batch ID so that replayed batches can be detected.
    """

    def __init__(
        self,
        folder: OutputFolder,
        schema: StructType,
        partition_expr: Column,
        key: Sequence[str] = (),
    ) -> None:
        self.columns = schema.names
        self.key = list(key)
        self._spark = folder.spark
        self._folder = folder
        self._schema = schema
        self._slice_by = partition_expr
        self._journal = Journal(folder.spark, folder.path("_journal"))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._journal.latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been committed."""
        last_batch_id = (self._journal.latest() or {}).get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def slices_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return [
            str(value) for (value,) in rows.select(self._slice_by).distinct().collect()
        ]

    def read(self, slices: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions, or of the whole table.

        Returns an empty DataFrame if nothing has been committed yet.
        """
        selected = {
            n: v for n, v in self._versions().items() if slices is None or n in slices
        }
        changed = {name: v for name, v in selected.items() if self.key and len(v) > 1}
        no_merge_df = self._scan(
            {name: v for name, v in selected.items() if name not in changed}
        )
        if not changed:
            return no_merge_df.select(self.columns)
        base_df = self._scan({name: versions[:1] for name, versions in changed.items()})
        delta_df = self._scan(
            {name: versions[1:] for name, versions in changed.items()}
        )
        latest_values = (
            max_by(n, "update_no").alias(n)
            for n in delta_df.columns
            if n not in self.key
        )
        latest_df = (
            delta_df.groupBy(*self.key)
            .agg(*latest_values)
            .filter(col("removed").isNull())
        )
        unchanged_df = base_df.join(delta_df, self.key, "left_anti")
        return (
            no_merge_df.unionByName(unchanged_df)
            .unionByName(latest_df)
            .select(self.columns)
        )

    def matching(
        self, keys: DataFrame, slices: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows matching `keys`, whose columns are a prefix of the table key."""
        df, leading_key = self.read(slices), self.key[0]
        if not self.exists():
            return df
        key_values = keys.select(leading_key).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
        if len(key_values) <= _MAX_PUSHDOWN_VALUES:
            df = df.filter(col(leading_key).isin([value for (value,) in key_values]))
        return df.join(keys.distinct(), keys.columns, "left_semi").select(self.columns)

    def _scan(self, versions: dict[str, list[str]]) -> DataFrame:
        paths = [
            self._folder.path(f"{v}/slice={n}") for n in versions for v in versions[n]
        ]
        file_schema = (
            StructType(list(self._schema))
            .add("removed", "boolean")
            .add("update_no", "long")
        )
        df = self._spark.read.schema(file_schema).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
        return df if paths else df.limit(0)

    def replace(
        self,
        rows: DataFrame,
        slices: Sequence[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `rows`."""
        retained_versions = {
            name: versions
            for name, versions in self._versions().items()
            if slices is not None and name not in slices
        }
        self._commit(retained_versions, rows, batch_id)

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert `rows` by key and delete the `removed` keys. Keys must be unique across both."""
        deleted_keys = (rows.limit(0) if removed is None else removed).select(self.key)
        retained_versions, compaction_df = self._due_for_compaction()
        unchanged_df = compaction_df.join(
            rows.select(self.key).union(deleted_keys), self.key, "left_anti"
        )
        tombstones = deleted_keys.filter(
            self._slice_by.cast("string").isin(list(retained_versions))
        )
        delta_df = unchanged_df.unionByName(rows).unionByName(
            tombstones.withColumn("removed", lit(True)), allowMissingColumns=True
        )
        self._commit(retained_versions, delta_df, batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to a table without a key."""
        retained_versions, compaction_df = self._due_for_compaction()
        self._commit(retained_versions, compaction_df.unionByName(rows), batch_id)

    def _due_for_compaction(self) -> tuple[dict[str, list[str]], DataFrame]:
        """Return the version folders to retain and the rows of the partitions to compact."""
        current_versions = self._versions()
        retained_versions = {
            name: folders
            for name, folders in current_versions.items()
            if len(folders) < _MAX_APPENDS
        }
        return retained_versions, self.read(
            [name for name in current_versions if name not in retained_versions]
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded partitions and failed updates for a retention job.

        The table never deletes data itself, since readers may still be using an earlier version.
        The result also includes the folders of any in-progress update.
        """
        referenced = {
            f"{version}/slice={name}"
            for name, versions in self._versions().items()
            for version in versions
        }
        written = {
            f"{version}/slice={name}"
            for version in StoragePath(self._spark, self._folder.root).child_names()
            for name in self._slices_in(version)
        }
        return sorted(self._folder.path(name) for name in written - referenced)

    def _slices_in(self, version: str) -> list[str]:
        names = StoragePath(self._spark, self._folder.path(version)).child_names()
        return [
            name.removeprefix("slice=") for name in names if name.startswith("slice=")
        ]

    def _versions(self) -> dict[str, list[str]]:
        """Map each partition to the version folders that contain its current rows."""
        return (self._journal.latest() or {}).get("slices", {})

    def _commit(
        self,
        retained_versions: dict[str, list[str]],
        rows: DataFrame,
        batch_id: int | None,
    ) -> None:
        version = uuid.uuid4().hex
        update_no = (self._journal.latest() or {}).get("update_no", 0) + 1
        versioned_df = rows.withColumn("update_no", lit(update_no).cast("long"))
        partitioned_df = versioned_df.withColumn("slice", self._slice_by)
        # Rebalance to avoid small files and to spread large partitions across tasks.
        sorted_df = partitioned_df.hint("rebalance", "slice").sortWithinPartitions(
            "slice", *self.key
        )
        sorted_df.write.partitionBy("slice").parquet(self._folder.path(version))
        for name in self._slices_in(version):
            retained_versions.setdefault(name, []).append(version)
        self._journal.append(
            {"slices": retained_versions, "batch_id": batch_id, "update_no": update_no}
        )
