"""The processed layer: the four clean tables stored in a run's output folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from depotcast import schemas
from depotcast.domain import WEEK
from depotcast.sources.journal import Journal
from depotcast.sources.workspace import OutputFolder


def get_progress_journal(output: OutputFolder) -> Journal:
    """Return the journal whose latest entry lists the completed stages for this output folder."""
    return Journal(output.spark, output.path("_progress"))


def has_processed_layer(output: OutputFolder) -> bool:
    """Return whether all four clean tables have been fully written."""
    return "clean" in (get_progress_journal(output).latest() or {})


def get_processed_paths(output: OutputFolder) -> list[str]:
    """Return the paths of the four clean tables."""
    return [output.path(f"processed/{name}") for name in schemas.CLEAN]


def cluster_by_quarter(df: DataFrame) -> DataFrame:
    """Sort dated rows by quarter within each partition so date filters can skip Parquet pages."""
    return df.sortWithinPartitions(trunc(WEEK, "quarter")) if WEEK in df.columns else df


def write_processed(output: OutputFolder, name: str, df: DataFrame) -> DataFrame:
    """Write a clean table, preserving row order. Apply :func:`cluster_by_quarter` first."""
    return output.save(f"processed/{name}", df)


def read_processed(output: OutputFolder, name: str) -> DataFrame:
    """Read a clean table from the processed layer."""
    return output.load(f"processed/{name}", schemas.CLEAN[name])
