"""Storage locations for job outputs and intermediate tables."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depotcast.errors import MissingOutputError, PlanningError
from depotcast.session import run_concurrently
from depotcast.sources.files import StoragePath

log = logging.getLogger(__name__)

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str | None:
    """Return the checkpoint folder shared by all executors, or ``None`` if not configured."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


@cache
def _create_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="depotcast-", ignore_cleanup_errors=True)


def get_application_folder(spark: SparkSession) -> str:
    """This application's own folder within the shared one named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder that lasts as
    long as the process. Returned DataFrames read from here; expire it like any checkpoint folder.
    """
    shared_folder = get_shared_folder(spark)
    if not shared_folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise PlanningError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_folder = _create_temp_folder().name
    return f"{shared_folder.rstrip('/')}/depotcast-{spark.sparkContext.applicationId}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame backed by the written files.

    Unlike a cache, the result survives executor loss, and Spark uses its actual size to plan
    downstream joins. Within a :func:`scratch_scope`, the files are deleted when the scope exits.
    """
    spark = rows.sparkSession
    folder = _scratch_folder.get() or f"{get_application_folder(spark)}/scratch"
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession, output_dir: str | None = None) -> Iterator[None]:
    """Create a dedicated scratch folder for intermediate tables and delete it on exit.

    It is created under the shared folder, or under the job's `output_dir` if none is configured.
    """
    parent = (
        output_dir
        if output_dir and not get_shared_folder(spark)
        else get_application_folder(spark)
    )
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    token = _scratch_folder.set(folder)
    try:
        with StoragePath(spark, folder).temporary_folder():
            yield
    finally:
        _scratch_folder.reset(token)


class OutputFolder:
    """A folder of named Parquet tables. Defaults to a new folder in shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = path or f"{get_application_folder(spark)}/runs/{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> "OutputFolder":
        """Return the named subfolder."""
        return OutputFolder(self.spark, self.path(name))

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write or overwrite a table and return a DataFrame backed by the written files."""
        StoragePath(self.spark, self.path(name)).require_replaceable()
        rows.write.parquet(self.path(name), mode="overwrite")
        log.info("Wrote %s", self.path(name))
        return self.load(name, rows.schema)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save multiple tables concurrently."""
        save_actions = (partial(self.save, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, save_actions)))

    def load(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a previously saved table. If `schema` is omitted, all columns are read."""
        if not StoragePath(self.spark, self.path(name)).exists():
            raise MissingOutputError(f"{self.path(name)} has not been written yet")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))
