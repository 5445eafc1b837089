"""Tests that materialising a DataFrame preserves its rows and restores the session config."""

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id, xxhash64

from depotcast.llm.tables import materialise

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_smaller_splits_increase_partitions_and_preserve_rows(
    spark, configure, tmp_path
):
    path = str(tmp_path / "hashes")
    hashes_df = spark.range(0, 20_000, 1, 1).select(xxhash64("id").alias("hash"))
    hashes_df.write.option("parquet.block.size", 2048).parquet(path)
    configure({MAX_PARTITION_BYTES_KEY: "64k"})
    df = spark.read.parquet(path).withColumn("task", spark_partition_id())
    default_rows = materialise(df).collect()
    small_split_rows = materialise(df, finer=4).collect()
    assert sorted(row.hash for row in small_split_rows) == sorted(
        row.hash for row in hashes_df.collect()
    )
    assert len({row.task for row in small_split_rows}) > 2 * len(
        {row.task for row in default_rows}
    )


@pytest.mark.parametrize("own_settings", [{}, {MAX_PARTITION_BYTES_KEY: "32m"}])
def test_settings_are_restored_after_success_and_failure(
    spark, configure, own_settings
):
    configure(own_settings)
    original_conf = spark.conf.getAll
    materialise(spark.range(3), finer=4)
    assert spark.conf.getAll == original_conf
    failing_df = spark.range(1).select(
        raise_error("broken step").cast("int").alias("value")
    )
    with pytest.raises(Exception, match="broken step"):
        materialise(failing_df, finer=4)
    assert spark.conf.getAll == original_conf
