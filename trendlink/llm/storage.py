"""Tables that a job writes on its way, in the cluster's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlink.session import scratch_path

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def small_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand rows to Python workers in batches of at most about ``size``. Whole
    texts are long, and executors hold several copies of each batch outside the
    heap. Spark reads this setting when it plans a table's job, so it stays set
    for the session."""
    spark.conf.set(BATCH_BYTES, size)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back: lineage
    ends there, and lost executors cost no recomputation. The write's shuffle
    files are removed as soon as it ends, so that a job of many steps needs
    disk for one step's shuffles only."""
    spark = table.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(table.schema).parquet(path)
