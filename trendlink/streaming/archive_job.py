"""Landing the raw stream as a table of decoded messages.

Each micro-batch is split into good and bad records. Good records are
decoded and appended to the archive, partitioned by topic and 2-second batch;
bad ones (null body, invalid UTF-8, blank) go to a quarantine table with
their reason. Exactly once per (topic, partition, offset): copies inside a
micro-batch are dropped, and keys already landed in the partitions a
micro-batch touches are removed by an anti join before appending, so a
re-run micro-batch, a restart, or a replay on a fresh checkpoint adds
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendlink.functions.text import body_fault, decode_utf8
from trendlink.functions.timebuckets import bucket_id
from trendlink.operators.records import RECORD_KEY
from trendlink.sources.stream import RecordSource

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("topic", T.StringType()),
])


def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _append_new(rows: DataFrame, path: str, schema: T.StructType, part_cols: list[str]) -> None:
    spark = rows.sparkSession
    old = _existing(spark, path, schema)
    if old is not None:
        # Only the partitions this batch touches are read (partition pruning
        # through the join keys), and only their record keys.
        touched = rows.select(*part_cols).distinct()
        seen = old.join(touched, part_cols, "left_semi").select(*RECORD_KEY)
        rows = rows.join(seen, RECORD_KEY, "left_anti")
    # Rows of one partition are brought together, or every task would write a file of its own into each.
    rows.select(*[f.name for f in schema.fields]).hint("rebalance", *part_cols).write.mode("append") \
        .partitionBy(*part_cols).parquet(path)


def land_batch(batch: DataFrame, archive_path: str, quarantine_path: str,
               batch_seconds: int = 2) -> None:
    """Split, decode and append one micro-batch (idempotent)."""
    recs = batch.dropDuplicates(RECORD_KEY).withColumn("_fault", body_fault("value")).persist()
    try:
        good = recs.where(F.col("_fault").isNull()).select(
            "topic", "partition", "offset", decode_utf8("key").alias("key"),
            F.col("value").cast("string").alias("text"), F.col("timestamp").alias("ts"),
            bucket_id("timestamp", batch_seconds).alias("batch_id"))
        bad = recs.where(F.col("_fault").isNotNull()).select(
            "topic", "partition", "offset", F.col("_fault").alias("reason"),
            F.octet_length("value").cast("long").alias("n_bytes"))
        _append_new(good, archive_path, ARCHIVE_SCHEMA, ["topic", "batch_id"])
        _append_new(bad, quarantine_path, QUARANTINE_SCHEMA, ["topic"])
    finally:
        recs.unpersist()


def start_archive_job(spark: SparkSession, source: RecordSource, topics, archive_path: str,
                      quarantine_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start landing ``topics`` of ``source`` into the archive."""
    stream = source.read(spark, topics)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _id: land_batch(df, archive_path, quarantine_path)))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path).select(
        "topic", "partition", "offset", "key", "text", "ts", "batch_id")
