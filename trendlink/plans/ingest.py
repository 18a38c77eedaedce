"""Landing the stored stream through the archive job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlink.session import scratch_path
from trendlink.sources.stream import RecordSource
from trendlink.sources.tables import stream_records, table_path
from trendlink.streaming.archive_job import read_archive, start_archive_job


def stream_archive_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the archive job over every stored topic until the records are used
    up; return the landed messages (one row per good record)."""
    topics = [r.topic for r in stream_records(spark, base_dir).select("topic").distinct().collect()]
    scratch = scratch_path(spark, "stream_archive_ingest")
    query = start_archive_job(
        spark, RecordSource("parquet", table_path(base_dir, "stream_records")), topics,
        archive_path=f"{scratch}/archive", quarantine_path=f"{scratch}/quarantine",
        checkpoint=f"{scratch}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return read_archive(spark, f"{scratch}/archive")
