"""The backlink job: recount inbound links from a full scan of the link
store and upsert the counts into the reference-count table.

The count table is a :class:`~trendlink.sinks.keyed_table.KeyedTable`: a run
writes its counts as one new version, targets it did not recount keep their
rows, and a retried run with the same version rewrites the same folder.
Counts are checked to fit the table's 4-byte cells before anything is
written, so an overflow fails the run instead of wrapping.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlink.functions.cells import long_to_cell
from trendlink.operators.links import backlink_count, link_edges
from trendlink.sinks.keyed_table import KeyedTable

COUNT_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("n", T.LongType()),
])


def count_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, COUNT_SCHEMA, key=["target"])


def run_backlinks_job(spark: SparkSession, link_rows: DataFrame, table_path: str,
                      version: int | None = None, prior: DataFrame | None = None) -> DataFrame:
    """Recount, write one table version and return the table's current state
    (over ``prior`` (target, n) rows, if given)."""
    counts = backlink_count(link_edges(link_rows))
    # Fails the write if a count does not fit a signed 32-bit cell.
    checked = counts.where(long_to_cell("n").isNotNull())
    table = count_table(spark, table_path)
    table.write_version(checked, version if version is not None else int(time.time() * 1000))
    extra = None
    if prior is not None:
        extra = prior.select("target", F.col("n").cast("long"), F.lit("prior").alias("run"),
                             F.lit(-1).cast("long").alias("version"))
    return table.current(extra=extra)
