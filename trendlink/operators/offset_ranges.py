"""Which records of each partition have been read, as ranges of offsets.

Offsets in a partition are contiguous, so however many records were read they
make up a few ranges. That is all a job must remember to tell replayed copies
from new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
CHUNK = 1 << 16                # offsets that one window handles


def _joined(ranges: DataFrame, within: list[str]) -> DataFrame:
    """Merge ranges (``low`` and ``high``, both included) that touch or overlap."""
    order = Window.partitionBy(*within).orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("_reached", reached)
    opens = (F.col("_reached").isNull() | (F.col("low") > F.col("_reached") + 1)).cast("long")
    numbered = marked.withColumn("_opens", opens).withColumn("_range", F.sum("_opens").over(order))
    return numbered.groupBy(*within, "_range").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("_range")


def offset_ranges(records: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``topic``, ``partition``, ``low`` and ``high`` of each range of offsets
    in ``records``, merged with the ranges of ``before``. A partition is dealt
    with in chunks of offsets, of which only the ranges are then merged."""
    chunk = F.floor(F.col("offset") / CHUNK).alias("_chunk")
    single = records.select(*PARTITION, chunk, F.col("offset").alias("low"), F.col("offset").alias("high")).distinct()
    ranges = _joined(single, [*PARTITION, "_chunk"]).drop("_chunk")
    if before is not None:
        ranges = ranges.unionByName(before.select(*ranges.columns))
    return _joined(ranges, PARTITION)


def not_in_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset lies in none of the ranges."""
    known = ranges.select(*[F.col(c).alias(f"_{c}") for c in (*PARTITION, "low", "high")])
    same = [F.col(c) == F.col(f"_{c}") for c in PARTITION]
    return records.join(known, [*same, F.col("offset").between(F.col("_low"), F.col("_high"))], "left_anti")
