"""Validity intervals of versioned cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(writes: DataFrame, cell: Sequence[str]) -> DataFrame:
    """One row for each run of writes of the same value to a cell: the cell,
    ``value``, ``valid_from``, ``valid_to`` (null for the current value) and
    the number of ``writes``.

    ``writes`` has the columns of ``cell``, ``version``, ``value`` and
    ``source``; of writes with equal version the highest source counts. One
    shuffle deals whole cells, and all steps work inside its partitions.
    """
    order = Window.partitionBy(*cell).orderBy("version")
    single = (writes.repartition(*cell).groupBy(*cell, "version").agg(F.max(F.struct("source", "value")).alias("_last"))
              .select(*cell, "version", F.col("_last.value").alias("value")))
    before = single.withColumn("_before", F.lag("value").over(order))
    runs = before.withColumn("_run", F.sum((~F.col("value").eqNullSafe(F.col("_before"))).cast("long")).over(order))
    intervals = runs.groupBy(*cell, "_run").agg(F.first("value").alias("value"), F.min("version").alias("valid_from"),
                                                F.count(F.lit(1)).alias("writes"))
    return intervals.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*cell).orderBy("_run"))).select(
        *cell, "value", "valid_from", "valid_to", "writes")
