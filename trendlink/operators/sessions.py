"""Sessions of activity: events of one key with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlink.functions.timebuckets import bucket_id


def sessions(events: DataFrame, key: str, gap_seconds: int = 600, time: str = "timestamp", kind: str = "topic") -> DataFrame:
    """``key``, ``session_start``, ``session_end``, ``records`` and ``kinds``
    (distinct values of ``kind``) of each session. A pause of more than
    ``gap_seconds`` ends a session.

    Events of one key within a slice of ``gap_seconds`` always lie in one
    session, so they are summed up per slice first, map-side. Only slices are
    then put in order: a key's number of rows there depends on the time it was
    active, not on its events.
    """
    slices = events.groupBy(key, bucket_id(time, gap_seconds).alias("_slice")).agg(
        F.min(time).alias("_start"), F.max(time).alias("_end"), F.count(F.lit(1)).alias("_records"), F.collect_set(kind).alias("_kinds"))
    order = Window.partitionBy(key).orderBy("_slice")
    pause = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(order))
    opened = slices.withColumn("_opens", (pause.isNull() | (pause > gap_seconds * 1_000_000)).cast("long"))
    return (opened.withColumn("_session", F.sum("_opens").over(order)).groupBy(key, "_session")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"), F.sum("_records").alias("records"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("_kinds")))).cast("long").alias("kinds"))
            .drop("_session"))
