"""Operators on broker records: topic selection, replay removal, payloads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.functions.text import decode_utf8
from trendlink.functions.timebuckets import bucket_id

RECORD_KEY = ["topic", "partition", "offset"]
# Columns of a few bytes: records with no others are shuffled as they are.
NARROW = {*RECORD_KEY, "timestamp", "timestampType"}
MOST_BROADCAST = 500_000       # keys, about 50 MB
CELLS = 1 << 20


def select_topics(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Keep records of the named topics; names compare exactly and a topic
    listed twice is read once. On stored data the predicate reaches the scan;
    on a live source, pass the topics to the subscription instead."""
    wanted = sorted(set(topics))
    return records.where(F.col("topic").isin(wanted))


def _positions(records: DataFrame) -> DataFrame | None:
    """The same records with ``_file`` and ``_row``, their place in the files
    they were read from; None if they come from elsewhere."""
    try:
        return records.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None


def distinct_records(records: DataFrame, columns: Iterable[str] | None = None,
                     most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """One row per (topic, partition, offset), dropping replayed copies.

    Copies of a record are identical, so any one may survive. Of records read
    from files only the keys and row positions are shuffled: keys found more
    than once are few and are counted first. Up to ``most_broadcast`` of them
    are broadcast with the position to keep, and other copies are dropped
    where they are read, so bodies do not move. If there are more, just those
    records whose key may have copies are shuffled whole. Records without a
    position in a file are de-duplicated by a plain shuffle.
    """
    if columns is not None:
        records = records.select(*dict.fromkeys([*RECORD_KEY, *columns]))
    placed = None if records.isStreaming or set(records.columns) <= NARROW else _positions(records)
    if placed is None:
        return records.dropDuplicates(RECORD_KEY)
    copied = (placed.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_copies"), F.min(F.struct("_file", "_row")).alias("_kept"))
              .where(F.col("_copies") > 1).drop("_copies"))
    if copied.limit(most_broadcast + 1).count() <= most_broadcast:
        other = F.broadcast(copied.select(*[F.col(c).alias(f"_{c}") for c in RECORD_KEY], "_kept"))
        same = [F.col(c) == F.col(f"_{c}") for c in RECORD_KEY]
        elsewhere = (F.col("_kept._row") != F.col("_row")) | (F.col("_kept._file") != F.col("_file"))
        return placed.join(other, [*same, elsewhere], "left_anti").drop("_file", "_row")
    cell = F.pmod(F.xxhash64(*RECORD_KEY), F.lit(CELLS))
    # At most CELLS rows, however many records have copies.
    cells = F.broadcast(copied.select(cell.alias("_cell")).distinct())
    marked = records.withColumn("_cell", cell)
    return (marked.join(cells, "_cell", "left_anti")
            .unionByName(marked.join(cells, "_cell", "left_semi").dropDuplicates(RECORD_KEY)).drop("_cell"))


def with_batch_id(records: DataFrame, seconds: int = 2, ts_col: str = "timestamp",
                  name: str = "batch_id") -> DataFrame:
    """Tag each record with its epoch-aligned batch of ``seconds``."""
    return records.withColumn(name, bucket_id(ts_col, seconds))


def payload_text(records: DataFrame) -> DataFrame:
    """The body of each record as UTF-8 text, invalid bytes repaired; a null
    body stays null. Everything else about the record is dropped."""
    return records.select(decode_utf8("value").alias("text"))
