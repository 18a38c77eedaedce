"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if there are fewer), picked
    by a hash of ``key`` and never more than twice that in all. Only label and
    key are read to find the shares."""
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])[F.col(label)]
    drawn = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(F.col(label).isNotNull() & (drawn < share)).limit(2 * per_label * len(counts))


def hashed_sample(rows: DataFrame, most: int, *columns: str) -> DataFrame:
    """``most`` rows (all, if there are fewer) with the least hash of
    ``columns``. Only hashes are sorted; the rows stay where they are read."""
    key = F.xxhash64(*columns)
    last = rows.select(key.alias("_hash")).orderBy("_hash").limit(most).agg(F.max("_hash")).first()[0]
    return rows.limit(0) if last is None else rows.where(key <= last).limit(most)
