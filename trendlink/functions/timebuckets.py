"""Time buckets by timestamp, aligned to the Unix epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def bucket_id(ts: Column | str, seconds: int) -> Column:
    """floor(epoch microseconds / (seconds * 1e6)), as a long."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start timestamp of the epoch-aligned bucket holding ``ts``."""
    return F.timestamp_micros(bucket_id(ts, seconds) * F.lit(seconds * 1_000_000))


def bucket_id_to_start(bucket: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(_col(bucket) * F.lit(seconds * 1_000_000))
