"""Start a job by name.

``news_trend`` and ``twitter_trend`` are the live trend jobs,
``stream_archive_ingest`` lands the raw stream, and ``backlinks`` recounts
inbound links and upserts them into the reference-count table. Any other
name raises ``ValueError``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def _trend(name: str) -> Callable:
    def start(spark: SparkSession, **kwargs):
        from trendlink.streaming.trend_job import start_trend_job

        return start_trend_job(spark, name, **kwargs)
    return start


def _archive(spark: SparkSession, **kwargs):
    from trendlink.streaming.archive_job import start_archive_job

    return start_archive_job(spark, **kwargs)


def _backlinks(spark: SparkSession, **kwargs):
    from trendlink.streaming.backlinks_job import run_backlinks_job

    return run_backlinks_job(spark, **kwargs)


JOBS: dict[str, Callable] = {
    "news_trend": _trend("news_trend"),
    "twitter_trend": _trend("twitter_trend"),
    "stream_archive_ingest": _archive,
    "backlinks": _backlinks,
}


def start_job(spark: SparkSession, name: str, **kwargs):
    """Start job ``name`` with its keyword arguments."""
    try:
        job = JOBS[name]
    except KeyError:
        raise ValueError(f"unknown job {name!r}; known: {sorted(JOBS)}") from None
    return job(spark, **kwargs)
