"""Trend jobs: the streamed table equals the batch plan and the reference SQL."""

import pytest

from tests.oracle import assert_same
from trendlink.plans import trend_jobs


@pytest.mark.parametrize("name,sql", [
    ("news_trend", trend_jobs.NEWS_TREND_SQL),
    ("twitter_trend", trend_jobs.TWITTER_TREND_SQL),
    ("twitter_restart_resume", trend_jobs.TWITTER_RESTART_RESUME_SQL),
    ("trend_restart_resume", trend_jobs.TREND_RESTART_RESUME_SQL),
    ("trend_job_live_batches", trend_jobs.TREND_JOB_LIVE_BATCHES_SQL),
    ("trend_cells_read", trend_jobs.TREND_CELLS_READ_SQL),
    ("counts_to_cells_trends", trend_jobs.COUNTS_TO_CELLS_TRENDS_SQL),
])
def test_matches_reference_sql(spark, sf001, duck001, name, sql):
    assert_same(getattr(trend_jobs, name)(spark, sf001), duck001, sql)


@pytest.mark.parametrize("job", ["news_trend", "twitter_trend"])
def test_stream_equals_batch_plan(spark, sf001, job):
    streamed = trend_jobs.run_trend_job(spark, sf001, job)
    stored = trend_jobs.stored_trend_table(spark, sf001, job)
    assert sorted(streamed.collect()) == sorted(stored.collect())


def test_unknown_job_name_fails(spark, sf001):
    with pytest.raises(ValueError):
        trend_jobs.run_trend_job(spark, sf001, "weather_trend")


def test_trend_table_diff_statuses(spark, sf001):
    rows = trend_jobs.trend_table_diff(spark, sf001).collect()
    table = {r.word: r for r in trend_jobs.stored_trend_table(spark, sf001, "news_trend").collect()}
    assert len(rows) == len(table)
    for r in rows:
        assert r.new_n == table[r.word].n
        if r.status == "kept":
            assert table[r.word].batch_id is None and r.old_n == r.new_n
        elif r.status == "added":
            assert r.old_n is None
        else:
            assert r.status == "replaced" and r.old_n is not None
