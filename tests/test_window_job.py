"""The event-time ranking over several triggers. All records are made up."""

from datetime import datetime, timedelta

from trendlink.plans import windows
from trendlink.plans.windows import event_time_window_trend
from trendlink.sources.schemas import RECORD_ARRIVALS, STREAM_RECORDS
from trendlink.sources.stream import RecordSource
from trendlink.streaming.window_job import read_window_trend, start_window_trend_job

START = datetime(2024, 5, 6, 8)


def test_late_records_are_dropped_and_timely_ones_kept(spark, tmp_path):
    def trigger(*records):
        rows = [(None, bytearray(text.encode()), "tweets", 0, 0, START + timedelta(minutes=minute), 0) for minute, text in records]
        spark.createDataFrame(rows, STREAM_RECORDS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        start_window_trend_job(spark, RecordSource("parquet", f"{tmp_path}/in"), ["tweets"], f"{tmp_path}/table", f"{tmp_path}/checkpoint",
                               k=2, trigger={"availableNow": True}).awaitTermination()

    trigger((0, "a a b"), (20, "x"))
    trigger((0, "late late late"), (12, "timely"), (20, "y y"))
    trigger((20, "x x x"))
    found = [(r.window_start.minute, r.rank, r.word, r.n) for r in read_window_trend(spark, f"{tmp_path}/table", k=2).collect()]
    assert sorted(found) == [(0, 1, "a", 2), (0, 2, "b", 1), (12, 1, "timely", 1), (20, 1, "x", 4), (20, 2, "y", 2)]


def test_stored_tweets_are_ranked_as_a_stream(spark, sf001):
    rows = event_time_window_trend(spark, sf001, pieces=2).collect()
    assert rows and len({(r.window_start, r.rank) for r in rows}) == len(rows) and max(r.rank for r in rows) == 10


def test_tasks_share_the_records_of_a_piece(spark, tmp_path, monkeypatch):
    rows = [(None, bytearray(b"alpha beta"), "tweets", 0, n, START + timedelta(seconds=n), 0) for n in range(40)]
    spark.createDataFrame(rows, STREAM_RECORDS).repartition(4).write.parquet(f"{tmp_path}/in/stream_records.parquet")
    arrivals = [(*row[2:5], row[5]) for row in rows]
    spark.createDataFrame(arrivals, RECORD_ARRIVALS).write.parquet(f"{tmp_path}/in/record_arrivals.parquet")
    monkeypatch.setattr(windows, "scratch_path", lambda spark, purpose: f"{tmp_path}/scratch")
    found = [(r.rank, r.word, r.n) for r in event_time_window_trend(spark, f"{tmp_path}/in", pieces=1).collect()]
    assert sorted(found) == [(1, "alpha", 40), (2, "beta", 40)]
    assert len(list((tmp_path / "scratch/pieces/piece=0").glob("*.parquet"))) == 4
