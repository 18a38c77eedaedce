"""Live trend jobs over several triggers, read positions, source options and
the text rules for hosts and blank bodies. All records are made up."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trendlink.functions.text import body_fault
from trendlink.functions.urls import url_host
from trendlink.operators.graph import pagerank
from trendlink.operators.offset_ranges import CHUNK, offset_ranges
from trendlink.sources.schemas import STREAM_RECORDS
from trendlink.sources.stream import RecordSource
from trendlink.streaming.trend_job import positions_table, preset, read_rankings, read_trend_table, start_trend_job


def _land(spark, folder, rows):
    at = datetime(2024, 5, 6, 8, 0, 0)
    records = [(None, bytearray(text.encode()), "news", 0, offset, at, 1) for offset, text in rows]
    spark.createDataFrame(records, STREAM_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, tmp_path, checkpoint="checkpoint"):
    query = start_trend_job(spark, "news_trend", RecordSource("parquet", f"{tmp_path}/in", {"maxFilesPerTrigger": "1"}),
                            f"{tmp_path}/table", f"{tmp_path}/{checkpoint}", f"{tmp_path}/positions", trigger={"availableNow": True})
    query.awaitTermination()
    return {r.word: r.n for r in read_trend_table(spark, f"{tmp_path}/table").collect()}


def test_a_batch_over_two_triggers_and_a_restart(spark, tmp_path):
    _land(spark, f"{tmp_path}/in", [(0, "a a a b"), (1, "c1 c2 c3 c4 c5 c6 c7 c8 d9")])
    assert _run(spark, tmp_path)["a"] == 3
    # The same 2-second batch goes on after a restart, with a replayed copy.
    _land(spark, f"{tmp_path}/in", [(0, "a a a b"), (2, "a c8 d9 d9 e e")])
    found = _run(spark, tmp_path)
    assert found == {"a": 4, "d9": 3, "e": 2, "c8": 2, "b": 1, **{f"c{i}": 1 for i in range(1, 6)}}
    positions = positions_table(spark, f"{tmp_path}/positions")
    assert positions.current().first()["committed_offset"] == 3
    # A fresh checkpoint numbers its versions anew; what it writes last still wins.
    _land(spark, f"{tmp_path}/in", [(3, "z")])
    assert _run(spark, tmp_path, "fresh")["a"] == 4
    assert positions.current().first()["committed_offset"] == 4


def test_a_newer_run_replaces_the_counts_of_an_older_one(spark, tmp_path):
    """Both runs rank the same 2-second batch; the second reads one record of it."""
    _land(spark, f"{tmp_path}/in", [(0, "a a a a b")])
    assert _run(spark, tmp_path) == {"a": 4, "b": 1}
    rest = str(tmp_path / "rest")
    _land(spark, rest, [(1, "a")])
    start_trend_job(spark, "news_trend", RecordSource("parquet", rest), f"{tmp_path}/table", f"{tmp_path}/second",
                    trigger={"availableNow": True}).awaitTermination()
    assert {r.word: r.n for r in read_trend_table(spark, f"{tmp_path}/table").collect()} == {"a": 1, "b": 1}


def test_what_arrives_in_one_trigger_is_one_batch(spark, tmp_path):
    _land(spark, f"{tmp_path}/in", [(0, "a b")])
    _land(spark, f"{tmp_path}/in", [(1, "a")])
    start_trend_job(spark, "news_trend", RecordSource("parquet", f"{tmp_path}/in", {"maxFilesPerTrigger": "1"}), f"{tmp_path}/table",
                    f"{tmp_path}/checkpoint", trigger={"availableNow": True}, config=replace(preset("news_trend"), batch_time=None)).awaitTermination()
    found = sorted((r.batch_id, r.rank, r.word, r.n) for r in read_rankings(spark, f"{tmp_path}/table").collect())
    assert found in ([(0, 1, "a", 1), (0, 2, "b", 1), (1, 1, "a", 1)], [(0, 1, "a", 1), (1, 1, "a", 1), (1, 2, "b", 1)])


def test_ranges_of_read_offsets(spark):
    rows = [("news", 0, o) for o in (0, 1, 2, 2, 5, 6, CHUNK - 1, CHUNK, CHUNK + 1)] + [("news", 1, 7)]
    before = spark.createDataFrame([("news", 0, 3, 3), ("news", 2, 1, 4)], "topic string, partition int, low long, high long")
    found = offset_ranges(spark.createDataFrame(rows, "topic string, partition int, offset long"), before)
    assert sorted(map(tuple, found.select("partition", "low", "high").collect())) == [(0, 0, 3), (0, 5, 6), (0, CHUNK - 1, CHUNK + 1), (1, 7, 7), (2, 1, 4)]


def test_kafka_starts_at_the_earliest_record():
    source = RecordSource("kafka", options={"kafka.bootstrap.servers": "broker:9092"})
    assert source.kafka_options(["b", "a", "a"]) == {"startingOffsets": "earliest", "subscribe": "a,b", "kafka.bootstrap.servers": "broker:9092"}
    assert source.kafka_options(["a"], {"a": {0: 5}})["startingOffsets"] == '{"a": {"0": 5}}'
    assert RecordSource("kafka", options={"startingOffsets": "latest"}).kafka_options(["a"])["startingOffsets"] == "latest"


def test_host_is_read_after_the_first_scheme_mark(spark):
    row = spark.range(1).select(url_host(F.lit("https://A.example/?next=https://b.example/x")), url_host(F.lit("/x"))).first()
    assert tuple(row) == ("a.example", None)


def test_a_line_mark_beyond_ascii_is_not_blank(spark):
    row = spark.range(1).select(body_fault(F.encode(F.lit("  \u0085"), "UTF-8")), body_fault(F.encode(F.lit(" \n"), "UTF-8"))).first()
    assert tuple(row) == (None, "blank")


def test_an_unfinished_graph_job_raises(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "source string, target string")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_rounds=1)
