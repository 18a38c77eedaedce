"""Jobs that write: the archive lands each record once, reruns add nothing,
and the backlink job's table equals the one-pass upsert."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from trendlink.plans import ingest, links
from trendlink.sources.stream import RecordSource
from trendlink.sources.tables import link_rows, ref_cells, table_path
from trendlink.streaming import jobs
from trendlink.streaming.archive_job import read_archive, start_archive_job
from trendlink.operators.links import prior_counts


def test_archive_lands_good_records_once(spark, sf001):
    got = ingest.stream_archive_ingest(spark, sf001)
    rows = pq.read_table(os.path.join(sf001, "stream_records.parquet")).to_pylist()
    good = {}
    for r in rows:
        v = r["value"]
        if v is None:
            continue
        try:
            text = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if text.strip(" \t\n\r\f\v") == "":
            continue
        good[(r["topic"], r["partition"], r["offset"])] = text
    landed = {(r.topic, r.partition, r.offset): r.text for r in got.collect()}
    assert landed == good


def test_archive_rerun_on_fresh_checkpoint_adds_nothing(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="archive-")
    src = RecordSource("parquet", table_path(sf001, "stream_records"))
    for run in range(2):
        q = start_archive_job(spark, src, ["news", "tweets"], f"{scratch}/a", f"{scratch}/q",
                              f"{scratch}/ckpt{run}", trigger={"availableNow": True})
        q.awaitTermination()
    archive = read_archive(spark, f"{scratch}/a")
    assert archive.count() == archive.select("topic", "partition", "offset").distinct().count()


def test_backlinks_job_matches_one_pass_upsert(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="refs-")
    table = jobs.start_job(spark, "backlinks", link_rows=link_rows(spark, sf001),
                           table_path=f"{scratch}/refs", version=1,
                           prior=prior_counts(ref_cells(spark, sf001)))
    assert sorted(table.collect()) == sorted(links.backlinks(spark, sf001).collect())


def test_unknown_job_fails(spark):
    with pytest.raises(ValueError):
        jobs.start_job(spark, "pagecount")
