"""Files that the archive job writes. All messages are made up."""

import glob
import os

from trendlink.sources.stream import RecordSource
from trendlink.streaming.archive_job import read_archive, start_archive_job


def test_archive_writes_one_file_for_each_small_partition(spark, stored, tmp_path):
    start_archive_job(spark, RecordSource("parquet", f"{stored}/stream_records.parquet"), ["news"], f"{tmp_path}/a", f"{tmp_path}/q",
                      f"{tmp_path}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    files = glob.glob(f"{tmp_path}/a/topic=news/batch_id=*/*.parquet")
    assert len(files) == len({os.path.dirname(f) for f in files}) == 2
    assert read_archive(spark, f"{tmp_path}/a").count() == 200
