"""Live sources of broker records.

``kafka`` reads a broker through Spark's Kafka source (its record layout is
the one of ``STREAM_RECORDS``); any file format reads records landed as files,
with the same explicit schema. Topic selection is part of the source: the
Kafka subscription, or a filter on a file source.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlink.sources.schemas import KAFKA_COLUMNS, STREAM_RECORDS


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


@dataclass
class RecordSource:
    """Where a streaming job reads its records from.

    ``fmt='kafka'`` passes ``options`` (``kafka.bootstrap.servers`` etc.) to
    Spark's Kafka source and subscribes to the job's topics. Other formats
    read files at ``path``; a path naming one file is read through its folder
    with a file-name filter, since file streams watch folders. A fresh Kafka
    job starts at the earliest record unless offsets or options say otherwise.
    """

    fmt: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, topics: Iterable[str],
             starting_offsets: Mapping[str, Mapping[int, int]] | None = None) -> DataFrame:
        topics = sorted(set(topics))
        if self.fmt == "kafka":
            reader = spark.readStream.format("kafka").options(**self.kafka_options(topics, starting_offsets))
            return reader.load().select(*KAFKA_COLUMNS)
        reader = spark.readStream.format(self.fmt).schema(STREAM_RECORDS).options(**self.options)
        path = self.path
        if _is_file(spark, path):
            folder, name = path.rstrip("/").rsplit("/", 1)
            reader, path = reader.option("pathGlobFilter", name), folder
        return reader.load(path).where(F.col("topic").isin(topics))

    def kafka_options(self, topics: Iterable[str],
                      starting_offsets: Mapping[str, Mapping[int, int]] | None = None) -> dict[str, str]:
        """Options of Spark's Kafka source for these topics."""
        found = {"startingOffsets": "earliest", **self.options, "subscribe": ",".join(sorted(set(topics)))}
        if starting_offsets is not None:
            found["startingOffsets"] = kafka_offsets_json(starting_offsets)
        return found


def kafka_offsets_json(starts: Mapping[str, Mapping[int, int]]) -> str:
    """``startingOffsets`` for Spark's Kafka source; -2 means earliest."""
    return json.dumps({t: {str(p): int(o) for p, o in parts.items()} for t, parts in starts.items()})
