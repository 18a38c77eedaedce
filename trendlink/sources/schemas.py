"""Explicit schemas of every stored input. Readers never infer a schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Records of a message broker, as a stream source delivers them.
STREAM_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CELL = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# One row per crawled page, as a full scan of the link store returns it.
LINK_ROWS = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("cells", T.ArrayType(CELL)),
])

# Long-form cell writes to the link store.
LINK_CELLS = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# Current cells of the inbound-link count table.
REF_CELLS = LINK_CELLS

# Current cells of the trend tables, both tables in one.
TREND_CELLS = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# Offsets committed by consumer groups.
CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

RECORD_ARRIVALS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
])

BY_NAME = {
    "stream_records": STREAM_RECORDS,
    "link_rows": LINK_ROWS,
    "link_cells": LINK_CELLS,
    "ref_cells": REF_CELLS,
    "trend_cells": TREND_CELLS,
    "consumer_offsets": CONSUMER_OFFSETS,
    "record_arrivals": RECORD_ARRIVALS,
}

# Kafka's record layout, for the live source. Its key and value are binary,
# as in STREAM_RECORDS.
KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp",
                 "timestampType"]
