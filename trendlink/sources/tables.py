"""Batch readers for the stored tables.

Each table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
files). Reads use the explicit schemas of :mod:`trendlink.sources.schemas`,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlink.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = schemas.BY_NAME.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stream_records")


def link_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "link_rows")


def link_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "link_cells")


def ref_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ref_cells")


def trend_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trend_cells")


def consumer_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "consumer_offsets")


def record_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "record_arrivals")
