"""Replayed copies go, and message bodies stay where they are read."""

import re

import pytest

from trendlink.operators.records import distinct_records

# Made-up records: 40 of them, every third one stored again, one of them four times.
ROWS = [("news", i % 3, i, f"body {i}".encode()) for i in range(40)]
COPIES = ROWS[::3] + [ROWS[5]] * 3
SCHEMA = "topic string, partition int, offset long, value binary"


@pytest.fixture(scope="module")
def stored_records(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("records") / "table")
    spark.createDataFrame(ROWS + COPIES, SCHEMA).repartition(4).write.parquet(path)
    return spark.read.parquet(path)


def body_exchanges(rows):
    """Exchanges of the plan that move message bodies between tasks."""
    plan = rows._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    return [line for line in re.findall(r"Exchange hashpartitioning.*\n.*", plan) if "value#" in line]


@pytest.mark.parametrize("most", [500_000, 3])
def test_one_copy_of_each_record_stays(stored_records, most):
    got = distinct_records(stored_records, ["value"], most_broadcast=most)
    assert sorted((r.offset, r.partition, bytes(r.value)) for r in got.collect()) == [(o, p, v) for _, p, o, v in ROWS]


def test_bodies_are_not_shuffled(stored_records):
    assert not body_exchanges(distinct_records(stored_records, ["value"]))
    assert body_exchanges(stored_records.dropDuplicates(["topic", "partition", "offset"]))


def test_records_that_are_not_in_files(spark):
    assert distinct_records(spark.createDataFrame(ROWS + COPIES, SCHEMA)).count() == len(ROWS)
    assert distinct_records(spark.createDataFrame([], SCHEMA)).count() == 0
