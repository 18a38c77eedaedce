"""Vectors of different lengths are compared as if padded with zeros."""

from trendlink.llm.vector_search import exact_top_k


def test_shorter_vectors_count_as_padded(spark):
    rows = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2]), (3, [5]), (4, [])], "vec_id long, vector array<long>")
    found = exact_top_k(rows, rows.where("vec_id in (1, 4)"), 2).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 2, 5), (1, 2, 3, 5), (4, 1, 1, 0), (4, 2, 2, 0)]
