"""Search by quantised cells: bounds hold, few exact vectors are read, and
copies, ties and wide values change nothing."""

import numpy as np
import pytest

from trendlink.llm.vector_search import Grid, _fit_grid, _packed_rows, exact_top_k, scan_cells


def brute_force(rows, asked, k):
    out = []
    for q in asked:
        best = sorted((-sum(x * y for x, y in zip(rows[q], v)), i) for i, v in rows.items() if i != q)[:k]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("reach", [100, 10 ** 5, 10 ** 8])
def test_bounds_hold_the_score(reach):
    draw = np.random.default_rng(reach)
    vectors, queries = draw.integers(-reach, reach, (200, 7)), draw.integers(-reach, reach, (9, 7))
    low = vectors.min(0)
    grid = Grid(low, (vectors.max(0) - low) // 256 + 1)
    lowest, spread = grid.bounds(queries, grid.cells(vectors))
    score = queries @ vectors.T
    assert (lowest <= score).all() and (score <= lowest + spread[:, None]).all()


def test_copies_ties_and_zero_queries(spark):
    draw = np.random.default_rng(3)
    rows = {i: draw.integers(-5000, 5000, 4).tolist() for i in range(120)}
    rows |= {i: rows[7] for i in range(120, 180)} | {i: [0, 0, 0, 0] for i in range(180, 200)} | {-3: rows[7]}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    found = exact_top_k(table, table.where("vec_id % 10 = 0 or vec_id in (-3, 7)"), 6).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == brute_force(rows, [i for i in rows if i % 10 == 0 or i in (-3, 7)], 6)


def test_few_vectors_are_read(spark):
    draw = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.integers(-10 ** 6, 10 ** 6, (4000, 8)))]
    packed = _packed_rows(spark.createDataFrame(rows, "vec_id long, vector array<long>"), 8)
    pairs = scan_cells(packed, packed.where("vec_id < 20"), _fit_grid(packed, 8), 10)
    assert 20 * 10 <= pairs.count() < 20 * 4000 * 0.02
