"""Word vectors and the sums behind them. All messages are made up."""

from collections import Counter
from itertools import permutations

from trendlink.operators import contexts


def test_neighbours_of_every_word(spark):
    messages = [["a", "b", "a", "c"], ["alone"], [], ["c", "d"]]
    data = spark.createDataFrame([(m,) for m in messages], "words array<string>").coalesce(1)
    want = Counter()
    for m in messages:
        want.update(m[i] for i, j in permutations(range(len(m)), 2) if abs(i - j) <= 2)
    got = Counter()
    for r in contexts.neighbour_sums(data, 4, 2).collect():
        assert abs(r.s) <= r.n and 0 <= r.place < 4
        got[r.word] += r.n
    assert got == want and set(got) == {"a", "b", "c", "d", "alone"}
