"""How word pairs are dealt out to tasks. All messages are made up."""

import re

from trendlink.plans import words


def test_bigrams_are_dealt_to_tasks_by_the_size_of_the_text(spark, stored, monkeypatch):
    monkeypatch.setattr(words, "BIGRAM_TASK_BYTES", 100, raising=False)
    found = words.bigram_trend(spark, stored)
    size = sum(len(f"alpha beta{n % 3} gamma{n % 5}") for n in range(200))
    dealt = re.search(r"RepartitionByExpression \[batch_id#\d+L?, bigram#\d+\], (\d+)", found._jdf.queryExecution().optimizedPlan().toString())
    assert int(dealt[1]) == -(-size // 100)
    assert found.where("rank = 1").count() == 2
