"""Word and per-batch trend reports against DuckDB reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_same
from trendlink.plans import words

CASES = [
    ("word_count", words.WORD_COUNT_SQL),
    ("word_count_by_topic", words.WORD_COUNT_BY_TOPIC_SQL),
    ("tokenize", words.TOKENIZE_SQL),
    ("token_length_filter", words.TOKEN_LENGTH_FILTER_SQL),
    ("sort_by_count", words.SORT_BY_COUNT_SQL),
    ("top_k", words.TOP_K_SQL),
    ("backlog_replay_trend", words.BACKLOG_REPLAY_TREND_SQL),
    ("batch_word_counts", words.BATCH_WORD_COUNTS_SQL),
    ("batch_top_k", words.BATCH_TOP_K_SQL),
    ("merged_topic_trend", words.MERGED_TOPIC_TREND_SQL),
    ("long_token_trend", words.LONG_TOKEN_TREND_SQL),
    ("trend_table", words.TREND_TABLE_SQL),
    ("trend_rank_history", words.TREND_RANK_HISTORY_SQL),
    ("cross_topic_shared_trends", words.CROSS_TOPIC_SHARED_TRENDS_SQL),
    ("new_words_per_batch", words.NEW_WORDS_PER_BATCH_SQL),
    ("bigram_trend", words.BIGRAM_TREND_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, sql):
    assert_same(getattr(words, name)(spark, sf001), duck001, sql)


def test_sort_by_count_rows_come_in_position_order(spark, sf001):
    pos = [r.pos for r in words.sort_by_count(spark, sf001).collect()]
    assert pos == list(range(1, len(pos) + 1))
