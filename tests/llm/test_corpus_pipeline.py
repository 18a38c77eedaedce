"""The pipeline end to end on a small table."""

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_copies(spark, tmp_path):
    # Invented sentences; the second row is a copy, the fourth has no letters.
    prose = " ".join(f"wort{i} und die sache{i % 7}" for i in range(40))
    rows = [(1, prose, "de", "a", 9), (2, prose, None, "a", 9), (3, "the cat and the dog of the house", "en", "b", 9), (4, "12 34", "en", "b", 9), (5, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        kept.append({r.doc_id for r in docs.collect()})
        assert k == 4 or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept[:3] == [{1, 2, 3}, {1, 3}, {1, 3}] and kept[4] == kept[3] and kept[3]


def test_columns_that_the_stages_also_use_come_through(spark, tmp_path):
    """Made-up columns with the names of what the operators add, and an empty table."""
    kind = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, n_words string, kept string, copies int"
    prose = " ".join(f"wort{i} und die sache{i % 7}" for i in range(40))
    for rows in ([(1, prose, "de", "a", 9, 0.5, "x", "y", "z", 7)], []):
        docs = spark.createDataFrame(rows, kind)
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
            path = f"{tmp_path}/{len(rows)}-{k}"
            stage(spark, docs, str(tmp_path)).write.parquet(path)
            docs = spark.read.parquet(path)
        assert docs.select("score", "lang_pred", "n_words", "kept", "copies").distinct().collect() == [r[5:] for r in rows]
