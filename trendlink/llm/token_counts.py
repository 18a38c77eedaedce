"""Token counts of whole texts, as a BPE tokenizer with word ends gives them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlink.llm import bpe, textvec


def read_tokenizer(path: str) -> str:
    """The tokenizer file at a path that the Spark driver can open; its content
    (a few MB) travels to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_count(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of each text, without added special tokens.

    Strings proven to encode alone as one token count one wherever they stand
    as a pre-token; only the rest are merged. Null and empty texts have 0
    tokens; a text of any length is counted whole.
    """
    tables = spark.sparkContext.broadcast(bpe.prepare(tokenizer_json))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder, found = bpe.encoder_of(tables.value), [np.zeros(0, np.int64)]
        for _, _, data, bounds in textvec.slices(texts):
            found.append(np.diff(encoder.encode(data, bounds, want_ids=False)[1]))
        return pa.array(np.concatenate(found), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row, repeats included: id, UTF-8 bytes, tokens, and
    whether the text has more than ``limit`` tokens. Other columns are not
    read."""
    text = F.coalesce(docs[text_column], F.lit(""))
    return (docs.select(docs[id_column].alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(docs.sparkSession, docs[text_column], tokenizer_json).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
