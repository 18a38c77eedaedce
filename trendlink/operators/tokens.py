"""Tokenizing and counting words.

Word extraction is a built-in regular expression over the body. Counting is
a hash aggregate with a map-side partial step, so a hot word (``the``) is
summed inside each task before the shuffle and never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.functions.text import ASCII_WORD, ascii_words_of_bytes, decode_utf8, words


def record_words(records: DataFrame, pattern: str = ASCII_WORD,
                 value_col: str = "value", out: str = "words") -> DataFrame:
    """Add the array of words of each record's body.

    ASCII words are read from the raw bytes (identical to reading them from
    the repaired text, and cheaper); other patterns decode first.
    """
    if pattern == ASCII_WORD:
        arr = ascii_words_of_bytes(value_col)
    else:
        arr = words(decode_utf8(value_col), pattern)
    return records.withColumn(out, arr)


def explode_words(records: DataFrame, keep: Iterable[str], pattern: str = ASCII_WORD,
                  value_col: str = "value", with_pos: bool = False) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, optional 0-based
    ``pos`` of the word in its record, and ``word`` (case kept)."""
    keep = list(keep)
    arr = (ascii_words_of_bytes(value_col) if pattern == ASCII_WORD
           else words(decode_utf8(value_col), pattern))
    if with_pos:
        return records.select(*keep, F.posexplode(arr).alias("pos", "word"))
    return records.select(*keep, F.explode(arr).alias("word"))


def min_length(tokens: DataFrame, stop_word_length: int, col: str = "word") -> DataFrame:
    """Keep words strictly longer than ``stop_word_length`` characters."""
    if stop_word_length <= 0:
        return tokens
    return tokens.where(F.char_length(col) > stop_word_length)


def count_words(tokens: DataFrame, by: Iterable[str] = (), col: str = "word",
                out: str = "n") -> DataFrame:
    """Occurrences per word (and per ``by`` group): a count of rows, not of
    records containing the word."""
    return tokens.groupBy(*by, col).agg(F.count(F.lit(1)).alias(out))
