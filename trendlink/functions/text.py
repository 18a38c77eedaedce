"""Text expressions: decoding message bodies and cutting them into words.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word of the trend jobs: a maximal run of ASCII letters, digits and
# underscore. Every other character separates words, including accented and
# non-Latin letters, emoji, apostrophes, '#', '@', '-' and white space.
ASCII_WORD = r"[A-Za-z0-9_]+"

# A word kept whole in every script: letters, combining marks, decimal digits
# and connector punctuation (Unicode categories L*, M*, Nd, Pc).
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}\p{Pc}]+"

# A hashtag: '#' followed by an ASCII word; group 1 is the tag.
HASHTAG = r"#([A-Za-z0-9_]+)"

# The white space that makes a body blank: space, tab, newline, carriage
# return, form feed and vertical tab.
ASCII_BLANK = r"^[ \t\n\r\f\x0B]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Bytes as UTF-8 text; each maximal ill-formed subsequence becomes one
    U+FFFD. Null stays null. Never fails on bad bytes."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (a sequence cut at the end
    is not); null for null."""
    return F.is_valid_utf8(_col(value).cast("string"))


def words(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Array of the words of ``text`` in order, repeats and case kept.

    A null text gives an empty array, so a null body contributes no words.
    """
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(pattern), 0),
                      F.array().cast("array<string>"))


def ascii_words_of_bytes(value: Column | str) -> Column:
    """The ASCII words of a UTF-8 body, read straight from its bytes.

    An ASCII byte is never part of a multi-byte sequence, so replacing
    malformed input by U+FFFD cannot create, join or split an ASCII word; the
    words of the raw bytes equal those of the repaired text.
    """
    return words(_col(value).cast("string"), ASCII_WORD)


def hashtags(text: Column | str) -> Column:
    """Array of hashtag names (without '#') in order of appearance."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(HASHTAG), 1),
                      F.array().cast("array<string>"))


def body_fault(value: Column | str) -> Column:
    """Why a message body cannot be read as clean text, or null when it can.

    The first reason that applies: 'null', 'invalid_utf8' (including a
    multi-byte sequence cut at the end) and 'blank' (empty or only ASCII white
    space). Markup, JSON, a byte-order mark or non-Latin script are fine.
    """
    v = _col(value)
    return (F.when(v.isNull(), F.lit("null"))
            .when(~is_valid_utf8(v), F.lit("invalid_utf8"))
            .when(v.cast("string").rlike(ASCII_BLANK), F.lit("blank")))
