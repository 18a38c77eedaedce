"""Hand cases for the text and cell expressions."""

import pytest
from pyspark.sql import functions as F

from trendlink.functions.cells import cell_to_long, long_to_cell
from trendlink.functions.text import ascii_words_of_bytes, body_fault, decode_utf8
from trendlink.functions.urls import url_host


@pytest.mark.parametrize("body,expected", [
    (b"Spark spark, SPARK!", ["Spark", "spark", "SPARK"]),
    (b"don't re-use snake_case 3.14", ["don", "t", "re", "use", "snake_case", "3", "14"]),
    (b"#tag @user http://t.co/x1", ["tag", "user", "http", "t", "co", "x1"]),
    ("café über niño".encode(), ["caf", "ber", "ni", "o"]),
    ("a😀b".encode(), ["a", "b"]),
    (b"a\xffb", ["a", "b"]),
    ("سلام دنیا".encode(), []),
    (b"", []),
    (None, []),
])
def test_ascii_words(spark, body, expected):
    df = spark.createDataFrame([(body,)], "v binary")
    assert df.select(ascii_words_of_bytes("v")).first()[0] == expected


def test_decode_and_faults(spark):
    # Made-up bodies: a cut multi-byte sequence, blanks, a byte-order mark.
    rows = [(b"ok\xe2\x82",), (b" \t\n",), (b"",), (None,), (b"\xef\xbb\xbfhi",), (b"<p>x</p>",)]
    df = spark.createDataFrame(rows, "v binary")
    got = df.select(decode_utf8("v").alias("t"), body_fault("v").alias("f")).collect()
    assert [r.f for r in got] == ["invalid_utf8", "blank", "blank", "null", None, None]
    assert got[0].t == "ok�"


def test_cell_codec(spark):
    df = spark.createDataFrame([(258,), (0,), (2147483647,)], "n long")
    cells = [bytes(r[0]) for r in df.select(long_to_cell("n")).collect()]
    assert cells == [bytes.fromhex("00000102"), bytes.fromhex("00000000"), bytes.fromhex("7fffffff")]
    back = spark.createDataFrame([(c,) for c in cells] + [(bytes.fromhex("ffffffff"),),
                                                          (bytes.fromhex("ffffffffffffffff"),),
                                                          (bytes.fromhex("0000000000000102"),)], "v binary")
    assert [r[0] for r in back.select(cell_to_long("v")).collect()] == [258, 0, 2147483647, -1, -1, 258]
    with pytest.raises(Exception):
        spark.createDataFrame([(2147483648,)], "n long").select(long_to_cell("n")).collect()


def test_url_host(spark):
    df = spark.createDataFrame([("HTTPS://Www.X.example/a?b",), ("/about",), ("mailto:a@b",),
                                ("http://h.example#top",)], "u string")
    assert [r[0] for r in df.select(url_host("u")).collect()] == ["www.x.example", None, None,
                                                                  "h.example"]
