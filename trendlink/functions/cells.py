"""Codecs between counts and wide-column cell values.

Counts in the cell stores are big-endian two's-complement integers, normally
4 bytes wide; older writers used 8. Both directions stay in built-in
expressions (``hex``/``conv``/``unhex``), so they vectorize and need no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2_147_483_647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_width(value: Column | str) -> Column:
    """Number of bytes in a cell value."""
    return F.octet_length(_col(value))


def cell_to_long(value: Column | str) -> Column:
    """Read a value of 1 to 8 bytes as a big-endian signed integer.

    ``conv(hex, 16, -10)`` reads the digits as a signed 64-bit number; values
    narrower than 8 bytes are then sign-extended from their own top bit.
    Wider or empty values give null.
    """
    v = _col(value)
    width = F.octet_length(v)
    raw = F.conv(F.hex(v), 16, -10).cast("decimal(20,0)")
    span = F.pow(F.lit(2), width * 8).cast("decimal(20,0)")
    half = F.pow(F.lit(2), width * 8 - 1).cast("decimal(20,0)")
    signed = F.when((width < 8) & (raw >= half), raw - span).otherwise(raw)
    return F.when((width >= 1) & (width <= 8), signed.cast("long"))


def long_to_cell(n: Column | str, low: int = 0, high: int = INT32_MAX,
                 what: str = "count") -> Column:
    """Encode a count as 4 bytes, big-endian two's complement.

    A value outside ``[low, high]`` raises instead of wrapping or being
    truncated (``lpad`` alone would silently cut a longer hex string).
    """
    c = _col(n)
    four_bytes = F.unhex(F.lpad(F.hex(c.cast("int")), 8, "0"))
    if low < 0:
        # hex() of a negative int prints all 16 digits of its 64-bit form.
        four_bytes = F.unhex(F.substring(F.lpad(F.hex(c.cast("long")), 16, "0"), 9, 8))
    return (F.when(c.isNull() | (c < low) | (c > high),
                   F.raise_error(F.concat(F.lit(f"{what} out of range [{low}, {high}]: "),
                                          F.coalesce(c.cast("string"), F.lit("null")))))
            .otherwise(four_bytes))


def text_to_cell(text: Column | str) -> Column:
    """Text as its UTF-8 bytes, the form of a row key."""
    return F.encode(_col(text), "UTF-8")
