"""The 32-bit string hash of the original jobs, as a native column expression.

For a string, ``h = 0`` and then ``h = 31 * h + u`` for each UTF-16 code unit
``u``; the result is multiplied by a factor. Every step wraps to a signed
32-bit integer. ``F.hash`` is a different function (Murmur3), so the hash is
folded here over the code units, inside the JVM, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.columns import as_col

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def utf16_units(value) -> Column:
    """The UTF-16 code units of a string as an array of bigint."""
    hex_units = F.regexp_extract_all(F.hex(F.encode(as_col(value), "UTF-16BE")),
                                     F.lit("(.{4})"), 1)
    return F.transform(hex_units, lambda u: F.conv(u, 16, 10).cast("bigint"))


def string_hash32(value, factor: int = 1) -> Column:
    """Signed 32-bit string hash times ``factor``, wrapping on overflow."""
    folded = F.aggregate(utf16_units(value), F.lit(0).cast("bigint"),
                         lambda h, u: F.pmod(h * 31 + u, F.lit(_TWO_32)))
    scaled = F.pmod(folded * F.lit(int(factor) % _TWO_32) + F.lit(_TWO_31), F.lit(_TWO_32))
    return F.when(as_col(value).isNull(), F.lit(None)).otherwise(
        (scaled - F.lit(_TWO_31)).cast("int"))


def string_hash32_py(s: str | None, factor: int = 1) -> int | None:
    """The same hash in plain Python, for use inside vectorised user functions."""
    if s is None:
        return None
    h = 0
    data = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
    h = (h * factor) & 0xFFFFFFFF
    return h - _TWO_32 if h >= _TWO_31 else h
