"""Column expressions for splitting and measuring text.

Splitting follows the rule the original jobs relied on: fields between
separators and at the start are kept even when empty, empty fields at the
end are dropped, and an empty string is one empty field. So with ``#``,
``a##b##`` gives ``[a, '', b]``, ``#`` gives ``[]`` and ``''`` gives ``['']``.
Lengths count UTF-16 code units, so a character outside the Basic
Multilingual Plane counts two.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.columns import as_col


def split_keep_leading(value, sep: str) -> Column:
    """Split on a literal separator, dropping only trailing empty fields.

    Null input gives null. The separator is a literal string, not a pattern.
    """
    v = as_col(value)
    pat = re.escape(sep)
    trimmed = F.regexp_replace(v, f"(?:{pat})+\\z", "")
    return (F.when(v.isNull(), F.lit(None))
            .when(v == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, pat, -1)))


def split_all(value, sep: str) -> Column:
    """Split on a literal separator keeping every field, trailing empties too."""
    return F.split(as_col(value), re.escape(sep), -1)


def utf16_length(value) -> Column:
    """Length in UTF-16 code units (null stays null)."""
    return (F.octet_length(F.encode(as_col(value), "UTF-16BE")) / 2).cast("int")
