"""Native column expressions: text splitting, hashing, time and record rendering."""

from eventide.functions.columns import as_col, window_start
from eventide.functions.hashing import string_hash32
from eventide.functions.text import split_all, split_keep_leading, utf16_length

__all__ = ["as_col", "window_start",
            "string_hash32", "split_all",
           "split_keep_leading", "utf16_length"]
