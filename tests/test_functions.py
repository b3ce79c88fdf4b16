"""Column expressions: splitting, UTF-16 lengths, hashing and rendering."""

from __future__ import annotations
from eventide.functions.hashing import string_hash32, string_hash32_py
from eventide.functions.text import split_keep_leading, utf16_length
from eventide.functions.udfs import split_fields_py, utf16_len_py


def test_split_drops_only_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a##b##",), ("#",), ("",), (None,), ("#a",), ("a",)], "v string")
    got = [r[0] for r in df.select(split_keep_leading("v", "#")).collect()]
    assert got == [["a", "", "b"], [], [""], None, ["", "a"], ["a"]]


def test_split_on_space_keeps_tabs_and_leading_fields(spark):
    df = spark.createDataFrame([("a  b  ",), ("   ",), (" x\ty",)], "v string")
    got = [r[0] for r in df.select(split_keep_leading("v", " ")).collect()]
    assert got == [["a", "", "b"], [], ["", "x\ty"]]


def test_python_split_agrees_with_column_split(spark):
    values = ["a##b##", "#", "", "##x#", "é#😀#", "a#b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_keep_leading("v", "#")).collect()]
    assert got == [split_fields_py(v, "#") for v in values]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a😀",), ("é",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(utf16_length("v")).collect()]
    assert got == [3, 1, 0, None]
    assert utf16_len_py("a😀") == 3


def test_string_hash_examples(spark):
    df = spark.createDataFrame([("sensor_1",), ("sensor_10",), ("",), (None,), ("😀x",)], "v string")
    got = [r[0] for r in df.select(string_hash32("v", 31)).collect()]
    assert got[:2] == [470860948, 1711788988]
    assert got[2] == 0 and got[3] is None
    assert got[4] == string_hash32_py("😀x", 31)
