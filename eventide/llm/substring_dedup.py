"""Substring dedup: remove word sequences that already occurred earlier in the corpus.

A window is a fixed number of consecutive words. Nearly all windows are
unique, so a count-min sketch first tells which may repeat:

1. Every partition counts a thinned set of its windows' landmarks in a sketch,
   and the partial sketches are merged. A landmark is the part of a window with
   the smallest hash; equal windows share it, so its count is never below theirs.
2. A second pass groups exactly the windows whose estimate is two or more, and
   finds the first occurrence of each. No repeated window can be missed.
3. Each document drops the words of its windows that occurred earlier.

The sketch has a fixed size. If a corpus overfills it, more windows reach the
exact grouping and the result stays the same.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import id_order, materialize, text_hash

#: Words of a landmark; half a window at most.
LANDMARK = 8
#: Sketch: rows of cells, cells of a row (a bit each once merged), and the blocks in which they are merged.
ROWS, CELL_BITS, BLOCK_BITS = 2, 28, 22
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
WORD_AND_SPACES = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def split_words(text: str | None) -> list[bytes]:
    """Words between spaces, tabs, newlines, vertical tabs, form feeds and carriage returns."""
    return (text or "").encode().split()


def _joined(left: np.ndarray, right: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of pairs, in order; wraps at 64 bits."""
    x = (left * np.uint64(MULTIPLIERS[0]) + right) ^ np.uint64(seed)
    x ^= x >> np.uint64(32)
    x *= np.uint64(MULTIPLIERS[1])
    return x ^ (x >> np.uint64(29))


def sequence_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``width`` neighbours, built from runs of doubling length."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, power, size = None, 0, hashes, 1
    while True:
        if width & size:
            part = power[done:done + n]
            out = part if out is None else _joined(out, part, seed + size)
            done += size
        if done == width:
            return out
        power = _joined(power[:len(power) - size], power[size:], seed + size + 1)
        size *= 2


def _least_in(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` neighbours, from runs of doubling length."""
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])


class _Windows:
    """Hashes of the windows of one text."""

    def __init__(self, text: str | None, width: int):
        self.words = split_words(text)
        self.width, self.n = width, max(0, len(self.words) - width + 1)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words)) \
            if self.n else np.empty(0, np.uint64)

    def landmarks(self) -> np.ndarray:
        """One per window; neighbouring windows mostly share theirs."""
        size = min(LANDMARK, self.width // 2 or 1)
        return _least_in(sequence_hashes(self.hashes, size), self.width - size + 1)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """128 bits per window."""
        return sequence_hashes(self.hashes, self.width, 101), sequence_hashes(self.hashes, self.width, 202)


def _cells(landmarks: np.ndarray, cell_bits: int) -> list[np.ndarray]:
    """The cell of each landmark in every row of the sketch."""
    return [(landmarks * np.uint64(m) >> np.uint64(64 - cell_bits)).astype(np.int64) for m in MULTIPLIERS[:ROWS]]


def _landmark_places(windows: _Windows) -> np.ndarray:
    """The hash of every place in the text that looks like one of its landmarks, once per place."""
    if not windows.n:
        return np.empty(0, np.uint64)
    marks = windows.landmarks()
    places = sequence_hashes(windows.hashes, min(LANDMARK, windows.width // 2 or 1))
    return places[np.isin(places, marks[np.r_[True, marks[1:] != marks[:-1]]])]


def _partial_sketch(batches: Iterator[pa.RecordBatch], width: int, cell_bits: int) -> Iterator[pa.RecordBatch]:
    """The cells a partition fills once and more often, by block, packed."""
    for batch in batches:
        marks = [_landmark_places(_Windows(t, width)) for t in batch.column(0).to_pylist()]
        marks = np.concatenate(marks) if marks else np.empty(0, np.uint64)
        names, data = [], []
        for row, cells in enumerate(_cells(marks, cell_bits)):
            cells, counts = np.unique(cells, return_counts=True)
            packed = (cells & ((1 << BLOCK_BITS) - 1)) << 1 | (counts > 1)
            blocks = cells >> BLOCK_BITS
            starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(blocks) else []
            for start, end in zip(starts, [*starts[1:], len(cells)]):
                names.append(row << 32 | int(blocks[start]))
                data.append(packed[start:end].astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(data, pa.binary())], ["block", "cells"])


def _merged_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bit per cell counted at least twice; parts arrive sorted by block, one block is held at a time."""
    size, block, once, twice = 1 << BLOCK_BITS, None, None, None

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([block]), pa.array([zlib.compress(np.packbits(twice, bitorder="little").tobytes(), 1)])], ["block", "bits"])

    for batch in batches:
        for name, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            if name != block:
                if block is not None:
                    yield packed()
                block, once, twice = name, np.zeros(size, bool), np.zeros(size, bool)
            part = np.frombuffer(cells.as_buffer(), "<u4")
            at = part >> 1
            twice[at] |= once[at] | (part & 1).astype(bool)
            once[at] = True
    if block is not None:
        yield packed()


def repeated_cells(texts: DataFrame, width: int, cell_bits: int = CELL_BITS) -> np.ndarray:
    """The merged sketch: bits (row, cell) set where a count is two or more; ``ROWS * 2**cell_bits / 8`` bytes."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial = texts.mapInArrow(lambda b: _partial_sketch(b, width, cell_bits), "block long, cells binary")
    merged = partial.repartition(parts, "block").sortWithinPartitions("block").mapInArrow(
        _merged_blocks, "block long, bits binary")
    bits = np.zeros((ROWS, max(1, (1 << cell_bits) // 8)), np.uint8)
    for block, data in merged.collect():
        at = (block & 0xFFFFFFFF) << BLOCK_BITS >> 3
        part = np.frombuffer(zlib.decompress(bytes(data)), np.uint8)[:bits.shape[1]]
        bits[block >> 32, at:at + len(part)] = part
    return bits


def _may_repeat(windows: _Windows, bits: np.ndarray, cell_bits: int) -> np.ndarray:
    marks = windows.landmarks()
    hit = np.ones(len(marks), bool)
    for row, cells in enumerate(_cells(marks, cell_bits)):
        hit &= (bits[row, cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
    return hit


def _first_in_text(windows: _Windows, suspects: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the suspected windows, and which of them the text holds for the first time."""
    a, b = (k[suspects] for k in windows.keys())
    first = np.zeros(len(suspects), bool)
    order = np.lexsort((suspects, b, a))
    first[order] = np.r_[True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])][:len(order)]
    return a, b, first


def covered_words(n_words: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + width, -1)
    return np.cumsum(edge[:-1]) > 0


def repeated_substrings(docs: DataFrame, window_words: int = 20, cell_bits: int = CELL_BITS) -> DataFrame:
    """Mark the words of ``docs`` (doc_id, text) that repeat an earlier window.

    Earlier means a smaller doc_id, or the same document and an earlier start.
    Returns one row per input row: its columns and the struct ``repeats`` with
    n_words, n_removed and kept_text, which keeps the spacing after each word left.
    Windows are judged on the input, not on what is left. Null texts have no
    words. Rows that share a doc_id, or have none, are documents of their own:
    of those with one doc_id, any may count as the earlier one, and rows without
    come after all others. Rows equal in both doc_id and text get one result.
    """
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(repeated_cells(docs.select("text"), window_words, cell_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(2).to_pylist()):
                windows = _Windows(text, window_words)
                at = np.flatnonzero(_may_repeat(windows, sketch.value, cell_bits)) if windows.n else []
                if len(at):
                    a, b, first = _first_in_text(windows, at)
                    same_doc = pa.array(np.full(first.sum(), row))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(a[first].view(np.int64)), pa.array(b[first].view(np.int64)),
                        batch.column(0).take(same_doc), batch.column(1).take(same_doc), pa.array(at[first])],
                        ["a", "b", "doc_id", "text_hash", "start"])

    hashed = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "text")
    found = hashed.mapInArrow(suspects, "a long, b long, doc_id long, text_hash long, start long")
    # A document has one row per window here, so the first document settles the start too. The three values
    # are picked by one order and so come from one row.
    firsts = found.withColumn("order", id_order()).groupBy("a", "b").agg(
        *[F.min_by(c, "order").alias(name) for c, name in (("doc_id", "first_doc"), ("text_hash", "first_hash"), ("start", "start"))])
    own = materialize(firsts.groupBy("first_doc", "first_hash").agg(F.collect_list("start").alias("own_starts")), "first_windows")

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def removed(text: pd.Series, own_starts: pd.Series) -> pd.DataFrame:
        rows = []
        for t, own in zip(text, own_starts):
            windows = _Windows(t, window_words)
            n, n_removed, kept = len(windows.words), 0, t or ""
            at = np.flatnonzero(_may_repeat(windows, sketch.value, cell_bits)) if windows.n else np.empty(0, int)
            if own is not None and len(own):
                at = np.setdiff1d(at, own)
            if len(at):
                gone = covered_words(n, at, window_words)
                n_removed = int(gone.sum())
                kept = b"".join(compress(WORD_AND_SPACES.findall(t.encode()), ~gone)).decode()
            rows.append((n, n_removed, kept))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    joined = docs.join(own, docs["doc_id"].eqNullSafe(own["first_doc"]) & (text_hash(docs["text"]) == own["first_hash"]), "left")
    return joined.select(*[docs[c] for c in docs.columns], removed(docs["text"], own["own_starts"]).alias("repeats"))
