"""Near-duplicate groups: SimHash fingerprints matched through Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments. Two fingerprints that differ
in at most three bits either agree on one whole segment and differ by at most
one bit on another, or differ by exactly one bit on each. So it is enough to
match segments exactly or within one bit. The perfect (23, 12) Golay code does
the latter by equality: every 23-bit word lies within three bits of exactly one
codeword, and words one bit apart always share a codeword within four bits.
Equal keys are joined by a sort, distances are then verified, and linked
fingerprints form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import id_order, materialize, text_hash
from eventide.llm.components import connected_components

MAX_BITS = 3
#: Widths of the segments, low bits first, and the generator polynomial of the Golay code.
SEGMENTS = (22, 21, 21)
GENERATOR = 0b101011100011
#: Hashes whose bits are counted at a time.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles (repeats included) of an A-Z lower-cased text, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_hash and fingerprint of every row."""

    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in text], dtype="int64")

    return docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), simhash("text").alias("fingerprint"))


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits; per remainder the way to the nearest codeword, then to those four bits away."""
    upper = np.array([_remainder(i << 11) for i in range(1 << 12)], np.int64)
    ways = np.zeros((1 << 11, 6), np.int64)
    found = np.zeros(1 << 11, np.int64)
    single = [_remainder(1 << i) for i in range(23)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            rest = 0
            for b in bits:
                rest ^= single[b]
            ways[rest, found[rest]] = sum(1 << b for b in bits)
            found[rest] += 1
    ways[found == 1, 1:] = ways[found == 1, :1]
    return upper, ways


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """Up to six codeword numbers per 23-bit word, -1 where there are fewer.

    The first is the nearest codeword. Of those four bits away only larger
    numbers are kept: words one bit apart then still share the larger of
    their two nearest codewords.
    """
    upper, ways = codeword_keys.tables
    near = (words[:, None] ^ ways[upper[words >> 11] ^ (words & 0x7FF)]) >> 11
    near[:, 1:][near[:, 1:] <= near[:, :1]] = -1
    return near


codeword_keys.tables = _golay_tables()


def match_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs such that fingerprints within three bits share a key."""
    prints, parts, low = prints.astype(np.uint64), [], 0
    for width in SEGMENTS:
        parts.append((prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64))
        low += width
    near = [codeword_keys(p) for p in parts]
    rows, keys = [], []
    for tag, (i, j) in enumerate((i, j) for i in range(3) for j in range(3) if i != j):
        row, col = np.nonzero(near[j] >= 0)
        rows.append(row)
        keys.append(tag << 36 | parts[i][row] << 12 | near[j][row, col])
    row, a = np.nonzero(near[0] >= 0)
    key = near[0][row, a]
    for other in near[1:]:
        at, b = np.nonzero(other[row] >= 0)
        key, row = key[at] << 12 | other[row[at], b], row[at]
    return np.concatenate([*rows, row]), np.concatenate([*keys, 6 << 36 | key])


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 2000):
            part = prints[at:at + 2000]
            rows, keys = match_keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["key", "fingerprint"])


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is within ``max_bits``, one per fingerprint reached, not one per pair."""
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            found = left[near]
            if len(found):
                yield np.full(len(found), at), found
                reached.extend(found)
                left = left[~near]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Verified links among fingerprints with one key; rows arrive sorted by key."""

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(keys)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits] if len(two) else two
        out = [(prints[two], prints[two + 1])] if len(two) else []
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            out.extend(_forest(prints[start:start + size], max_bits))
        u, v = (np.concatenate(x).view(np.int64) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 2
        return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
        if held[0][0][0] == held[-1][0][-1]:  # one key so far: its parts are joined when it ends
            continue
        keys, prints = (np.concatenate(x) for x in zip(*held))
        last = np.searchsorted(keys, keys[-1])
        yield linked(keys[:last], prints[:last])
        held = [(keys[last:], prints[last:])]
    if held:
        yield linked(*(np.concatenate(x) for x in zip(*held)))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns doc_id, text_hash, fingerprint (long), component_id, the smallest
    doc_id of the group, and is_first for every row of ``docs`` (doc_id, text;
    other columns are ignored). Texts without a word, null ones too, have
    fingerprint 0. Equal fingerprints are compared once, however many documents
    carry them. ``max_bits`` may be at most 3.

    ``is_first`` marks the row that the group is named after. Rows without a
    doc_id name a group only if it has no others; its component_id is then null.
    Rows equal in both doc_id and text are marked alike.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"fingerprints are matched within 0 to {MAX_BITS} bits, not {max_bits}")
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    # The first row of a group: its values are picked by one order and so come from one row.
    named = lambda rows, by: rows.groupBy(by).agg(F.min("order").alias("order"), F.min_by("first_doc", "order").alias(
        "first_doc"), F.min_by("first_hash", "order").alias("first_hash"))
    first = materialize(named(prints.select("fingerprint", F.col("doc_id").alias("first_doc"), F.col("text_hash").alias(
        "first_hash"), id_order().alias("order")), "fingerprint"), "fingerprint_groups")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = first.select("fingerprint").repartition(parts).mapInArrow(_emit_keys, "key long, fingerprint long")
    links = keyed.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _links(batches, max_bits), "u long, v long")
    roots = connected_components(links)
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        *first.columns, F.coalesce("root", "fingerprint").alias("root"))
    rooted = materialize(rooted, "fingerprint_roots")
    groups = rooted.select("fingerprint", "root").join(named(rooted, "root"), "root")
    is_first = F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("text_hash") == F.col("first_hash"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first_doc").alias("component_id"), is_first.alias("is_first"))
