"""Sequence packing: tokenised documents into fixed-length training sequences with little padding.

Documents are tokenised once, where they lie. Those longer than a sequence are
cut into full sequences and a rest. A histogram of piece lengths, a few hundred
numbers whatever the corpus, goes to a cutting-stock program; its patterns come
back as runs of slots, and the pieces of each length take their slots by rank.
Planning shuffles only lengths and identifiers; the tokens move once, to meet
their places.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import materialize
from eventide.llm.cutting_stock import plan_patterns

#: Lengths are planned in steps of this many tokens, rounded up.
STEP = 16
#: The split rule of the byte-level BPE vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before white space or the end belongs to a longer run, so such a text can't be split at its spaces.
SPACE_RUN = re.compile(r" (?=\s|\Z)")
#: Texts whose words are encoded together, each different word once.
TEXTS_AT_ONCE = 4_000
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


class Tokenizer:
    """Byte-level BPE from a rank file: ``<base64 token> <id>`` per line. Control strings count as plain text."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def _word_ids(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of every word with a space before it. The different words are encoded as one text, cut again by their bytes."""
        coded = words.dictionary_encode()
        different = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        ids = self.encode(f" {pc.binary_join(different, ' ')[0]}" if len(words) else "")
        word_ends = np.cumsum(pc.binary_length(coded.dictionary).to_numpy().astype(np.int64) + 1)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends) + 1
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(ids)).take(coded.indices)

    def ids(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Ids of each whole text as little-endian 32-bit numbers."""
        plain = texts.to_pylist()
        whole = [SPACE_RUN.search(text) is not None for text in plain]
        words = pc.split_pattern(pc.if_else(pa.array(whole, pa.bool_()), "", texts), " ")
        starts = words.offsets.to_numpy()
        is_later = np.ones(starts[-1], bool)
        is_later[starts[:-1]] = False
        later = self._word_ids(words.flatten().filter(pa.array(is_later)))
        at = later.offsets.to_numpy()[starts - np.arange(len(starts))]
        later = later.flatten().to_numpy().astype("<u4", copy=False)
        for i, text in enumerate(plain):
            first = self.encode(text if whole[i] else text.partition(" ")[0])
            yield first.astype("<u4", copy=False).tobytes() + later[at[i]:at[i + 1]].tobytes()


@lru_cache(maxsize=1)
def tokenizer(rank_file: str) -> Tokenizer:
    return Tokenizer(rank_file)


def token_pieces(docs: DataFrame, rank_file: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, start, length, a checksum of the ids, the document's tokens, the ids."""
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(rank_file).ids
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows, tokens = [], []
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).fill_null(""))):
                ids += end
                tokens.append(ids)
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = list(zip(*rows)) or [[]] * 5
            ends = np.cumsum([0, *columns[2]], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(tokens), "<i4")))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), ids],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)


def _slot_runs(plan: list[tuple[int, np.ndarray]], sizes: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(size, first rank, last rank, first sequence, slot): ranks in a row go to sequences in a row."""
    runs, sequence, taken = [], 0, np.zeros(len(sizes), np.int64)
    for times, pattern in plan:
        slot = 0
        for k in np.flatnonzero(pattern)[::-1]:
            for _ in range(pattern[k]):
                runs.append((int(sizes[k]), int(taken[k]), int(taken[k]) + times - 1, sequence, slot))
                taken[k] += times
                slot += 1
        sequence += times
    return runs


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a gapless ``rank`` from 0 per size, counted in slices so that no size is sorted in one task."""
    slices = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)).cast("int"))
    counts = pieces.groupBy("size", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("size", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("size", "slice").orderBy("doc_id", "start", "length", "ids_crc32", "piece_id")
    numbered = pieces.withColumn("inside", F.row_number().over(inside) - 1)
    return numbered.join(counts, ["size", "slice"]).withColumn("rank", F.col("before") + F.col("inside")).drop(
        "slice", "before", "inside")


def pack_documents(docs: DataFrame, rank_file: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pack the tokens of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Returns one row per piece: doc_id, start (the document's
    tokens before it), length, doc_tokens, sequence_id, offset (its place there;
    sequences fill without gaps from 0) and ids (its tokens). A sequence is the
    ids of its pieces by offset. ``capacity`` is a multiple of 16. Other columns
    are ignored; an empty table gives no sequences.
    """
    spark = docs.sparkSession
    # Documents may share an identifier or have none, so pieces are numbered; the stored table keeps the numbers.
    tokens = materialize(token_pieces(docs, rank_file, end_id, capacity).withColumn(
        "piece_id", F.monotonically_increasing_id()), "token_pieces")
    pieces = tokens.drop("ids").withColumn("size", F.ceil(F.col("length") / STEP).cast("int"))
    # Bounded by the capacity: one row per size.
    sizes = sorted((row["size"], row["count"]) for row in pieces.groupBy("size").count().collect())
    sizes = np.array(sizes, np.int64).reshape(-1, 2)
    runs = spark.createDataFrame(
        _slot_runs(plan_patterns(sizes[:, 0], sizes[:, 1], capacity // STEP), sizes[:, 0]),
        "run_size int, first_rank long, last_rank long, first_sequence long, slot int")
    placed = _ranked(pieces).join(F.broadcast(runs), (F.col("size") == F.col("run_size")) & F.col("rank").between(
        F.col("first_rank"), F.col("last_rank")))
    placed = placed.withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    places = placed.select("piece_id", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    # Hashing the places, a few bytes a piece, spares sorting the tokens.
    return tokens.join(places.hint("shuffle_hash"), "piece_id").select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
