"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

A byte-pair encoding is the one sequence of pieces in which every two neighbours
are stable: encoded together, they stay as they are. That is a path problem over
(max, +) with the weights 0 (stable) and minus infinity, and it can be cut
anywhere. A chunk of a giant document is summed up by a small matrix: for each
piece that may lie across its left edge and each that may lie across its right
edge, whether a path joins them. The matrices combine associatively; they settle
which piece crosses each edge, and every chunk is then encoded on its own. The
ids are those that the whole text would get in one go.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import materialize, text_or_empty

#: Stands for a space inside pieces.
MARK = "▁"
CHUNK_CHARS = 1 << 15
#: Characters of its neighbours that a chunk sees; no piece is longer.
REACH = 64
#: Bytes of words and ids that a worker remembers, twice over, and characters encoded at a time: both bound its memory.
CACHE_BYTES, GROUP_CHARS = 6 << 20, 1 << 18
NEVER = -np.inf


class Pieces:
    """A SentencePiece model of the byte-pair type, for texts in which spaces are already marked."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(model_file, "rb") as data:
            spec = ModelProto.FromString(data.read())
        spec.normalizer_spec.add_dummy_prefix = False
        self.model = SentencePieceProcessor(model_proto=spec.SerializeToString())
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.names = {x for i, x in enumerate(names) if not (self.model.is_byte(i) or self.model.is_control(i))}
        # Pieces never run on into the next word, so words are encoded on their own and looked up when they recur.
        if any(re.search(f"[^{MARK}]{MARK}", x) for x in self.names) or max(map(len, self.names)) > REACH:
            raise ValueError(f"{model_file} has pieces of several words or of over {REACH} characters")
        self.words = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
        self.starts = re.compile(f"(?<=[^{MARK}]){MARK}")
        # Words met since the last change, and those before it; common words stay by being met again.
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.held = 0
        self.text_of = [b"" if self.model.is_control(i) else bytes([int(x[3:5], 16)]) if self.model.is_byte(i)
                        else x.replace(MARK, " ").encode() for i, x in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids per text. Words take many times the room of their text, so callers pass few characters at a time."""
        split = [self.words.findall(t) for t in texts]
        if self.held > CACHE_BYTES:
            self.earlier, self.recent, self.held = self.recent, {}, 0
        recent, earlier = self.recent, self.earlier
        known = [list(map(recent.get, ws)) for ws in split]
        missing = {w for ws, ids in zip(split, known) for w, i in zip(ws, ids) if i is None}
        new = []
        for word in missing:
            if ids := earlier.get(word):
                recent[word] = ids
            else:
                new.append(word)
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            recent[word] = array("i", ids).tobytes()
        self.held += sum(len(w) + len(recent[w]) for w in missing)
        return [np.frombuffer(b"".join([recent[w] if i is None else i for w, i in zip(ws, ids)]), "<i4") for ws, ids in zip(split, known)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of ids; the space that encoding puts in front is taken off again."""
        return [b"".join(map(self.text_of.__getitem__, i.tolist())).decode(errors="replace").removeprefix(" ") for i in ids]

    def _ids(self, text: str) -> list[int]:
        return self.model.encode(text)

    def stable(self, left: str, right: str) -> bool:
        return self._ids(left + right) == self._ids(left) + self._ids(right)

    def across(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Pieces that may cover the character before ``cut``, as (begin, end)."""
        return [(a, b) for a in range(max(0, cut - REACH), cut) for b in range(cut, min(len(text), a + REACH) + 1)
                if b > a and ((text[a:b] in self.names and len(self._ids(text[a:b])) == 1)
                              or (b == a + 1 and text[a] not in self.names))]

    def _joins(self, left: str, between: str, right: str) -> bool:
        """Whether the encoding of ``between`` is stable next to the pieces around it; empty strings are no pieces."""
        if not between:
            return not left or not right or self.stable(left, right)
        ids = self._ids(between)
        return ((not left or self._ids(left + between) == self._ids(left) + ids)
                and (not right or self._ids(between + right) == ids + self._ids(right)))

    def transfer(self, text: str, low: int, high: int, is_last: bool) -> np.ndarray:
        """0 where a piece across ``low`` and one across ``high`` are joined by a path, else minus infinity."""
        lefts = self.across(text, low) if low else [(0, 0)]
        rights = [(high, high)] if is_last else self.across(text, high)
        starts = [m.start() for m in self.starts.finditer(text, low, high)]
        if not starts:
            return np.array([[0.0 if a[1] <= b[0] and self._joins(text[a[0]:a[1]], text[a[1]:b[0]], text[b[0]:b[1]])
                              else NEVER for b in rights] for a in lefts])
        # A word starts in the chunk: what lies left of it and right of the last one can be judged apart.
        first, last = starts[0], starts[-1]
        left = [0.0 if e <= first and self._joins(text[s:e], text[e:first], "") else NEVER for s, e in lefts]
        right = [0.0 if s >= last and self._joins("", text[last:s], text[s:e]) else NEVER for s, e in rights]
        return np.add.outer(left, right)


@lru_cache(maxsize=1)
def pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def _groups(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``GROUP_CHARS`` characters of ``column``, and one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + GROUP_CHARS, "right")))
        yield batch.slice(at, end - at)
        at = end


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, "<i4")]).astype("<i4")))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The (max, +) product: two neighbouring chunks as one."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """The piece across each inner edge on the best path through all chunks, as its number there."""
    heads = [matrices[0]]
    for m in matrices[1:-1]:
        heads.append(combine(heads[-1], m))
    found, after = [], 0
    for head, m in zip(heads[::-1], matrices[:0:-1]):
        after = int((head[0] + m[:, after]).argmax())
        found.append(after)
    return found[::-1]


def _giant_ids(giant: DataFrame, model_file: str, chunk_chars: int) -> DataFrame:
    """``row`` and ids of texts of several chunks."""
    last = F.floor((F.length("marked") - 1) / chunk_chars)
    chunk = F.col("chunk") * chunk_chars
    begin = F.greatest(chunk - REACH, F.lit(0))
    chunks = giant.select("row", "marked", last.alias("last"), F.explode(
        F.sequence(F.lit(0).cast("long"), last)).alias("chunk")).select(
        "row", "chunk", (F.col("chunk") == F.col("last")).alias("is_last"), (chunk - begin).cast("int").alias("low"),
        F.substring("marked", begin + 1, chunk - begin + chunk_chars + REACH).alias("part"))

    @F.pandas_udf("n int, weights array<double>")
    def matrix(part: pd.Series, low: pd.Series, is_last: pd.Series) -> pd.DataFrame:
        model = pieces(model_file)
        found = [model.transfer(t, a, min(len(t), a + chunk_chars), z) for t, a, z in zip(part, low, is_last)]
        return pd.DataFrame({"n": [len(m) for m in found], "weights": [m.ravel() for m in found]})

    def edges(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        state = crossings([np.asarray(w).reshape(n, -1) for n, w in zip(rows["n"], rows["weights"])])
        return pd.DataFrame({"row": rows["row"], "chunk": rows["chunk"], "enter": [-1, *state], "leave": [*state, -1]})

    cuts = chunks.select("row", "chunk", matrix("part", "low", "is_last").alias("m")).select("row", "chunk", "m.*")
    cuts = cuts.groupBy("row").applyInPandas(edges, "row long, chunk long, enter int, leave int")

    @F.pandas_udf("array<int>")
    def traced(part: pd.Series, low: pd.Series, enter: pd.Series, leave: pd.Series) -> pd.Series:
        model, out = pieces(model_file), []
        for t, a, i, j in zip(part, low, enter, leave):
            # The piece across the right edge belongs to this chunk, the one across the left edge does not.
            start = model.across(t, a)[i][1] if i >= 0 else 0
            end = model.across(t, a + chunk_chars)[j] if j >= 0 else (len(t), len(t))
            out.append(np.concatenate(model.encode([t[start:end[0]], t[end[0]:end[1]]])))
        return pd.Series(out, dtype=object)

    ids = chunks.join(cuts, ["row", "chunk"]).select("row", "chunk", traced("part", "low", "enter", "leave").alias("ids"))
    return ids.groupBy("row").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("ids"))


def encode_documents(docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS, verify: bool = False) -> DataFrame:
    """Piece ids of every row of ``docs`` (doc_id, text): doc_id, text and ids (array of int).

    Spaces become part of pieces and one is put in front, as the models expect;
    characters outside the vocabulary become bytes. Null and empty texts have no
    ids. Other columns are ignored. Rows may share a doc_id or have none.

    With ``verify``, ids are decoded again where they are made. Instead of the
    text come ids_crc32 (of the ids as little-endian 32-bit numbers) and
    round_trip (whether decoding gave the text back).
    """
    if chunk_chars <= 2 * REACH:
        raise ValueError(f"a chunk must have over {2 * REACH} characters")
    marked = F.when(text_or_empty(F.col("text")) == "", "").otherwise(
        F.concat(F.lit(MARK), F.replace("text", F.lit(" "), F.lit(MARK))))
    checks = ", ids array<int>, ids_crc32 long, round_trip boolean" if verify else ", text string, ids array<int>"

    def finished(batch: pa.RecordBatch, text: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        if not verify:
            return pa.RecordBatch.from_arrays([batch.column(0), text, _id_lists(ids)], ["doc_id", "text", "ids"])
        same = [a == (b or "") for a, b in zip(pieces(model_file).decode(ids), text.to_pylist())]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), _id_lists(ids), pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()), pa.array(same, pa.bool_())],
            ["doc_id", "ids", "ids_crc32", "round_trip"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _groups(batch, 1):
                ids = pieces(model_file).encode([MARK + t.replace(" ", MARK) if t else "" for t in part.column(1).to_pylist()])
                yield finished(part, part.column(1), ids)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _groups(batch, 1):
                yield finished(part, part.column(1), [np.asarray(i, "<i4") for i in part.column(2).to_pylist()])

    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}{checks}"
    # Few texts have that many bytes, and only their characters need counting.
    is_giant = F.coalesce((F.octet_length("text") >= chunk_chars) & (F.length("text") >= chunk_chars), F.lit(False))
    short = docs.where(~is_giant).mapInArrow(encoded, schema)
    giant = materialize(docs.where(is_giant).withColumn("marked", marked)
                        .withColumn("row", F.monotonically_increasing_id()), "giant_texts")
    whole = giant.join(_giant_ids(giant, model_file, chunk_chars), "row").select("doc_id", "text", "ids")
    return short.unionByName(whole.mapInArrow(joined, schema) if verify else whole)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of its ``ids``."""

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([pieces(model_file).decode([i])[0] for i in ids], dtype=object)

    return encoded.withColumn("decoded", decoded("ids"))


def ids_checksum(ids: str) -> Column:
    """CRC-32 of an array of ids as little-endian 32-bit numbers."""

    @F.pandas_udf("long")
    def checksum(values: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(v, "<i4").tobytes()) for v in values], dtype="int64")

    return checksum(ids)
