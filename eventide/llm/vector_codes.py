"""Vector compression by product quantization, with bounds that spare most distance computations.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry of its codebook. Codebooks are refined in rounds, as in k-means.
All codebooks so far are kept. A part remembers how far its second-nearest entry
was and in which round that was measured. Since then an entry has moved by the
distance between its two positions, however long its way was, so that the bound
stays tight: if the own entry is nearer than the second could have become, no
other needs a look. Other parts are compared with all entries. The result is that
of comparing every part with every entry in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import discard, materialize, with_group_sum

SCALE = 1024
#: Largest scaled component; squared distances then fit 64 bits.
LIMIT = 1 << 24
#: Components below this give distances that doubles hold exactly.
EXACT = 1 << 20
#: Vectors compared with a codebook at a time.
BLOCK = 4096
STATE = "codes array<int>, reach array<double>, stamp array<int>"


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and ``v``, the components times 1024 rounded down; rows with a null or non-finite component go."""
    v = F.col("embedding")
    usable = v.isNotNull() & F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int")
    return vectors.where(usable).select("vec_id", "label", F.transform(v, whole).alias("v"))


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row to every entry."""
    if max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)) < EXACT:
        x, c = x.astype(float), entries.astype(float)
        return np.square(x).sum(axis=1)[:, None] - 2 * (x @ c.T) + np.square(c).sum(axis=1)
    return np.stack([np.square(x - c).sum(axis=1) for c in entries], axis=1)


def _scan(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the lower number on ties, and the distance of the second-nearest."""
    nearest, second = np.empty(len(x), np.int64), np.full(len(x), np.inf)
    for at in range(0, len(x), BLOCK):
        d = _distances(x[at:at + BLOCK], entries).astype(float)
        nearest[at:at + BLOCK] = d.argmin(axis=1)
        if len(entries) > 1:
            second[at:at + BLOCK] = np.sqrt(np.partition(d, 1, axis=1)[:, 1])
    return nearest, second


def net_moves(history: np.ndarray) -> np.ndarray:
    """Per past round and entry, the farthest that any other entry now lies from where it was then."""
    moved = np.sqrt(np.square((history[-1] - history).astype(float)).sum(axis=2))
    if moved.shape[1] == 1:
        return np.zeros_like(moved)
    two = np.sort(moved, axis=1)[:, -2:]
    return np.where(moved == two[:, 1:], two[:, :1], two[:, 1:])


class Assigner:
    """Assigns parts to the newest codebooks. ``history`` is (round, part, entry, position)."""

    def __init__(self, history: np.ndarray):
        self.history, self.now = history, len(history) - 1
        self.moves = [net_moves(history[:, p]) for p in range(history.shape[1])]

    def part(self, p: int, x: np.ndarray, code: np.ndarray, reach: np.ndarray, stamp: np.ndarray) -> np.ndarray:
        """Update the state of part ``p`` in place; returns the rows compared with all entries."""
        entries = self.history[self.now, p]
        if self.now:
            own = np.sqrt(np.square(x - entries[code]).sum(axis=1).astype(float))
            # The margin covers rounding of square roots; ties count as doubtful.
            doubtful = np.flatnonzero(own * (1 + 1e-9) + 1e-6 >= reach - self.moves[p][stamp, code])
        else:
            doubtful = np.arange(len(x))
        code[doubtful], reach[doubtful] = _scan(x[doubtful], entries)
        stamp[doubtful] = self.now
        return doubtful

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = self.history.shape[1:]
        for batch in batches:
            n = batch.num_rows
            v = _matrix(batch.column("v"), parts * width)
            state = [_matrix(batch.column(c), parts) if self.now else np.zeros((n, parts), kind)
                     for c, kind in (("codes", np.int64), ("reach", float), ("stamp", np.int64))]
            error = np.zeros(n, np.int64)
            for p in range(parts):
                x = v[:, p * width:(p + 1) * width]
                self.part(p, x, *(s[:, p] for s in state))
                error += np.square(x - self.history[self.now, p][state[0][:, p]]).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "v")), *(_lists(s, kind) for s, kind in zip(
                    state, (pa.int32(), pa.float64(), pa.int32()))), pa.array(error)],
                ["vec_id", "label", "v", "codes", "reach", "stamp", "error"])


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of one length as rows; shorter ones end in zeros."""
    values = lists.flatten().to_numpy()
    values = values.astype(np.int64 if values.dtype.kind == "i" else float)
    sizes = lists.value_lengths().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width).copy()
    out = np.zeros((len(sizes), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()).cast(kind))


def _sums(assigned: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Number and component sums of the parts of every entry."""
    parts, k, width = shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, k, width + 1), np.int64)
        for batch in batches:
            v, codes = _matrix(batch.column(0), parts * width), _matrix(batch.column(1), parts)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], np.c_[v[:, p * width:(p + 1) * width], np.ones(len(v), np.int64)])
        cell = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()[cell])], ["cell", "total"])

    rows = assigned.select("v", "codes").mapInArrow(partial, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect()
    sums = np.zeros(parts * k * (width + 1), np.int64)  # bounded by the size of the codebooks
    for cell, total in rows:
        sums[cell] = total
    sums = sums.reshape(parts, k, width + 1)
    return sums[:, :, -1], sums[:, :, :-1]


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label) and the codebooks, as (part, entry, position).

    Components become whole numbers, 1024 times as large and rounded down; those
    beyond 16384 count as that. Rows whose vector is null or has a null or
    non-finite component are left out. Codebooks start as the vectors with the
    ``entries`` smallest identifiers; rows without one come last. A vector
    shorter than the longest, or than a multiple of ``parts``, counts as if it
    ended in zeros. Rows may share an identifier.

    The table has one row per vector: vec_id, label, codes (array of entry
    numbers), error (squared distance between the vector and its entries) and
    label_error (the same over all vectors with that label, nulls together).
    Other columns are ignored; an empty table gives empty results.
    """
    rows = materialize(scaled_vectors(vectors), "scaled_vectors")
    longest = rows.agg(F.max(F.size("v"))).first()[0]
    width = max(1, -(-(longest or 0) // parts))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").toArrow()
    if not first.num_rows:
        return rows.select("vec_id", "label", F.lit(None).cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"),
                           F.lit(0).cast("long").alias("label_error")), np.zeros((parts, 0, width), np.int64)
    book = _matrix(first.column(0).combine_chunks(), parts * width).reshape(-1, parts, width).swapaxes(0, 1)
    history = book[None]
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, " \
             f"v array<int>, {STATE}, error long"
    for _ in range(rounds + 1):
        assigned = materialize(rows.mapInArrow(Assigner(history), schema), "vector_codes")
        discard(rows)
        rows = assigned
        if len(history) <= rounds:
            counts, sums = _sums(rows, book.shape)
            book = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], book)
            history = np.concatenate([history, book[None]])
    return with_group_sum(rows.select("vec_id", "label", "codes", "error"), "label", "error", "vec_id", "label_error"), book


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
