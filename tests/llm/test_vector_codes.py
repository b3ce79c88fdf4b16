"""Codes and codebooks equal those of comparing every part with every entry in every round."""

import math

import numpy as np
import pytest

from eventide.llm.vector_codes import Assigner, compress_vectors, net_moves

PARTS, ENTRIES, ROUNDS = 4, 8, 4


def plain(rows, entries=ENTRIES):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // PARTS
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(PARTS)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    kept.sort(key=lambda r: r[0])
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(PARTS)]
    nearest = lambda part, book: min(range(len(book)), key=lambda j: (far(part, book[j]), j))
    for _ in range(ROUNDS):
        for p in range(PARTS):
            members = [[] for _ in books[p]]
            for _, v, _ in kept:
                members[nearest(cut(v)[p], books[p])].append(cut(v)[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, books[p])]
    out = []
    for i, v, label in kept:
        codes = [nearest(part, book) for part, book in zip(cut(v), books)]
        out.append((i, label, codes, sum(far(part, book[j]) for part, book, j in zip(cut(v), books, codes))))
    totals = {}
    for _, label, _, error in out:
        totals[label] = totals.get(label, 0) + error
    return [(*r, totals[r[1]]) for r in out], books


@pytest.mark.parametrize("spread, count", [(0.3, 300), (0.004, 200), (4000.0, 60), (0.5, 5)])
def test_equals_the_plain_method(spark, spread, count):
    made = np.random.default_rng(7)
    centres = made.normal(0, spread, (12, 16))
    rows = [(int(i) * 3, [float(x) for x in centres[i % 12] + made.normal(0, spread / 5, 16)], int(i) % 3 or None) for i in range(count)]
    rows += [(10_000, None, 1), (10_001, [None] * 16, 1), (10_002, [float("nan")] * 16, None), (10_003, [float("-inf")] * 16, 2)]
    rows += [(20_000 + i, rows[0][1], 9) for i in range(20)]  # copies
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    codes, books = compress_vectors(table, PARTS, ENTRIES, ROUNDS)
    want, want_books = plain(rows)
    assert books.tolist() == want_books
    got = sorted((r["vec_id"], r["label"], r["codes"], r["error"], r["label_error"]) for r in codes.collect())
    assert got == sorted(want, key=lambda r: r[0])


def test_bounds_spare_comparisons():
    made = np.random.default_rng(1)
    entries = made.integers(-4000, 4000, (32, 8))
    x = entries[made.integers(0, 32, 2000)] + made.integers(-50, 50, (2000, 8))
    state = np.zeros(2000, np.int64), np.zeros(2000), np.zeros(2000, np.int64)
    history = entries[None, None]
    assert len(Assigner(history).part(0, x, *state)) == 2000
    for step in (30, -30):  # there and back: the net move is none
        history = np.concatenate([history, history[-1:] + step])
    assert net_moves(history[:, 0])[0].max() == 0
    assert len(Assigner(history).part(0, x, *state)) == 0


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int, codes string"
    assert compress_vectors(spark.createDataFrame([], schema))[0].count() == 0
    rows = [(None, [1.0, 2.0, 3.0], None, ""), (1, [], 1, ""), (1, [0.5] * 5, 1, ""), (1, [3e38] * 5, None, "")]
    got = compress_vectors(spark.createDataFrame(rows, schema))[0].collect()
    assert len(got) == 4 and all(r["error"] == 0 for r in got)
