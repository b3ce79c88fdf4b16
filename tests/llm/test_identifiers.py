"""Rows that share an identifier or have none: none is lost, none loses text that is found nowhere else."""

from __future__ import annotations

import collections
import random

import pytest
import xxhash

import corpus_pipeline
from eventide.llm import exact_dedup, line_dedup, near_dedup, quality_rules, substring_dedup

PICK = random.Random(11)
WORDS = [f"word{i}" for i in range(400)]
prose = lambda n: " ".join(PICK.choice(WORDS) for _ in range(n))
PASSAGE = prose(25)
UNIQUE = [f"{prose(60)}\nline {i}\nshared line\n{prose(40)}" for i in range(12)]
#: (doc_id, text): ids missing, ids used twice, whole rows repeated, copies with and without an id.
ROWS = [(None, UNIQUE[0]), (None, UNIQUE[1]), (None, UNIQUE[1]), (5, UNIQUE[2]), (5, UNIQUE[3]), (6, UNIQUE[4]), (6, UNIQUE[4]),
        (None, UNIQUE[5]), (8, UNIQUE[5]), (9, f"{UNIQUE[6]} {PASSAGE}"), (None, f"{UNIQUE[7]} {PASSAGE}"), (11, None),
        (None, None), (12, "$$$ ### " * 80), (5, "$$$ ### " * 80), *((20 + i, t) for i, t in enumerate(UNIQUE[8:]))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "en", "s", 0) for r in ROWS], "doc_id long, text string, lang string, source string, n_chars long")


def text_sort(rows):
    return sorted(rows, key=str)


def test_exact_duplicates(docs):
    got = exact_dedup.exact_duplicates(docs).collect()
    groups = collections.defaultdict(list)
    for doc, text in ROWS:
        groups[(text or "").lower()].append(doc)
    want = [(doc, min((d for d in ids if d is not None), default=None), len(ids)) for ids in groups.values() for doc in ids]
    assert text_sort((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == text_sort(want)
    kept = collections.Counter(r["text_sha256"] for r in got if r["kept"])
    assert len(kept) == len(groups) and set(kept.values()) == {1}


def common_lines(rows, min_docs):
    """Kept text per row, by the plain rule; rows equal in both values are one document."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    seen = collections.Counter(k for _, text in {(d, t or "") for d, t in rows} for k in {key(x) for x in text.split("\n")} if k)
    return [(d, "\n".join(x for x in (t or "").split("\n") if not key(x) or seen[key(x)] < min_docs)) for d, t in rows]


@pytest.mark.parametrize("min_docs", [2, 10, 99])
def test_line_dedup(docs, min_docs):
    got = line_dedup.apply_bitmaps(docs, line_dedup.line_dedup(docs, min_docs)).collect()
    assert text_sort((r["doc_id"], r["text"]) for r in got) == text_sort(common_lines(ROWS, min_docs))


def test_repeated_substrings(docs):
    got = [(r["doc_id"], r["text"], r["repeats"]["kept_text"].split()) for r in substring_dedup.repeated_substrings(docs, 20).collect()]
    assert text_sort(r[:2] for r in got) == text_sort(ROWS)
    for text in UNIQUE[:5] + UNIQUE[8:]:  # in one document each
        assert all(kept == text.split() for _, t, kept in got if t == text)
    kept = collections.Counter(doc for doc, text, words in got if text == UNIQUE[5] and words)
    assert kept == {8: 1}
    assert [len(words) for doc, text, words in got if PASSAGE in (text or "")].count(len(UNIQUE[7].split())) == 1


def simhash(text):
    """A fingerprint counted bit by bit."""
    words = (text or "").lower().split()
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    got = near_dedup.near_duplicates(docs).collect()
    assert text_sort((r["doc_id"], r["fingerprint"] & (1 << 64) - 1) for r in got) == text_sort((d, simhash(t)) for d, t in ROWS)
    of_text = collections.defaultdict(set)
    for r in got:
        of_text[r["fingerprint"]].add(r["component_id"])
    assert {simhash(UNIQUE[5]): {8}, simhash(UNIQUE[1]): {None}, 0: {11}}.items() <= {k & (1 << 64) - 1: v for k, v in of_text.items()}.items()


def test_quality_rules_judge_each_row(docs):
    got = quality_rules.quality_rules(docs).collect()
    assert len(got) == len(ROWS)
    assert sorted(r["kept"] for r in got if r["doc_id"] == 5) == [False, True, True]


def test_pipeline_stages(spark, docs):
    stage = dict(corpus_pipeline.STAGES)
    rows = lambda df: text_sort((r["doc_id"], r["text"]) for r in df.collect())
    good = [r for r in ROWS if r[1] and "$$$" not in r[1]]
    assert rows(stage["quality rules"](spark, docs, "")) == text_sort(good)
    assert rows(stage["line dedup"](spark, docs, "")) == text_sort(common_lines(ROWS, 10))
    near = stage["near-duplicate removal"](spark, docs, "")
    assert near.columns == docs.columns
    once = collections.Counter(t for _, t in rows(near))
    assert set(once.values()) == {1} and set(UNIQUE[:6] + UNIQUE[8:]) <= set(once)
    passages = stage["substring dedup"](spark, docs, "").collect()
    assert len(passages) == len(ROWS) and all(r["n_chars"] == len(r["text"]) for r in passages)
    assert {t for t in UNIQUE[:6] + UNIQUE[8:]} <= {r["text"] for r in passages}
    packed = stage["packing"](spark, docs, "").collect()
    assert text_sort({(r["doc_id"], r["doc_tokens"]) for r in packed if r["doc_id"] is None}) and sum(
        r["start"] == 0 for r in packed) == len(ROWS)


def test_pipeline_stages_on_an_empty_table(spark, docs):
    nothing = docs.where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, "").count() == 0, name
