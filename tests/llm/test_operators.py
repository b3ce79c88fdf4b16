"""Corpus operators against plain Python versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import (chat_format, exact_dedup, line_dedup, near_dedup, packing, quality_classifier, quality_rules,
                          queries, sharding, substring_dedup)

PICK = random.Random(5)
WORDS = [f"w{i}" for i in range(60)]
PASSAGE = " ".join(f"p{i}" for i in range(30))
TEXTS = [" ".join(PICK.choice(WORDS) for _ in range(n)) for n in (3, 12, 40, 200, 3000)]
TEXTS += [TEXTS[2], TEXTS[2].upper(), None, "", " \n\t", "É é", f"start {PASSAGE} end", f"other\n{PASSAGE}\nlast", PASSAGE * 2,
          "a b " * 40, "same line\nx1", " SAME line \nx2", "same line\nsame line"]
DOCS = [(i * 3, t, "en" if i % 2 else None, "s", -1, "x") for i, t in enumerate(TEXTS)]
# The last two columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_words int, fingerprint string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3)


def by_doc(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert set(rows) == {d[0] for d in DOCS}
    return rows


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(docs):
    groups = collections.defaultdict(list)
    for doc, text, *_ in DOCS:
        groups[lower(text)].append(doc)
    for keep, best in (("smallest", min), ("largest", max)):
        got = by_doc(exact_dedup.exact_duplicates(docs, keep))
        for ids in groups.values():
            assert {(got[i]["keep_id"], got[i]["group_size"]) for i in ids} == {(best(ids), len(ids))}
            assert [i for i in ids if got[i]["kept"]] == [best(ids)]


def test_fingerprints_within_three_bits_share_a_key():
    prints = np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64)
    flips = [sum(1 << b for b in PICK.sample(range(64), PICK.randint(0, 3))) for _ in prints]
    rows, keys = near_dedup.match_keys(prints)
    other_rows, other_keys = near_dedup.match_keys(prints ^ np.array(flips, np.uint64))
    a, b = collections.defaultdict(set), collections.defaultdict(set)
    for table, r, k in ((a, rows, keys), (b, other_rows, other_keys)):
        for i, key in zip(r.tolist(), k.tolist()):
            table[i].add(key)
    assert all(a[i] & b[i] for i in range(len(prints)))


def test_near_duplicates(docs):
    got = by_doc(near_dedup.near_duplicates(docs))
    prints = {d: near_dedup.fingerprint(t, 3) for d, t, *_ in DOCS}
    group = {d: d for d in prints}
    for _ in prints:  # as many rounds as the longest chain needs
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {d: r["component_id"] for d, r in got.items()} == group


def test_repeated_substrings(docs):
    seen, want = set(), {}
    for doc, text, *_ in DOCS:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            if (window := tuple(words[k:k + 20])) in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        want[doc] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    for bits in (24, 8):  # an overfilled sketch changes nothing
        got = by_doc(substring_dedup.repeated_substrings(docs, 20, cell_bits=bits))
        assert {d: (r["repeats"]["n_words"], r["repeats"]["n_removed"], r["repeats"]["kept_text"].encode().split())
                for d, r in got.items()} == want


def test_line_dedup(docs):
    got = by_doc(line_dedup.apply_bitmaps(docs, line_dedup.line_dedup(docs, min_docs=3)))
    assert [got[3 * i]["text"] for i in (15, 16, 17)] == ["x1", "x2", ""]
    got = by_doc(line_dedup.apply_bitmaps(docs, line_dedup.line_dedup(docs, min_docs=3, keep_first=True)))
    assert [got[3 * i]["text"] for i in (15, 16, 17)] == ["same line\nx1", "x2", ""]
    assert got[21]["text"] == "" and got[27]["text"] == " \n\t"


def test_quality_rules_reject_junk_and_keep_prose(spark):
    prose = [(i, " ".join(PICK.choice(WORDS) + "abc" for _ in range(150)), "en", "s") for i in range(80)]
    junk = [(100, "$$$ ### " * 3 + " ".join(f"$$${i}###" for i in range(200)), "en", "s"), (101, None, None, None),
            (102, "the same five words again " * 30, "en", "s")]
    got = {r["doc_id"]: r for r in quality_rules.quality_rules(
        spark.createDataFrame(prose + junk, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i]["kept"] for i in range(80))
    assert not any(got[i]["kept"] for i in (100, 101, 102))
    assert got[102]["n_repeat_words"] == 150 and got[101]["base_failed"]


def test_quality_scores(spark):
    good = [(i, " ".join(PICK.choice(WORDS) for _ in range(PICK.randint(30, 90)))) for i in range(0, 100)]
    bad = [(i, "BUY NOW!!! $$$ " * PICK.randint(5, 20)) for i in range(100, 200)]
    docs = spark.createDataFrame(good + bad + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(0, 200, 2)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_classifier.quality_scores(docs, labels).collect()}
    assert len(got) == 201 and all(0 <= r["score"] <= 1 for r in got.values())
    assert sum(got[i]["predicted"] == (i < 100) for i in range(1, 200, 2)) >= 97


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*TEXTS, "two  spaces \n here ", " it's  odd\n\n x", "日本 🙂 1234"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=256).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[doc], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids"] == ids[r["start"]:at]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_packing_encodes_every_different_word_once(monkeypatch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer, encoded = packing.Tokenizer(ranks), []
    encode = tokenizer.encode
    # Texts made up for the test; some have runs of white space, which are not cut into words.
    texts = [f"No. {i % 7} it's {'word ' * 50}end\n\n next" for i in range(300)] + ["", " ", " a", "a  b \n c ", "\u3000 x"]
    want = [encode(text).tobytes() for text in texts]
    monkeypatch.setattr(tokenizer, "encode", lambda text: (encoded.append(len(text)), encode(text))[1])
    assert list(tokenizer.ids(pa.array(texts))) == want
    assert sum(encoded) < sum(map(len, texts)) / 50


def test_packing_keeps_the_tokens_of_rows_that_share_an_identifier(spark, tmp_path):
    texts = [(1, "one text"), (1, "another text here"), (None, "no identifier"), (None, "none here either"), (2, "w " * 3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = packing.Tokenizer(ranks).encode
    want = [(doc, at, ids[at:at + 2048]) for doc, text in texts for ids in [[*encode(text), 1]] for at in range(0, len(ids), 2048)]
    got = [(r["doc_id"], r["start"], r["ids"]) for r in packing.pack_documents(docs, ranks).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    digests = [(r["doc_id"], r["start"], r["ids_crc32"]) for r in queries.packed_documents(spark, str(tmp_path)).collect()]
    assert sorted(digests, key=str) == sorted(
        ((doc, at, zlib.crc32(np.array(ids, "<u4").tobytes())) for doc, at, ids in want), key=str)


def test_shards_keep_the_limit(spark):
    rows = [(i, "x" * PICK.randint(0, 400)) for i in range(500)] + [(7777, "y" * 9000), (8888, None)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5000).collect()
    shards = collections.defaultdict(list)
    for r in got:
        shards[r["shard_id"]].append(r)
    assert len(got) == len(rows) and len(shards) > 20
    for name, members in shards.items():
        size = sum(r["bytes"] for r in members)
        assert size == members[0]["shard_bytes"] and (size <= 5000 or len(members) == 1)
        assert not any(other != name and other.startswith(name) for other in shards)


def test_written_shards_hold_every_row(spark):
    rows = [(i, "x" * PICK.randint(0, 400), "en") for i in range(200)] + [(7, "again", None), (None, "no identifier", "en"), (8888, None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for limit in (5000, 1 << 20):
        written = sharding.write_shards(docs, limit)
        got = written.collect()
        assert sorted(((r["doc_id"], r["text"], r["lang"]) for r in got), key=str) == sorted(rows, key=str)
        assigned = {(r["doc_id"], r["shard_id"]) for r in sharding.shard_documents(docs, limit).collect()}
        assert {(r["doc_id"], r["shard_id"]) for r in got} == assigned
        assert len(written.inputFiles()) == len({shard for _, shard in assigned})


def test_chat_round_trip():
    # Made-up turns that contain control strings of chat templates.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\/s> <|end|>\n<|turn|>user\n"), ("system", ""), ("a\nb", "<<SYS>>")]
    text, spans = chat_format.render(turns)
    assert chat_format.read_turns(text) == turns
    assert chat_format.learned_text(text, spans) == turns[1][1]
    assert text.count(chat_format.START) == len(turns)


def test_chat_layouts(spark):
    records = ['{"prompt": "a", "response": "b"}', '{"instruction": "a", "input": "", "output": "b"}',
               '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}',
               '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}', '{"odd": 1}', "{", None]
    df = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    got = {r["conv_id"]: r for r in chat_format.format_chats(df).collect()}
    assert [chat_format.read_turns(got[i]["formatted"]) for i in range(4)] == [[("user", "a"), ("assistant", "b")]] * 4
    assert [got[i]["layout"] for i in (4, 5, 6)] == [None] * 3


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact_dedup.exact_duplicates(empty), near_dedup.near_duplicates(empty), quality_rules.quality_rules(empty),
                   line_dedup.line_dedup(empty), substring_dedup.repeated_substrings(empty, cell_bits=22),
                   sharding.shard_documents(empty, 100), packing.pack_documents(empty, ranks),
                   quality_classifier.quality_scores(empty, labels)):
        assert result.count() == 0
