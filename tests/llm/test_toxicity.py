"""Disguised words are read back, and scores hold on documents not learnt from. All texts are made up for the test."""

import itertools
import random

import numpy as np
import pytest

from eventide.llm.toxicity import (CLASS_OF, CLASSES, DISGUISED, KIND_OF, SPACED, WORD, Decoder, _codes, _may_be_spaced, _odd_tokens,
                                   _plain_words, toxicity_scores, trigram_counts)

PICK = random.Random(2)
PARTS = ["ka", "lo", "mir", "ten", "us", "ver", "so", "dal"]
BAD = ["grumpf", "zottel", "blarg"]
prose = lambda n: [PICK.choice(PARTS) + PICK.choice(PARTS) for _ in range(n)]


def with_word(word):
    words = prose(PICK.randint(5, 120))
    words.insert(PICK.randint(0, len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    toxic = [with_word(PICK.choice(BAD)) for _ in range(90)]
    rows = [(i, t) for i, t in enumerate(toxic + [" ".join(prose(PICK.randint(5, 120))) for _ in range(300)])]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(i, int(i < 90)) for i, _ in rows if i % 3], "doc_id long, toxic int")


def test_counts_and_readings(corpus):
    texts = [r["text"] for r in corpus[0].collect()]
    counts = trigram_counts(corpus[0].repartition(3))
    want = np.zeros((CLASSES,) * 3, np.int64)
    for text in texts:
        for three in zip(*(CLASS_OF[_codes(text)][i:] for i in range(3))):
            want[three] += 1
    assert (counts == want).all()
    decoder = Decoder(counts)
    for disguised, word in {"gr|_|mpf": None, "gruuumpf": "grumpf", "b l a r g": "blarg", "bl4rg": "blarg", "z.0.t.t.e.l": "zottel",
                            "so z o t t e l": "zottel", "ggrruummppff": "grumpf", "plain words": None, "$$$ wow!!! 1234": None}.items():
        assert word is None or word in decoder.words(disguised), disguised


def test_only_odd_places_are_searched():
    look = lambda text: (text, _codes(text), KIND_OF[_codes(text)])
    assert _odd_tokens(*look("plain words, a b c and 2 more\nbl4rg gruuumpf")) == {"bl4rg", "gruuumpf"}
    assert not _may_be_spaced(look("a word b word c word d word e")[2])
    for _ in range(3000):
        text = "".join(PICK.choice("aabé𝐚14$@! ._*-\n\x1c\u3000’") for _ in range(PICK.randint(0, 40)))
        assert _plain_words(text) == set(WORD.findall(text))
        assert {t for t in text.split() if DISGUISED.search(t)} == {t for t in _odd_tokens(*look(text)) if DISGUISED.search(t)}
        assert _may_be_spaced(look(text)[2]) or not SPACED.search(text)


def test_the_cheapest_path_is_found(corpus):
    decoder = Decoder(trigram_counts(corpus[0]))
    for text, spaced in (("b1@rrg", False), ("z 0 t t3l", True), ("k4loo", False)):
        paths = {}
        for choice in itertools.product(*decoder._options(text, spaced)):
            out = "".join(o for o, _ in choice)
            c = [0, 0, *CLASS_OF[[ord(x) for x in out + " "]].tolist()]
            paths[out] = min(paths.get(out, 1e9), sum(p for _, p in choice) + sum(decoder.cost[a][b][z] for a, b, z in zip(c, c[1:], c[2:])))
        assert decoder.read(text, spaced) == min(paths, key=paths.get).strip()


def test_scores(spark, corpus):
    docs, labels = corpus
    odd = [(1000, "so b l a r g ten"), (1001, "kalo gr*mpf " * 2), (1002, None), (1003, ""), (None, "zottel"), (None, "kalo"), (1004, "lo " * 30_000)]
    got = toxicity_scores(docs.union(spark.createDataFrame(odd, docs.schema)), labels).collect()
    by_doc = {r["doc_id"]: r for r in got if r["doc_id"] is not None}
    assert len(got) == 397 and all(0 <= r["score"] <= 1 for r in got)
    assert sum(by_doc[i]["predicted"] == (i < 90) for i in range(0, 390, 3)) == 130  # not learnt from
    assert [by_doc[i]["predicted"] for i in range(1000, 1005)] == [1, 1, 0, 0, 0]
    assert sorted(r["predicted"] for r in got if r["doc_id"] is None) == [0, 1]


def test_without_labels_or_documents(spark, corpus):
    none = corpus[1].where("false")
    assert {r["score"] for r in toxicity_scores(corpus[0], none).collect()} == {0.5}
    assert toxicity_scores(corpus[0].where("false"), corpus[1]).count() == 0
