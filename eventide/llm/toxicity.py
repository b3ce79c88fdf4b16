"""Toxicity scores that see through disguised spelling.

Whoever writes ``1d10t``, ``i d i o t`` or ``idiooot`` sends a word through a noisy
channel. Such places are turned into a lattice of possible readings, and the path
that a character language model of the corpus likes best is taken (Viterbi). All
other letters have one reading, themselves, and need no search.

Words of the restored text are then weighed by how much more often labelled toxic
documents have them. A logistic model scores a document by its three weightiest
words and its number of different words, since long texts hit odd words by chance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import materialize

#: Letters that a sign may stand for.
READINGS = {"0": "o", "1": "il", "3": "eé", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
            "|": "il", "+": "t", "*": "aeiou"}
#: Costs in the lattice, as negative log probabilities: a sign read as a letter or left alone, a letter doubled, a space kept.
AS_LETTER, AS_SIGN, DOUBLED, KEPT_SPACE = 1.0, 6.0, 0.7, 2.0
#: Character classes of the language model: 0 is no letter, then a-z, accented Latin letters, digits and other letters.
CLASSES, DIGIT, OTHER = 64, 59, 60
WORD = re.compile(r"[^\W\d_]+")
SPACED = re.compile(r"(?<![^\W_])[^\W_$@!](?:[ ._*-]{1,3}[^\W_]|[ ._*-]{1,3}[$@!]){3,}(?![^\W_])")
SIGNS = re.escape("".join(READINGS))
#: A token with signs among its letters (but no row of equal signs at its end), a letter three times in a row or three double letters.
DISGUISED = re.compile(rf"[^\W\d_][{SIGNS}]{{1,3}}[^\W\d_]|^[{SIGNS}]{{1,2}}[^\W\d_]|[^\W\d_][013457$@]$|([^\W\d_])\1\1|(?:([^\W\d_])\2){{3}}")
#: Weight of the words that a model may learn: those in at least this share of the toxic documents, and in two.
LEAST_SHARE, LEAST_DOCS = 0.001, 2
TOP = 3


def _class_table() -> np.ndarray:
    table = np.array([OTHER if chr(c).isalpha() else DIGIT if chr(c).isdigit() else 0 for c in range(1 << 16)], np.int64)
    table[ord("a"):ord("z") + 1] = range(1, 27)
    table[0xDF:0xFF] = np.where(table[0xDF:0xFF] > 0, np.arange(27, 59), 0)
    return table


CLASS_OF = _class_table()
#: What a character may be: one bit each in one byte, so that whole texts are looked up fast.
LETTER, SIGN, WORD_PART, SPACED_PART, SPACE = 1, 2, 4, 8, 16


def _kind_table() -> np.ndarray:
    chars = [chr(c) for c in range(1 << 16)]
    word_part = np.array([c.isalnum() for c in chars])
    # The last one stands for all code points beyond, which may be letters.
    spaced_part = word_part | np.isin(chars, ["$", "@", "!", chars[-1]])
    return ((CLASS_OF % DIGIT > 0) * LETTER + np.isin(chars, [*READINGS]) * SIGN + word_part * WORD_PART
            + spaced_part * SPACED_PART + np.array([c.isspace() for c in chars]) * SPACE).astype(np.uint8)


KIND_OF = _kind_table()
#: For UTF-8 bytes: puts a space for all ASCII characters but letters.
ONLY_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def _codes(text: str) -> np.ndarray:
    """Code points between two spaces; those beyond 16 bits count as the last one."""
    return np.minimum(np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4"), (1 << 16) - 1)


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each three character classes follow one another in all texts."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                c = CLASS_OF[_codes((text or "").lower())]
                np.add.at(counts, (c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], 1)
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(counts[cell])], ["cell", "n"])

    counts = np.zeros(CLASSES ** 3, np.int64)
    rows = docs.select("text").mapInArrow(partial, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    for cell, n in rows.collect():  # bounded by the number of cells
        counts[cell] = n
    return counts.reshape((CLASSES,) * 3)


def _may_be_spaced(kind: np.ndarray) -> bool:
    """Whether four characters follow one another with at most three others between each two, as :data:`SPACED` needs."""
    at = np.flatnonzero((kind[1:-1] & SPACED_PART > 0) & ((kind[:-2] | kind[2:]) & WORD_PART == 0))
    return bool((at[3:] - at[:-3] <= 12).any())


def _odd_tokens(text: str, codes: np.ndarray, kind: np.ndarray) -> set[str]:
    """The tokens that have a sign beside a letter, or letters in rows: all that :data:`DISGUISED` can find, and some more."""
    part, sign = kind & SPACED_PART > 0, kind & SIGN > 0
    twice = part[1:] & (codes[1:] == codes[:-1])
    odd = (part[:-1] & sign[1:]) | (sign[:-1] & part[1:])
    odd[:-1] |= twice[1:] & twice[:-1]
    odd[:-4] |= twice[4:] & twice[2:-2] & twice[:-4]
    spaces = np.flatnonzero(kind & SPACE)
    after = np.unique(np.searchsorted(spaces, np.flatnonzero(odd)))
    return {text[start:end - 1] for start, end in zip(spaces[after - 1].tolist(), spaces[after].tolist())}


def _plain_words(text: str) -> set[str]:
    """What :data:`WORD` finds in a lower-cased text. Only words with other than ASCII letters need the pattern."""
    found = set(text.encode("utf-8", "surrogatepass").translate(ONLY_LETTERS).decode("utf-8", "surrogatepass").split())
    other = [word for word in found if not word.isascii()]
    found.difference_update(other)
    found.update(WORD.findall(" ".join(other)))
    return found


class Decoder:
    """Finds the likeliest reading of disguised words."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        pairs = counts.sum(axis=0) + 0.1
        likely = pairs / pairs.sum(axis=1, keepdims=True)
        self.cost = (-np.log((counts + 5 * likely) / (counts.sum(axis=2, keepdims=True) + 5))).tolist()
        self.read = lru_cache(1 << 14)(self._read)

    def __reduce__(self):
        return Decoder, (self.counts,)

    def _options(self, text: str, spaced: bool) -> Iterator[list[tuple[str, float]]]:
        at = 0
        while at < len(text):
            c, end = text[at], at + 1
            if spaced and c in " ._*-":
                while text[end] in " ._*-":
                    end += 1
                yield [("", 0.0), (" ", KEPT_SPACE if end == at + 1 else 0.0)]
            elif c in READINGS:
                yield [(c, AS_SIGN), *((x, AS_LETTER) for x in READINGS[c])]
            else:
                while end < len(text) and text[end] == c:
                    end += 1
                yield [(c, 0.0)] if end == at + 1 else [(c, 0.0), (c + c, DOUBLED)]
            at = end

    def _read(self, text: str, spaced: bool) -> str:
        """The cheapest path; a state is the last two classes, a path a chain of (before, text)."""
        states = {(0, 0): (0.0, None)}
        for options in [*self._options(text, spaced), [(" ", 0.0)]]:
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (spent, path) in states.items():
                for out, cost in options:
                    x, y, total = a, b, spent + cost
                    for c in out:
                        z = int(CLASS_OF[min(ord(c), (1 << 16) - 1)])
                        total += self.cost[x][y][z]
                        x, y = y, z
                    if (x, y) not in after or total < after[x, y][0]:
                        after[x, y] = (total, (path, out))
            states = after
        path, parts = min(states.values(), key=lambda s: s[0])[1], []
        while path:
            path, out = path
            parts.append(out)
        return "".join(reversed(parts)).strip()

    def restored(self, text: str) -> list[str]:
        """Likeliest readings of the disguised places of a lower-cased text."""
        codes = _codes(text)
        kind = KIND_OF[codes]
        letter, sign, drawn = kind & LETTER > 0, kind & SIGN > 0, kind & (LETTER | SIGN) > 0
        alone = drawn[1:-1] & ~drawn[:-2] & ~drawn[2:]  # the text is between two spaces
        # Most texts have no such place, which whole-array tests tell faster than patterns do.
        beside = (letter[:-1] & sign[1:]).any() or (sign[:-1] & letter[1:]).any()
        twice = letter[1:] & (codes[1:] == codes[:-1])
        rows = (twice[1:] & twice[:-1]).any() or (twice[4:] & twice[2:-2] & twice[:-4]).any()
        found = []
        if np.count_nonzero(alone) > 3 and _may_be_spaced(kind):
            for m in SPACED.finditer(text):  # the first letter may be a word of its own
                found += [self.read(m.group(), True), self.read(m.group()[1:].lstrip(" ._*-"), True)]
        if beside or rows:
            found += [self.read(token, False) for token in _odd_tokens(text, codes, kind) if DISGUISED.search(token)]
        return found

    def words(self, text: str | None) -> set[str]:
        """The different words of a text, lower-cased, and those that it hides."""
        text = (text or "").lower()
        found = _plain_words(text)
        for reading in self.restored(text):
            found.update(WORD.findall(reading))
        return found


@dataclass
class ToxicWords:
    """How many labelled documents of each class have a word, and the weights of the logistic model."""

    toxic: dict[str, int]
    clean: dict[str, int]
    n_toxic: int
    n_clean: int
    weights: np.ndarray

    def features(self, words: set[str] | list[str], own_label: int | None = None) -> list[float]:
        """``own_label`` takes a document's own contribution out again, so that models can be fitted on the same documents."""
        top = [0.0] * TOP
        share = (self.n_toxic + 1) / (self.n_toxic + self.n_clean + 2)
        for word in self.toxic.keys() & words:
            a = self.toxic.get(word, 0) - (own_label == 1)
            if a < LEAST_DOCS:
                continue
            b = self.clean.get(word, 0) - (own_label == 0)
            odds = math.log((a + share / 2) / (self.n_toxic + 0.5) * (self.n_clean + 0.5) / (b + 0.5))
            top.append(odds * a / (a + 3))
        return [1.0, *sorted(top, reverse=True)[:TOP], math.log1p(len(words))]

    def score(self, words: set[str]) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, float(np.dot(self.features(words), self.weights))))))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, held back a little towards 0 except for the constant."""
    w, keep = np.zeros(x.shape[1]), np.r_[1e-3, np.ones(x.shape[1] - 1)]
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(keep), x.T @ (y - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def learn(docs: DataFrame, labels: DataFrame, decoder: Decoder, fit_docs: int) -> ToxicWords:
    """Count words in ``fit_docs`` labelled documents at most, and fit the logistic model on the same ones."""
    shared = docs.sparkSession.sparkContext.broadcast(decoder)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(
                [sorted(shared.value.words(t)) for t in batch.column(2).to_pylist()], pa.list_(pa.string()))], ["doc_id", "toxic", "words"])

    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int")).distinct()
    known = materialize(known.orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(fit_docs), "known_labels")
    # Bounded by ``fit_docs``, and it spares moving the texts.
    texts = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("labelled", "toxic", "text")
    rows = materialize(texts.mapInArrow(words, "doc_id long, toxic int, words array<string>"), "labelled_words")
    sizes = dict(rows.groupBy("toxic").count().collect())
    of_class = lambda label: rows.where(F.col("toxic") == label).select(F.explode("words").alias("word")).groupBy("word").count()
    # Bounded: so many words can each be in a thousandth of the toxic documents as a thousand documents have.
    often = materialize(of_class(1).where(F.col("count") >= max(LEAST_DOCS, LEAST_SHARE * sizes.get(1, 0))), "toxic_words")
    toxic = dict(often.select("word", "count").collect())
    clean = dict(of_class(0).join(often.select("word"), "word", "left_semi").select("word", "count").collect())
    model = ToxicWords(toxic, clean, sizes.get(1, 0), sizes.get(0, 0), np.zeros(TOP + 2))
    given = docs.sparkSession.sparkContext.broadcast(model)

    @F.udf("array<double>")
    def features(words, toxic):
        return given.value.features(words, toxic)

    sample = rows.select("toxic", features("words", "toxic").alias("x")).collect()
    if sizes.get(0) and sizes.get(1):
        model.weights = _logistic(np.array([r["x"] for r in sample]), np.array([r["toxic"] for r in sample], float))
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, fit_docs: int = 50_000) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, toxic).

    Returns doc_id, score (0 to 1, higher when toxic 1 is likelier) and
    predicted (1 from ``threshold`` on). Only the text is an input of a score.
    The language model counts all texts. The weights of words are learnt from
    ``fit_docs`` labelled documents at most, chosen by the hash of their doc_id.
    Labels other than 0 and 1 are ignored; without labels of both kinds every
    score is 0.5. Null and empty texts are texts without words. Rows may share a
    doc_id or have none. Other columns are ignored.
    """
    decoder = Decoder(trigram_counts(docs))
    model = learn(docs, labels, decoder, fit_docs)
    shared = docs.sparkSession.sparkContext.broadcast((decoder, model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, model = shared.value
        for batch in batches:
            scores = [model.score(decoder.words(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double").select(
        "doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
