"""Quality classifier: regularised quadratic discriminant analysis on document statistics.

Each class is a Gaussian over transformed statistics of the text. Its
covariance is shrunk towards the covariance within both classes, which keeps it
invertible when a class has few documents or a statistic never varies. The
model is small (a centre and a Cholesky factor per class) and is computed from
mergeable sums over every labelled document; scoring solves against the cached
factors, batch by batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import materialize

FEATURES = ["length", "word_length", "symbols", "capitals", "variety", "repeats", "punctuation"]
SYMBOLS, CAPITALS, MARKS = b"#*$%&|<>!@^~=+_{}[]\\", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:?"
#: Weight of the pooled covariance, and the variance added to each statistic.
SHRINKAGE, RIDGE = 0.2, 1e-3
#: Typical words added to every text, so that short ones are not extreme by chance.
PRIOR_WORDS = 20


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text; an empty one has the values of the added words alone."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n = len(words) + PRIOR_WORDS
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / n
    return [
        np.log1p(len(words)),
        np.log((sum(map(len, words)) + 5 * PRIOR_WORDS) / n),
        np.log1p(20 * share(SYMBOLS)),
        np.log1p(20 * share(CAPITALS)),
        # Distinct words grow as a power of the text's length, so their number is compared on a log scale.
        np.log((len(set(words)) + PRIOR_WORDS) / n),
        (len(lines) - len(set(lines))) / (len(lines) + 3),
        share(MARKS),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    @F.pandas_udf("array<double>")
    def measured(text: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in text], dtype=object)

    df = docs.select("doc_id", measured("text").alias("x"))
    return df.select("doc_id", *[F.col("x")[i].alias(name) for i, name in enumerate(FEATURES)])


@dataclass
class Discriminant:
    """Centres, inverse Cholesky factors and log weights of the classes 0 and 1."""

    centres: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 per row."""
        logs = [w - 0.5 * np.square((x - m) @ f.T).sum(axis=1)
                for m, f, w in zip(self.centres, self.factors, self.weights)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(stats: DataFrame, label: Column) -> Discriminant:
    """Fit on the rows of ``stats`` whose ``label`` is 0 or 1.

    A class without rows takes the centre and spread of the other one, so that
    only the classes' frequencies count.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    rows = stats.where(label.isin(0, 1)).groupBy(label.alias("label")).agg(
        F.count("*").alias("n"), F.array(*[F.avg(x) for x in FEATURES]).alias("m"),
        F.array(*[F.covar_pop(FEATURES[i], FEATURES[j]) for i, j in pairs]).alias("c")).collect()
    n, centres, spread = np.zeros(2), np.zeros((2, d)), np.tile(np.eye(d), (2, 1, 1))
    for row in rows:
        k = int(row["label"])
        n[k], centres[k] = row["n"], row["m"]
        for (i, j), c in zip(pairs, row["c"]):
            spread[k, i, j] = spread[k, j, i] = c
    for k in (0, 1):
        if not n[k]:
            centres[k], spread[k] = centres[1 - k], spread[1 - k]
    pooled = np.tensordot((n + 1) / (n + 1).sum(), spread, 1)
    covariance = (1 - SHRINKAGE) * spread + SHRINKAGE * pooled + RIDGE * np.eye(d)
    lower = np.linalg.cholesky(covariance)
    log_det = 2 * np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(centres, np.linalg.inv(lower), np.log((n + 1) / (n + 1).sum()) - 0.5 * log_det)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, quality).

    Returns doc_id, score (0 to 1, higher when quality 1 is likelier) and
    predicted (1 from ``threshold`` on). Only the text is an input of a score.
    Labels other than 0 and 1 are ignored; without labels every score is 0.5.
    Null and empty texts are scored like any other, by their statistics.
    """
    stats = materialize(document_statistics(docs), "document_statistics")
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").alias("quality")).distinct()
    model = fit(stats.join(known, F.col("doc_id") == F.col("labelled")), F.col("quality"))

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.column_stack(columns)))

    scored = stats.select("doc_id", score(*FEATURES).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
