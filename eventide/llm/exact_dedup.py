"""Exact dedup by content sort.

Normalised texts are range-partitioned at sampled splitters and sorted, spilling
to disk where needed, so equal texts become neighbours. Each text is compared in
full with the one before it. The range key ends in the document's identifier:
copies by the million spread over many partitions, and only the runs at partition
edges, two per partition at most, are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import ascii_lower, materialize, text_or_empty

#: Leading characters that place a text in the sort; splitters stay this small, however long the texts.
LEAD_CHARS = 32
RUN_SCHEMA = "doc_id long, keep_id long, group_size long, first_row boolean, text_sha256 string, edge boolean, head boolean"


def _run_rows(runs: list[tuple[pa.Array, str, bool]], largest: bool) -> pa.RecordBatch:
    """One row per document of finished runs, each given as (identifiers, digest, at a partition edge)."""
    sizes = np.array([len(ids) for ids, _, _ in runs])
    ids = pa.concat_arrays([ids for ids, _, _ in runs])
    known, values = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    heads = np.r_[0, np.cumsum(sizes)[:-1]]
    spread = lambda per_run: np.repeat(per_run, sizes)
    head = np.zeros(len(ids), bool)
    head[heads] = True
    first = head | np.r_[True, (values[1:] != values[:-1]) | (known[1:] != known[:-1])]
    # Rows without an identifier stand back: they name a run only if it has no other rows.
    end = np.iinfo(np.int64).min if largest else np.iinfo(np.int64).max
    keep = (np.maximum if largest else np.minimum).reduceat(np.where(known, values, end), heads)
    nameless = ~np.logical_or.reduceat(known, heads)
    digests = pa.array([sha for _, sha, _ in runs], pa.string()).take(pa.array(spread(np.arange(len(runs)))))
    return pa.RecordBatch.from_arrays([
        ids, pa.array(spread(keep), mask=spread(nameless)), pa.array(spread(sizes)), pa.array(first), digests,
        pa.array(spread([edge for _, _, edge in runs])), pa.array(head)],
        ["doc_id", "keep_id", "group_size", "first_row", "text_sha256", "edge", "head"])


def _runs(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """Rows of each run of equal neighbours; a run is held as identifiers, never as texts."""
    ids: list[pa.Array] = []
    text, sha, edge = None, "", True
    for batch in batches:
        if not batch.num_rows:
            continue
        docs, texts, digests = batch.column(0), batch.column(1), batch.column(2)
        same = np.r_[texts[0].as_py() == text, pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)]
        begin, done = 0, []
        for cut in np.flatnonzero(~same.astype(bool)).tolist():
            ids.append(docs[begin:cut])
            if run := [x for x in ids if len(x)]:
                done.append((pa.concat_arrays(run), sha, edge))
                edge = False
            ids, sha, begin = [], digests[cut].as_py(), cut
        ids.append(docs[begin:])
        text = texts[len(docs) - 1].as_py()
        if done:
            yield _run_rows(done, largest)
    if ids:
        yield _run_rows([(pa.concat_arrays(ids), sha, True)], largest)


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group rows of ``docs`` (doc_id, text) whose texts are equal but for the case of A-Z.

    Returns one row per input row: doc_id, keep_id (the group's smallest or
    largest identifier, as ``keep`` says), group_size, kept and text_sha256 (of
    the normalised text). A null text equals an empty one. Of rows that repeat
    both identifier and text, one is kept. Rows without an identifier are copies
    of those that have one; where none has, keep_id is null and one row is kept.
    Other columns are ignored.
    """
    largest = {"smallest": False, "largest": True}[keep]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", ascii_lower(text_or_empty(F.col("text"))).alias("norm"))
    order = [F.substring("norm", 1, LEAD_CHARS), F.xxhash64("norm")]
    texts = texts.select("doc_id", "norm", order[0].alias("lead"), order[1].alias("hash"))
    ordered = (texts.repartitionByRange(parts, "lead", "hash", "doc_id")
               .sortWithinPartitions("lead", "hash", "norm", "doc_id")
               .select("doc_id", "norm", F.sha2("norm", 256).alias("text_sha256")))
    runs = materialize(ordered.mapInArrow(lambda batches: _runs(batches, largest), RUN_SCHEMA), "equal_texts")
    # Bounded: a partition has one first and one last run.
    best = F.max("keep_id") if largest else F.min("keep_id")
    edges = runs.where("edge and head").groupBy("text_sha256").agg(
        best.alias("edge_keep"), F.sum("group_size").alias("edge_size")).withColumnRenamed("text_sha256", "edge_sha256")
    joined = runs.join(F.broadcast(edges), F.col("edge") & (F.col("text_sha256") == F.col("edge_sha256")), "left")
    keep_id = F.coalesce("edge_keep", "keep_id")
    return joined.select("doc_id", keep_id.alias("keep_id"), F.coalesce("edge_size", "group_size").alias("group_size"),
                         (F.col("first_row") & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"), "text_sha256")
