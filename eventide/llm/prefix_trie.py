"""Trie of shared conversation openings: what serving or training could save by computing each opening once.

The turns of a conversation stand in columns by position. A ``ROLLUP`` over them
aggregates the openings of every length together, and ``grouping_id`` tells the
lengths apart. Longer conversations go on in further blocks of columns, each under
the name of the node that the block before ended in.

Figures of whole subtrees need no walk over the tree. Every node is credited to
its smallest member, which is also a member of all nodes above, so a second
``ROLLUP`` over these members adds up leaves, children and savings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import materialize, text_or_empty, words

#: Turns of a block.
WIDTH = 8
#: Identifiers that travel as one row to the digest of a node's members.
PIECE = 4096
TURNS = ", ".join(f"t{i}" for i in range(WIDTH))
LEVEL = f"({WIDTH} - bit_count(grouping_id()))"
#: A level counts only if a turn stands there; the top of a later block is the last level of the one before.
IS_NODE = f"(level = 0 AND block = 0) OR (level > 0 AND element_at(array({TURNS}), greatest(level, 1)) IS NOT NULL)"

OPENINGS_SQL = f"""
SELECT * FROM (
  SELECT block, key, {TURNS}, {LEVEL} AS level, min(conv_id) AS conv_id, count(*) AS n_convs,
    get(array({", ".join(f"count_if(last_level = {i})" for i in range(WIDTH + 1))}), {LEVEL}) AS n_ends,
    get(array({", ".join(f"min(w{i})" for i in range(WIDTH))}), {LEVEL} - 1) AS n_words
  FROM {{blocks}} GROUP BY block, key, ROLLUP({TURNS}))
WHERE {IS_NODE}"""

SUBTREES_SQL = f"""
SELECT conv_id, {WIDTH} * block + level AS depth, n_children, n_leaves, saved_tokens FROM (
  SELECT block, key, {TURNS}, {LEVEL} AS level, min(conv_id) AS conv_id, count_if(is_leaf) AS n_leaves,
    get(array({", ".join(f"count_if({WIDTH} * block + {i + 1} BETWEEN top AND n_turns)" for i in range(WIDTH + 1))}), {LEVEL})
      AS n_children,
    get(array({", ".join(f"sum(aggregate(own, 0L, (a, x) -> a + if(x.depth >= {WIDTH} * block + {i}, x.saved, 0L)))" for i in range(WIDTH + 1))}),
      {LEVEL}) AS saved_tokens
  FROM {{blocks}} GROUP BY block, key, ROLLUP({TURNS}))
WHERE {IS_NODE}"""


def _joined(ids, begin, count):
    return F.array_join(F.slice(ids, begin, count), "")


def _blocks(chats: DataFrame) -> DataFrame:
    """One row per conversation and block: its name so far, digests and words of its turns, and the level it ends at."""
    turn = lambda t: F.md5(F.concat_ws("\n", F.length(text_or_empty(t["role"])), text_or_empty(t["role"]), text_or_empty(t["text"])))
    chats = chats.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce(F.size("turns"), F.lit(0)).alias("size"), F.transform("turns", turn).alias("ids"),
        F.transform("turns", lambda t: F.size(words(text_or_empty(t["text"]))).cast("long")).alias("words"))
    chats = chats.withColumn("n_turns", F.greatest("size", F.lit(0)))
    last = F.greatest(F.ceil(F.col("n_turns") / WIDTH) - 1, F.lit(0)).cast("int")
    rows = chats.select("*", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    key = F.when(F.col("block") == 0, "").otherwise(F.aggregate(
        F.sequence(F.lit(1), F.greatest("block", F.lit(1))), F.lit(""),
        lambda name, i: F.md5(F.concat(name, _joined(F.col("ids"), (i - 1) * WIDTH + 1, F.lit(WIDTH))))))
    level = F.col("n_turns") - F.col("block") * WIDTH
    place = lambda i: F.col("block") * WIDTH + i
    return rows.select("conv_id", "n_turns", "block", key.alias("key"), F.when(level <= WIDTH, level).alias("last_level"),
                       *[F.get("ids", place(i)).alias(f"t{i}") for i in range(WIDTH)],
                       *[F.get("words", place(i)).alias(f"w{i}") for i in range(WIDTH)])


def _name(levels) -> F.Column:
    """Name of the node ``levels`` turns into a block."""
    turns = F.array(*[f"t{i}" for i in range(WIDTH)])
    return F.when(levels <= 0, F.col("key")).otherwise(F.md5(F.concat("key", _joined(turns, F.lit(1), F.greatest(levels, F.lit(0))))))


def member_digests(members: DataFrame) -> DataFrame:
    """``name`` and ``ends_sha256``: SHA-256 of the conv_ids under each name, ascending, between commas.

    Identifiers are sorted in many tasks and joined into long pieces there. Only
    pieces meet per name, and they stream through the digest one by one.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, same in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), lambda r: r[0]):
                ids = [i for _, i in same]
                rows += [(name, ids[at], ",".join(map(str, ids[at:at + PIECE]))) for at in range(0, len(ids), PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                zip(*rows) if rows else [[]] * 3, (pa.string(), pa.int64(), pa.string()))], ["name", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, sha = None, None
        for batch in batches:
            done = []
            for n, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if n != name:
                    done += [(name, sha.hexdigest())] if sha else []
                    name, sha = n, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["name", "ends_sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (name, sha.hexdigest())], ["name", "ends_sha256"])

    ordered = members.select("name", "conv_id").repartitionByRange(parts, "name", "conv_id").sortWithinPartitions("name", "conv_id")
    joined = ordered.mapInArrow(pieces, "name string, first long, ids string")
    return joined.repartition(parts, "name").sortWithinPartitions("name", "first").select("name", "ids").mapInArrow(
        digests, "name string, ends_sha256 string")


def prefix_trie(chats: DataFrame) -> DataFrame:
    """All distinct openings of ``chats`` (conv_id, turns: array of structs with role and text), the empty one included.

    Returns one row per node: conv_id (its smallest member), depth (turns),
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in
    its subtree, itself included), saved_tokens (words that its subtree would
    not process again: each node's members but one, times the words of its last
    text) and ends_sha256 (digest of the members that end here).

    Null roles and texts count as empty, null turns as none. ``chats`` has one
    row per conversation; rows without conv_id belong to none and are left out.
    Other columns are ignored; an empty table gives no nodes.
    """
    spark = chats.sparkSession
    blocks = materialize(_blocks(chats), "conversation_blocks")
    nodes = spark.sql(OPENINGS_SQL, blocks=blocks).select(
        "conv_id", (WIDTH * F.col("block") + F.col("level")).cast("long").alias("depth"), "n_convs", "n_ends",
        ((F.col("n_convs") - 1) * F.coalesce("n_words", F.lit(0))).alias("saved"), _name(F.col("level")).alias("name"),
        _name(F.col("level") - 1).alias("above"))
    nodes = materialize(nodes, "conversation_openings")
    # A conversation is the smallest member from some depth on: ``top``. That node's parent is named after another one.
    firsts = materialize(nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.min_by("above", "depth").alias("above"), F.bool_or(F.col("n_ends") == F.col("n_convs")).alias("is_leaf"),
        F.collect_list(F.struct("depth", "saved")).alias("own")), "opening_members")
    subtrees = spark.sql(SUBTREES_SQL, blocks=blocks.join(firsts.drop("above"), "conv_id"))
    root = blocks.agg(F.min("conv_id")).first()[0]
    parents = firsts.where("top > 1").join(
        nodes.select(F.col("name").alias("above"), F.col("conv_id").alias("parent")), "above").select("conv_id", "parent")
    tops = firsts.select("conv_id", "top").join(parents, "conv_id", "left")
    ends = blocks.where("last_level IS NOT NULL").select("conv_id", _name(F.col("last_level")).alias("name"))
    parent = (F.when(F.col("depth") == 0, None).when(F.col("depth") > F.col("top"), F.col("conv_id"))
              .when(F.col("depth") == 1, F.lit(root)).otherwise(F.col("parent")))
    return nodes.join(tops, "conv_id").join(subtrees, ["conv_id", "depth"]).join(member_digests(ends), "name", "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
