"""Line dedup: drop lines that recur across documents, without moving any text.

Lines travel as hashes. They are range-partitioned by hash and sorted by
document and position inside a hash; a streaming pass over the sorted rows sees
each line's first occurrence and counts its documents. What comes back is, per
document, a compressed bitmap of kept lines. Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import SPACES, ascii_lower, id_order, materialize, text_hash, text_or_empty

#: Lines of one bitmap word.
WORD_BITS = 64
#: What tells documents apart.
DOCUMENT = ["doc_id", "text_hash"]


def text_lines(text: Column) -> Column:
    """Lines split at newlines; a null or empty text is one empty line."""
    return F.split(text_or_empty(text), "\n", -1)


def line_keys(docs: DataFrame) -> DataFrame:
    """One row per non-blank line: its document, pos, and a 128-bit key of the stripped, A-Z lower-cased line."""
    lines = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                        F.posexplode(text_lines(F.col("text"))).alias("pos", "line"))
    key = F.btrim(ascii_lower(F.col("line")), F.lit(SPACES))
    return (lines.select(*DOCUMENT, "pos", key.alias("key")).where(F.col("key") != "")
            .select(*DOCUMENT, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(7), "key").alias("h2")))


def repeated_lines(keys: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """Occurrences (document, pos) to drop: those of keys found in ``min_docs`` documents or more.

    A key on every page would fill one sorted run, so each key is cut into
    slices by document. The slices of ordinary keys stay neighbours in the range
    partitioning; those of a frequent key spread over tasks. Every slice
    streams to its number of documents and first occurrence. Only these few
    figures meet per key, and they go back to the lines slice by slice.
    """
    slices = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = keys.withColumn("slice", F.pmod(F.xxhash64(*DOCUMENT), F.lit(slices)).cast("int"))
    parts = keys.repartitionByRange(slices, "h1", "h2", "slice")
    run = Window.partitionBy("h1", "h2", "slice").orderBy(id_order(), "text_hash", "pos")
    # The first row of each document in a run is found by looking one row back.
    firsts = parts.withColumns({"doc_before": F.lag("doc_id").over(run), "hash_before": F.lag("text_hash").over(run)}).where(
        F.col("hash_before").isNull() | (F.col("hash_before") != F.col("text_hash"))
        | ~F.col("doc_before").eqNullSafe(F.col("doc_id")))
    place = F.struct(id_order().alias("order"), "text_hash", "pos")
    whole = Window.partitionBy("h1", "h2")
    found = firsts.groupBy("h1", "h2", "slice").agg(F.count("*").alias("docs"), *([F.min(place).alias("first")] if keep_first else []))
    found = found.withColumns({"docs": F.sum("docs").over(whole)} | ({"first": F.min("first").over(whole)} if keep_first else {}))
    hit = keys.join(found.where(F.col("docs") >= min_docs).drop("docs"), ["h1", "h2", "slice"])
    if keep_first:
        hit = hit.where(place != F.col("first"))
    return hit.select(*DOCUMENT, "pos")


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """Per document a map from word number to 64 keep bits; words without a dropped line are left out."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % WORD_BITS)
    word = dropped.distinct().groupBy(*DOCUMENT, F.floor(F.col("pos") / WORD_BITS).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return word.groupBy(*DOCUMENT).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep_bits"))


def line_dedup(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Keep bitmaps (doc_id, text_hash, keep_bits) of the documents that lose lines.

    A line counts once per document. With ``keep_first`` the first occurrence
    (smallest doc_id, then position) stays. Blank lines always stay. Rows that
    share a doc_id, or have none, are documents of their own unless their texts
    are equal too. Other columns of ``docs`` are ignored; an empty table gives
    an empty result.
    """
    keys = materialize(line_keys(docs.select("doc_id", "text")), "line_keys")
    return keep_bitmaps(repeated_lines(keys, min_docs, keep_first))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the kept text in ``text``, and the struct ``line_counts`` (n_lines, n_dropped)."""
    hit = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("keep_bits").alias("_keep_bits"))
    df = docs.join(hit, docs["doc_id"].eqNullSafe(F.col("_doc")) & (text_hash(docs["text"]) == F.col("_hash")), "left")
    df = df.withColumn("_lines", text_lines(docs["text"]))
    bits = F.col("_keep_bits")
    kept = F.filter("_lines", lambda _, i: (
        F.coalesce(F.getbit(F.element_at(bits, F.floor(i / WORD_BITS).cast("int")), i % WORD_BITS), F.lit(1)) == 1))
    df = df.withColumn("_kept", F.when(bits.isNotNull(), kept).otherwise(F.col("_lines")))
    counts = F.struct(F.size("_lines").cast("long").alias("n_lines"),
                      (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"))
    others = [docs[c] for c in docs.columns if c != "text"]
    return df.select(*others, F.array_join("_kept", "\n").alias("text"), counts.alias("line_counts"))
