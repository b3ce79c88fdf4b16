"""Sharding by extendible hashing: shards of bounded size under a directory of hash-prefix bits.

Documents are placed by the leading bits of their identifier's hash. Only
buckets above the byte limit split on another bit, so shards stay evenly full
and a growing corpus splits a few shards instead of reshuffling all of them.
Only DataFrame functions run. Finding the shards measures texts without moving
them; writing the shards moves each text once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import materialize, text_or_empty
from eventide.session import job_folder

#: Bits looked at in one round beyond those that an even split needs.
LOOKAHEAD = 6
HASH_BITS = 64
#: Leading bits that place a shard among the write tasks.
PLACE_BITS = 30


def _prefix(hash_: Column, depth: Column | int) -> Column:
    """The leading ``depth`` bits, as a number; no bits give 0."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", hash_, (HASH_BITS - depth).cast("int")))


def _bits(hash_: Column) -> Column:
    return F.lpad(F.bin(hash_), HASH_BITS, "0")


def _split(rows: DataFrame, lowest: int, deepest: int, limit: int) -> DataFrame:
    """The shallowest bucket within the limit over each cell of ``deepest`` bits; ``cell, depth, shard_bytes``.

    Buckets still above the limit at ``deepest`` come back with ``open`` true.
    """
    cells = rows.groupBy(_prefix(F.col("hash"), deepest).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    levels = cells.select("cell", "bytes", "low", "high", F.explode(F.sequence(F.lit(lowest), F.lit(deepest))).alias("depth"))
    bucket = F.call_function("shiftrightunsigned", F.col("cell"), deepest - F.col("depth")).alias("prefix")
    sizes = levels.groupBy("depth", bucket).agg(
        F.sum("bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("single"))
    fits = (F.col("shard_bytes") <= limit) | F.col("single") | (F.col("depth") == deepest)
    fitting = levels.select("cell", "depth", bucket).join(sizes.where(fits), ["depth", "prefix"])
    return fitting.groupBy("cell").agg(F.min("depth").alias("depth"), F.min_by(
        F.struct("shard_bytes", "single"), "depth").alias("s")).select(
        "cell", "depth", F.col("s.shard_bytes").alias("shard_bytes"),
        ((F.col("s.shard_bytes") > limit) & ~F.col("s.single")).alias("open"))


def shard_documents(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to a shard of at most ``max_bytes`` of UTF-8 text.

    Returns doc_id, bytes, shard_id (the hash prefix as a bit string; empty
    for a single shard), depth and shard_bytes. Rows with one doc_id cannot be
    parted, so one oversized document, or one repeated identifier, is a shard
    of its own above the limit. Null texts weigh nothing; other columns are ignored.
    """
    rows = materialize(docs.select(
        "doc_id", F.xxhash64("doc_id").alias("hash"),
        F.octet_length(text_or_empty(F.col("text"))).cast("long").alias("bytes")), "shard_sizes")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    even = max(0, math.ceil(math.log2(max(1.0, total / max_bytes))))
    # The directory starts with fewer bits than an even split needs: a bucket may fit earlier.
    lowest, deepest, done, left = 0, min(HASH_BITS, even + LOOKAHEAD), None, rows
    while True:
        directory = materialize(_split(left, lowest, deepest, max_bytes), "shard_directory")
        placed = left.withColumn("cell", _prefix(F.col("hash"), deepest)).join(directory, "cell")
        closed = placed.where(~F.col("open")).select("doc_id", "hash", "bytes", "depth", "shard_bytes")
        done = closed if done is None else done.unionByName(closed)
        if deepest == HASH_BITS or directory.where("open").isEmpty():
            break
        left = materialize(placed.where("open").select("doc_id", "hash", "bytes"), "shard_left")
        lowest, deepest = deepest + 1, min(HASH_BITS, deepest + LOOKAHEAD)
    name = F.substring(_bits(F.col("hash")), F.lit(1), F.col("depth"))
    return done.select("doc_id", "bytes", name.alias("shard_id"), "depth", "shard_bytes")


def write_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Write ``docs`` as shards of at most ``max_bytes`` of UTF-8 text, one Parquet file each, and return them as a table.

    Shards are those of :func:`shard_documents`. They lie in the cluster's shared
    folder, each in a folder ``shard=b<shard_id>``; ``inputFiles()`` of the result
    lists them. All rows and columns are kept and ``shard_id`` is added; columns
    named ``shard`` or ``shard_id`` are replaced.
    """
    spark = docs.sparkSession
    shards = materialize(shard_documents(docs, max_bytes).select("shard_id", "depth").distinct(), "shards")
    least = shards.agg(F.min("depth")).first()[0] or 0
    docs = docs.drop("shard", "shard_id")
    bits = _bits(F.xxhash64(docs["doc_id"]))
    # No shard's name begins another's, so each row meets one.
    same = (F.substring(bits, 1, least) == F.substring(shards["shard_id"], 1, least)) & bits.startswith(shards["shard_id"])
    placed = docs.join(shards.select("shard_id"), same).withColumn("shard", F.concat(F.lit("b"), "shard_id"))
    path = job_folder(spark, "document_shards")
    # As many partitions as shards, dealt by the shard's place among all hashes: a task writes about one shard.
    count = max(1, shards.count())
    start = F.conv(F.rpad(F.substring("shard_id", 1, PLACE_BITS), PLACE_BITS, "0"), 2, 10).cast("long")
    task = F.floor(start * count / (1 << PLACE_BITS)).cast("int")
    placed.repartitionById(count, task).write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path).drop("shard")
