"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept and, but for the last, returns the
columns of ``documents``. Stages are written as tables in the cluster's shared
folder, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import line_dedup, near_dedup, packing, quality_rules, substring_dedup
from eventide.llm.common import materialize, read_table, same_rows, text_hash
from eventide.llm.queries import tokenizer_file


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with the length brought up to date with the text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def _rows_of(docs: DataFrame, chosen: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``docs`` found in ``chosen`` by ``columns``, which may be null, and the text's hash."""
    hashed = docs.withColumn("text_hash", text_hash(docs["text"]))
    return hashed.join(chosen, same_rows(hashed, chosen, [*columns, "text_hash"]), "left_semi")


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Rows may share a doc_id or have none: each is judged by itself."""
    keys = ["doc_id", "lang", "source"]
    kept = quality_rules.quality_rules(docs).where("kept").select(*keys, "text_hash")
    return _rows_of(docs, kept, keys).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them have. Rows may share a doc_id or have none."""
    return _with_text(line_dedup.apply_bitmaps(docs, line_dedup.line_dedup(docs, min_docs=10)), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group; rows without a doc_id come last. One row of each group stays."""
    groups = near_dedup.near_duplicates(docs, shingle_words=3, max_bits=3)
    first = materialize(groups.where("is_first").groupBy("doc_id", "text_hash").count(), "first_documents")
    kept = _rows_of(docs, first.where("count = 1"), ["doc_id"])
    repeated = first.where("count > 1")
    if not repeated.isEmpty():  # rows that repeat both doc_id and text
        kept = kept.unionByName(_rows_of(docs, repeated, ["doc_id"]).dropDuplicates(["doc_id", "text_hash"]))
    return kept.select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 20 words or more that occurred earlier. Rows may share a doc_id or have none."""
    judged = substring_dedup.repeated_substrings(docs, window_words=20)
    return _with_text(judged.withColumn("text", F.col("repeats.kept_text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, those without a doc_id included, with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
