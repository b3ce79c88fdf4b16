"""The corpus operators applied to whole tables.

Each function takes the session and the folder that holds the tables, runs one
operator over every row with the settings used in production, and returns
digests of the outcome, so that runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (exact_dedup, line_dedup, near_dedup, packing, piece_codec, quality_classifier, quality_rules,
                          sharding, substring_dedup, toxicity, vector_codes)
from eventide.llm.common import read_table, text_or_empty, words

#: Labelled documents are dealt into four folds by the checksum of their identifier; this one is never learnt from.
FOLDS, HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
SHARD_BYTES = 32 << 20


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules.quality_rules(read_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the newest one with the same text, which stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"), keep="largest")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its fingerprint and the first document of its near-duplicate group."""
    groups = near_dedup.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _in_fold(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the folds that are not held out."""
    held_out = _in_fold(FOLDS, HELD_OUT)
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    scores = quality_classifier.quality_scores(read_table(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the folds that are not held out."""
    held_out = _in_fold(TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(read_table(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and whether decoding gives the text back."""
    encoded = piece_codec.encode_documents(
        read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), verify=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids_crc32", "round_trip")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048, and a checksum of the tokens."""
    packed = packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", piece_codec.ids_checksum("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as found in the written shards, with at most 32 MiB of text in each."""
    written = sharding.write_shards(read_table(spark, base_dir, "documents"), SHARD_BYTES)
    rows = written.select("doc_id", F.octet_length(text_or_empty(F.col("text"))).cast("long").alias("bytes"), "shard_id",
                          F.length("shard_id").alias("depth"))
    sizes = rows.groupBy("shard_id").agg(F.sum("bytes").alias("shard_bytes"))
    return rows.join(sizes, "shard_id").select("doc_id", "bytes", "shard_id", "depth", "shard_bytes")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that every document loses because 20 in a row occurred earlier, and a digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    kept = F.sha2(F.array_join(words(F.col("repeats.kept_text")), " "), 256)
    return substring_dedup.repeated_substrings(docs, window_words=20).select(
        "doc_id", "repeats.n_words", "repeats.n_removed", kept.alias("kept_sha256"))


def documents_without_common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that every document loses because ten documents or more have them, and a digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    kept = line_dedup.apply_bitmaps(docs, line_dedup.line_dedup(docs, min_docs=10))
    return kept.select("doc_id", "line_counts.n_lines", "line_counts.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(read_table(spark, base_dir, "embeddings"))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return codes.select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
                        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))
