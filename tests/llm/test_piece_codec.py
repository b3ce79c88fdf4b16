"""Encoding in chunks gives the ids that the library gives for whole texts."""

import os
import random
import zlib

import pytest

from eventide.llm.piece_codec import decode_documents, encode_documents


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_chunked_ids_equal_the_library(spark, model_file):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    pick = random.Random(3)
    syllables = ["the", "ing", "an", "é", "ß", "日本", "🙂", " ", " ", "  ", "\n", "1", "</s>", "er", "tion", "."]
    texts = ["".join(pick.choice(syllables) for _ in range(n)) for n in (1, 5, 90, 400, 1500)]
    texts += ["", None, " ", "ab" * 700, "x" * 900, "".join(pick.choice("abcdefghij") for _ in range(1200))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    got = {r["doc_id"]: r for r in decode_documents(encode_documents(docs, model_file, chunk_chars=200), model_file).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i]["ids"] == model.encode(text or ""), i
        assert got[i]["decoded"] == (text or ""), i
    checked = {r["doc_id"]: r for r in encode_documents(docs, model_file, chunk_chars=200, verify=True).collect()}
    for i, text in enumerate(texts):
        ids = model.encode(text or "")
        assert (checked[i]["ids"], checked[i]["round_trip"]) == (ids, True), i
        assert checked[i]["ids_crc32"] == zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)), i


def test_rows_without_or_sharing_an_identifier(spark, model_file):
    rows = [(None, "one"), (None, "two"), (3, "x" * 400), (3, "y y " * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = decode_documents(encode_documents(docs, model_file, chunk_chars=200), model_file).collect()
    assert sorted(((r["doc_id"], r["decoded"]) for r in got), key=str) == sorted(rows, key=str)


def test_empty_table(spark, model_file):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), model_file).count() == 0
