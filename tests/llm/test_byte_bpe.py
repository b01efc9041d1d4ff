"""Byte-level BPE against the tiktoken library, and exact round trips."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from dualsite.llm import byte_bpe

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


@pytest.fixture(scope="module")
def tiktoken_encoding(rank_path):
    with open(rank_path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_bytes_and_offsets(spark, rank_path, tiktoken_encoding):
    rng = random.Random(3)
    alphabets = ["ab ", "é a\n", "  \t\n.x", "一二 ,", "'s 't1", "\U0001f600 é", "a \u0085 \x1c", "=- "]
    texts = [None, "", " ", "<|endoftext|>", "don't  stop \n\n now", "x" * 5000, "no\r\n  way ",
             "word " * 3000]
    texts += ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 80)))
              for _ in range(400)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids int").repartition(3)
    bpe = byte_bpe.ByteBpe(spark, rank_path)
    got = (byte_bpe.encode_documents(docs, rank_path)
           .withColumn("starts", bpe.offsets(F.col("text"), F.col("token_ids"))).collect())
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.token_ids == tiktoken_encoding.encode_ordinary(text), repr(text)
        assert bytes(row.decoded) == text.encode()
        assert row.starts == tiktoken_encoding.decode_with_offsets(row.token_ids)[1]


def test_digests_of_documents(spark, sf0001, tiktoken_encoding):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = byte_bpe.token_digests(spark, sf0001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = tiktoken_encoding.encode_ordinary(docs[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()


def test_empty_table(spark, rank_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(docs, rank_path).collect() == []
