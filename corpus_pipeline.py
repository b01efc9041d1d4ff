"""Corpus pipeline: raw documents to token ids, in stages that each keep what the next one needs.

Quality rules drop bad lines and documents, line dedup removes passages that repeat across documents,
SimHash near-dedup keeps one document of each group, mixing brings the sources to their target shares
(and may take a document twice), and byte-level BPE encodes the texts. Every stage is a function of
(spark, docs, tables folder); each result is written as Parquet and read again, so a lost executor
costs at most the stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dualsite.llm import byte_bpe, line_dedup, mixing, quality, simhash
from dualsite.llm.common import stored, table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.clean_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return line_dedup.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds ``token_ids`` and ``decoded``; the rank file lies in the environment's TOKENIZER_DIR."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


STAGES = [
    ("quality", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
