"""From raw documents to training tokens, in five stages.

Each stage takes what the one before has kept and returns the columns of
``documents``; the last returns token ids. ``run`` writes each stage to the
shared folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import bpe, mixing, near_duplicates, quality, repeats
from ledgerflow.llm.jobs import tokenizer_file
from ledgerflow.llm.storage import saved
from ledgerflow.sources.tables import load_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.train(docs, load_table(spark, tables, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    return repeats.cut_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target weights."""
    return mixing.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("mix", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``: ``doc_id`` and ``ids``, a row for each time that the mix takes a document."""
    docs = load_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name)
    return docs
