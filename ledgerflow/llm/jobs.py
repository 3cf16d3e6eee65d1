"""Jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    bpe,
    fingerprints,
    language,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    token_counts,
    url_filter,
    whitening,
)
from ledgerflow.sources.tables import load_table

#: Which pages a crawl keeps or leaves, by host and start of the path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _part(parts: int) -> Column:
    """A document's part among ``parts``, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with its class of near-duplicates."""
    return near_duplicates.duplicate_classes(load_table(spark, tables, "documents"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of an edited form of it, with their likeness."""
    return fingerprints.compare_with_edited(load_table(spark, tables, "documents"))


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of each document and the bytes decoded from them, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(load_table(spark, tables, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(load_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for each document, learned from four fifths of the labelled ones."""
    docs, labels = load_table(spark, tables, "documents"), load_table(spark, tables, "labels")
    scored = quality.score(docs, quality.train(docs, labels.where(_part(5) != 0)))
    return scored.select("doc_id", F.coalesce(_part(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = load_table(spark, tables, "documents")
    named = language.identify(docs, language.train(docs.where(_part(4) != 2)))
    return named.select("doc_id", F.coalesce(_part(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that each document refers to."""
    found = licences.scan_licences(load_table(spark, tables, "documents"))

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.first").alias("first_word"),
        F.array_max("base.first").alias("last_word"), labels("base").alias("base_labels"), labels("detections").alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier ones, as a digest."""
    cut = repeats.remove_repeats(load_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables: str, limit: int = 2048) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of ``limit`` tokens."""
    counted = token_counts.count_tokens(load_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def mixture_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of one and a half corpora takes from each document."""
    return mixing.mix_sizes(load_table(spark, tables, "documents"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the 16 directions in which distinct embeddings vary most, each scaled to variance 1."""
    return whitening.whiten(load_table(spark, tables, "embeddings"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to keep each page, by rules for its URL or else by models of the URLs that rules decide."""
    return url_filter.judge_urls(load_table(spark, tables, "pages"), URL_RULES)
