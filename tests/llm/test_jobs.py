"""The corpus jobs: column types, and values worked out one by one."""

import hashlib
import os
import zlib

import pytest

from ledgerflow.llm import jobs

COLUMNS = {
    "near_duplicate_classes": "doc_id bigint, class_id bigint",
    "document_fingerprints": "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                             "near_edited double, near_next double",
    "encode_documents": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "nearest_embeddings": "query_id bigint, rank int, vec_id bigint, score double",
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "document_licences": "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
                         "labels string, score double",
    "documents_without_repeats": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "document_token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "page_verdicts": "page_id bigint, host string, path string, rule string, verdict string, score double",
    "whitened_embeddings": "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
                           "identity_error double",
}
TEXTS = {1: "Under the MIT license, and again: under the MIT License.", 2: None, 3: "été " * 3000, 4: "plain words", 5: ""}


@pytest.fixture(scope="module")
def tables(documents, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents([(i, t, "fr" if i == 3 else "en") for i, t in TEXTS.items()]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (3, 0, 0), (4, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("job", sorted(COLUMNS))
def test_columns(spark, data_root, job):
    found = getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001"))
    assert ", ".join(" ".join(c) for c in found.dtypes) == COLUMNS[job]


def by_id(table):
    return {r.doc_id: r for r in table.collect()}


def test_encoded_documents(spark, tables):
    rows = by_id(jobs.encode_documents(spark, tables))
    assert {i: r.decoded_sha256 for i, r in rows.items()} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in TEXTS.items()}
    assert rows[2].n_tokens == 0 and rows[2].ids_sha256 == hashlib.sha256(b"").hexdigest()


def test_licence_places(spark, tables):
    rows = by_id(jobs.document_licences(spark, tables))
    assert tuple(rows[1])[1:7] == (10, 2, 0, 6, "mit", "mit") and 0 < rows[1].score <= 1
    assert tuple(rows[4])[1:] == (2, 0, None, None, "", "", 0.0)


def test_token_limit(spark, tables):
    rows = by_id(jobs.document_token_counts(spark, tables))
    assert {i: r.over_limit for i, r in rows.items()} == {1: False, 2: False, 3: True, 4: False, 5: False}
    assert rows[3].n_bytes == 18_000


def test_held_out_documents(spark, tables):
    part = {i: zlib.crc32(str(i).encode()) for i in TEXTS}
    quality, languages = by_id(jobs.quality_scores(spark, tables)), by_id(jobs.document_languages(spark, tables))
    assert {i: r.held_out for i, r in quality.items()} == {i: p % 5 == 0 for i, p in part.items()}
    assert {i: r.held_out for i, r in languages.items()} == {i: p % 4 == 2 for i, p in part.items()}
    assert all(r.predicted == (r.score >= 0.3) for r in quality.values())
    assert languages[2].lang_pred == languages[5].lang_pred == "und"
