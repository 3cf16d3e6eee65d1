"""The whole pipeline and every job on a small folder of tables and on odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import jobs

JOBS = [jobs.near_duplicate_classes, jobs.document_fingerprints, jobs.encode_documents, jobs.quality_scores,
        jobs.document_languages, jobs.document_licences, jobs.documents_without_repeats, jobs.document_token_counts,
        jobs.mixture_sizes]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_result_for_each_row(spark, odd_dir, job):
    ids = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id")
    got = job(spark, odd_dir).select("doc_id")
    assert got.exceptAll(ids).count() == 0 and ids.exceptAll(got).count() == 0


def test_pipeline_stages(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").select("doc_id")
    rows = docs
    for name, stage in corpus_pipeline.STAGES:
        rows = corpus_pipeline.saved(stage(spark, rows, small_dir), name)
        if name == "quality":
            assert good.exceptAll(rows.select("doc_id")).count() <= 0.01 * good.count() and rows.count() < docs.count()
        if name == "near_duplicates":
            assert rows.select(F.countDistinct("text")).first()[0] == rows.count()
        if name != "encode":
            assert rows.dtypes == docs.dtypes
    assert rows.columns == ["doc_id", "ids"] and rows.count() > 0


def test_pipeline_on_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
