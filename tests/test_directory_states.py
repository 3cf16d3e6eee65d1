"""Readers, sinks and publishing against directory states built per test."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.operators.tables import union_tables
from ledgerflow.plans import publish
from ledgerflow.schema import CLEAN_COLUMNS, LANDED
from ledgerflow.sources.tables import landed_directory, read_files, read_table
from ledgerflow.streaming.sinks import SinkInUseError, run_to_end, write_table_stream


def landed_rows(spark, n, file_name="f.parquet", start=0):
    rows = [
        (file_name, f"tx-{i}", "achat", float(i), "EUR", dt.datetime(2024, 1, 1), "Rue, Ville", "especes",
         "Produit1", 1, 5.0, "User1", "Utilisateur1", "1 Rue, Ville", "u@example.com")
        for i in range(start, start + n)
    ]
    return spark.createDataFrame(rows, LANDED)


def stream_into(spark, src, table, checkpoint):
    stream = spark.readStream.schema(LANDED).option("maxFilesPerTrigger", 1).parquet(src)
    run_to_end(write_table_stream(stream, table, checkpoint, available_now=True), 300)


def test_empty_directory(spark, tmp_path):
    empty = str(tmp_path / "empty")
    os.makedirs(empty)
    assert read_files(spark, empty, LANDED).count() == 0
    assert read_table(spark, empty, LANDED).count() == 0
    with pytest.raises(AnalysisException):
        read_table(spark, empty).collect()


def test_missing_directory_reads_as_empty(spark, tmp_path):
    assert read_files(spark, str(tmp_path / "absent"), LANDED).count() == 0


def test_uncommitted_file_is_seen_only_by_the_listing_reader(spark, tmp_path):
    src, table, cp = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "cp")
    landed_rows(spark, 5).write.parquet(src)
    stream_into(spark, src, table, cp)
    landed_rows(spark, 3, start=100).coalesce(1).write.mode("append").parquet(str(tmp_path / "stray"))
    stray = [f for f in os.listdir(tmp_path / "stray") if f.endswith(".parquet")][0]
    os.rename(tmp_path / "stray" / stray, os.path.join(table, "part-stray.parquet"))
    assert read_table(spark, table).count() == 5
    assert read_files(spark, table, LANDED).count() == 8


def test_listing_reader_skips_subdirectories_and_other_files(spark, tmp_path):
    d = tmp_path / "d"
    landed_rows(spark, 4).coalesce(1).write.parquet(str(d / "sub"))
    landed_rows(spark, 4).coalesce(1).write.parquet(str(d / "folder.parquet"))
    landed_rows(spark, 2).coalesce(1).write.parquet(str(tmp_path / "top"))
    top = [f for f in os.listdir(tmp_path / "top") if f.endswith(".parquet")][0]
    os.rename(tmp_path / "top" / top, d / "a.parquet")
    (d / "notes.txt").write_text("not a table")
    assert read_files(spark, str(d), LANDED).count() == 2


def test_union_fills_missing_columns_and_widens(spark):
    a = landed_rows(spark, 2)
    b = landed_rows(spark, 3).drop("utilisateur_email").withColumn("montant", F.col("montant").cast("float"))
    out = union_tables(a, b)
    assert dict(out.dtypes)["montant"] == "double"
    assert out.count() == 5
    assert out.where(F.col("utilisateur_email").isNull()).count() == 3


def test_restart_with_same_checkpoint_adds_only_new_rows(spark, tmp_path):
    src, table, cp = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "cp")
    landed_rows(spark, 5, "a").coalesce(1).write.parquet(src)
    stream_into(spark, src, table, cp)
    stream_into(spark, src, table, cp)
    assert read_table(spark, table).count() == 5
    landed_rows(spark, 4, "b", start=10).coalesce(1).write.mode("append").parquet(src)
    stream_into(spark, src, table, cp)
    assert read_table(spark, table).count() == 9


def test_fresh_checkpoint_on_used_sink_is_refused(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    landed_rows(spark, 5).write.parquet(src)
    stream_into(spark, src, table, str(tmp_path / "cp1"))
    with pytest.raises(SinkInUseError):
        stream_into(spark, src, table, str(tmp_path / "cp2"))


def test_checkpoint_inside_table_is_refused(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    landed_rows(spark, 1).write.parquet(src)
    with pytest.raises(ValueError):
        stream_into(spark, src, table, table + "/checkpoint")


def committed(spark, sizes):
    frames = [landed_rows(spark, n, f"f{i}.parquet", start=100 * i) for i, n in enumerate(sizes)]
    return union_tables(*frames)


def test_publish_twice_copies_once(spark):
    dest = session.new_folder(spark, "test-publish") + "/bucket"
    rows = committed(spark, [3, 2])
    first = {r.file_name: r for r in publish.publish_table(spark, rows, dest).collect()}
    assert {k: v.rows_copied for k, v in first.items()} == {"f0.parquet": 3, "f1.parquet": 2}
    second = publish.publish_table(spark, rows, dest).collect()
    assert all(r.rows_copied == 0 and r.already_present for r in second)
    assert publish.published_rows(spark, dest).count() == 5
    assert publish.published_rows(spark, dest).columns == ["source_file", *CLEAN_COLUMNS]


def test_listed_objects_are_never_rewritten(spark):
    dest = session.new_folder(spark, "test-listing") + "/bucket"
    listing = spark.createDataFrame([("f0.parquet", 1)], "object_name string, row_count bigint")
    report = {r.file_name: r for r in publish.publish_table(spark, committed(spark, [3, 2]), dest, listing).collect()}
    assert report["f0.parquet"].already_present and report["f0.parquet"].rows_copied == 0
    assert publish.published_rows(spark, dest).count() == 2


def test_destination_with_stream_log_is_refused(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    landed_rows(spark, 2).write.parquet(src)
    stream_into(spark, src, table, str(tmp_path / "cp"))
    with pytest.raises(ValueError):
        publish.publish_table(spark, committed(spark, [1]), table)


def test_archive_mismatch_raises_and_deletes_nothing(spark, monkeypatch):
    folder = session.new_folder(spark, "test-archive")
    source, dest = f"{folder}/landing", f"{folder}/bucket"
    committed(spark, [3, 2]).write.parquet(source)
    rows_to_copy = publish.rows_to_copy
    monkeypatch.setattr(publish, "rows_to_copy", lambda *args: rows_to_copy(*args).where("id_transaction != 'tx-1'"))
    with pytest.raises(publish.CopyMismatchError):
        publish.archive_table(spark, spark.read.parquet(source), dest, report_dir=f"{folder}/report", purge=True,
                              source_files=[source])
    assert spark.read.parquet(source).count() == 5
    report = {r.file_name: (r.source_rows, r.dest_rows, r.matched) for r in spark.read.parquet(f"{folder}/report/report").collect()}
    assert report == {"f0.parquet": (3, 2, False), "f1.parquet": (2, 2, True)}

    # The next run completes the file that was copied in part, and leaves the complete one alone.
    monkeypatch.undo()
    again = {r.file_name: r.rows_copied for r in publish.publish_table(spark, spark.read.parquet(source), dest).collect()}
    assert again == {"f0.parquet": 3, "f1.parquet": 0}
    assert publish.published_rows(spark, dest).count() == 5


def test_archive_replaces_incomplete_objects(spark):
    dest = session.new_folder(spark, "test-archive-short") + "/bucket"
    publish.publish_table(spark, committed(spark, [1, 2]), dest)
    report = {r.file_name: tuple(r)[1:] for r in publish.archive_table(spark, committed(spark, [3, 2]), dest).collect()}
    assert report == {"f0.parquet": (3, 1, True, 3, True), "f1.parquet": (2, 2, False, 2, True)}
    assert sorted(r.id_transaction for r in publish.published_rows(spark, dest).collect()) == [
        "tx-0", "tx-1", "tx-100", "tx-101", "tx-2"]


def test_purge_without_anything_to_purge_raises(spark):
    dest = session.new_folder(spark, "test-archive-nothing") + "/bucket"
    with pytest.raises(ValueError):
        publish.archive_table(spark, committed(spark, [1]), dest, purge=True)


def test_archive_purges_only_when_all_match(spark):
    folder = session.new_folder(spark, "test-archive-ok")
    source, checkpoint = f"{folder}/landing", f"{folder}/checkpoint"
    committed(spark, [3, 2]).write.parquet(source)
    os.makedirs(checkpoint.replace("file:", ""), exist_ok=True)
    report = publish.archive_table(
        spark, spark.read.parquet(source).cache(), f"{folder}/bucket", purge=True,
        source_files=[source], checkpoint=checkpoint,
    )
    assert all(r.matched for r in report.collect())
    assert not session.exists(spark, source) and not session.exists(spark, checkpoint)
    assert publish.published_rows(spark, f"{folder}/bucket").count() == 5


def test_purge_after_an_earlier_process_leaves_deletion_to_the_owner(spark, tmp_path):
    src, table, checkpoint = (str(tmp_path / n) for n in ("src", "landing", "checkpoint"))
    landed_rows(spark, 4).drop("file_name").write.parquet(src)
    stream = spark.readStream.schema(LANDED).parquet(src).drop("file_name")
    run_to_end(write_table_stream(stream, table, checkpoint, available_now=True), 300)
    dest = session.new_folder(spark, "test-foreign") + "/bucket"
    files = [f"{table}/{n}" for n in session.list_names(spark, table) if n.endswith(".parquet")]
    committed_rows = landed_directory(spark, table)
    assert publish.remaining_rows(committed_rows, dest).count() == 4
    report = publish.archive_table(spark, committed_rows, dest, purge=True, source_files=files, source_table=table,
                                   checkpoint=checkpoint)
    assert all(r.matched for r in report.collect())
    # Nothing of it was made here, so it is all still there, but counts as archived.
    assert landed_directory(spark, table).count() == 4 and os.path.exists(checkpoint)
    assert publish.remaining_rows(committed_rows, dest).count() == 0
    free = {r.path for r in publish.archived(spark, dest).where("path is not null").collect()}
    assert free == {*files, f"{table}/_spark_metadata", checkpoint}
    assert publish.archive_table(spark, publish.remaining_rows(committed_rows, dest), dest).count() == 0
    assert publish.published_rows(spark, dest).count() == 4


def test_archive_refuses_while_a_query_writes_the_table(spark, tmp_path):
    import time

    folder = session.new_folder(spark, "test-archive-live")
    table = f"{folder}/landing"
    query = (
        spark.readStream.format("rate").option("rowsPerSecond", 5).load()
        .writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint").start(table)
    )
    try:
        while query.lastProgress is None:
            time.sleep(0.2)
        with pytest.raises(RuntimeError):
            publish.archive_table(spark, committed(spark, [1]), f"{folder}/bucket", purge=True, source_table=table)
    finally:
        query.stop()


def test_archive_purge_removes_commit_log_and_checkpoint(spark):
    folder = session.new_folder(spark, "test-archive-log")
    src, table, checkpoint = f"{folder}/src", f"{folder}/landing", f"{folder}/checkpoint"
    landed_rows(spark, 4).write.parquet(src)
    stream_into(spark, src, table, checkpoint)
    files = [f"{table}/{n}" for n in session.list_names(spark, table) if n.endswith(".parquet")]
    committed_rows = spark.read.parquet(table).cache()
    committed_rows.count()
    report = publish.archive_table(
        spark, committed_rows, f"{folder}/bucket", purge=True, source_files=files, source_table=table,
        checkpoint=checkpoint,
    )
    assert [r.matched for r in report.collect()] == [True]
    assert not session.exists(spark, f"{table}/_spark_metadata") and not session.exists(spark, checkpoint)
    assert all(not session.exists(spark, f) for f in files)


def test_publish_from_a_landing_directory_ships_committed_files_only(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "landing")
    landed_rows(spark, 6).drop("file_name").repartition(2).write.parquet(src)
    stream = spark.readStream.schema(LANDED).parquet(src).drop("file_name")
    run_to_end(write_table_stream(stream, table, str(tmp_path / "cp"), available_now=True), 300)
    landed_rows(spark, 2, start=50).drop("file_name").coalesce(1).write.parquet(str(tmp_path / "stray"))
    stray = [f for f in os.listdir(tmp_path / "stray") if f.endswith(".parquet")][0]
    os.rename(tmp_path / "stray" / stray, os.path.join(table, "part-uncommitted.parquet"))
    dest = session.new_folder(spark, "test-dir-publish") + "/bucket"
    report = publish.publish_table(spark, landed_directory(spark, table), dest).collect()
    assert sum(r.rows_copied for r in report) == 6
    assert "part-uncommitted.parquet" not in {r.file_name for r in report}
    shipped = publish.published_rows(spark, dest)
    assert shipped.count() == 6
    assert {r.source_file for r in shipped.select("source_file").distinct().collect()} == {r.file_name for r in report}


def test_publish_into_an_existing_empty_folder(spark):
    dest = session.new_folder(spark, "test-empty-dest") + "/bucket"
    os.makedirs(dest.replace("file:", ""), exist_ok=True)
    report = publish.publish_table(spark, committed(spark, [2]), dest).collect()
    assert [r.rows_copied for r in report] == [2]


def test_archive_reports_where_the_next_ingest_starts(spark):
    folder = session.new_folder(spark, "test-archive-offsets")
    log = spark.createDataFrame(
        [(0, "capteur", 0, 0, 10, True, dt.datetime(2024, 1, 1)), (1, "capteur", 0, 10, 25, True, dt.datetime(2024, 1, 2)),
         (2, "capteur", 0, 25, 40, False, dt.datetime(2024, 1, 3)), (0, "capteur", 1, 0, 7, True, dt.datetime(2024, 1, 1))],
        "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, committed boolean, "
        "logged_at timestamp",
    )
    publish.archive_table(spark, committed(spark, [2]), f"{folder}/bucket", report_dir=f"{folder}/report", offset_log=log)
    starts = {(r.topic, r.partition): r.start_offset for r in spark.read.parquet(f"{folder}/report/restart_offsets").collect()}
    assert starts == {("capteur", 0): 25, ("capteur", 1): 7}
    assert spark.read.parquet(f"{folder}/report/report").count() == 1


def test_one_listing_scan_reads_both_layouts(spark, tmp_path):
    d = tmp_path / "landing"
    landed_rows(spark, 3, "new").coalesce(1).write.parquet(str(tmp_path / "new"))
    old = landed_rows(spark, 2, "old", start=10).drop("utilisateur_email")
    old.withColumn("montant", F.col("montant").cast("float")).coalesce(1).write.parquet(str(tmp_path / "old"))
    os.makedirs(d)
    for part in ("new", "old"):
        name = [f for f in os.listdir(tmp_path / part) if f.endswith(".parquet")][0]
        os.rename(tmp_path / part / name, d / f"{part}.parquet")
    out = read_files(spark, str(d), LANDED)
    assert dict(out.dtypes)["montant"] == "double"
    rows = {r.id_transaction: r for r in out.collect()}
    assert len(rows) == 5 and rows["tx-10"].utilisateur_email is None and rows["tx-10"].montant == 10.0
