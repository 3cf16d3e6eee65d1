"""Streaming sources and sinks across restarts, and the published message format."""

import datetime as dt
import json
import os
import time
from collections import Counter

import pytest

from pyspark.sql import functions as F
from ledgerflow.plans import checkpoint as ckpt
from ledgerflow.plans.clean import clean_transactions
from ledgerflow.schema import CLEAN, CLEAN_COLUMNS, ENVELOPE, LANDED
from ledgerflow.sources.tables import committed_table, load_table, read_table
from ledgerflow.sources.topic import kafka_options, read_topic
from ledgerflow.streaming.mirror import landed_files, mirror_from_events, mirror_table, mirrored_rows
from ledgerflow.streaming.sinks import SinkInUseError, as_messages, run_to_end, write_table_stream, write_topic
from ledgerflow.plans import recover, resume


def envelope_rows(spark, start, n, partition=0):
    rows = [(None, json.dumps({"i": i}).encode(), "capteur", partition, i, dt.datetime(2024, 1, 1), 0)
            for i in range(start, start + n)]
    return spark.createDataFrame(rows, ENVELOPE)


def consume(spark, src, out, cp, starting):
    stream = read_topic(spark, path=src, starting_offsets=starting, checkpoint=cp)
    run_to_end(write_table_stream(stream, out, cp, available_now=True), 300)
    return read_table(spark, out, ENVELOPE)


def test_earliest_replays_and_restart_continues(spark, tmp_path):
    src, out, cp = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "cp")
    envelope_rows(spark, 0, 5).coalesce(1).write.parquet(src)
    assert consume(spark, src, out, cp, "earliest").count() == 5
    envelope_rows(spark, 5, 3).coalesce(1).write.mode("append").parquet(src)
    got = sorted(r.offset for r in consume(spark, src, out, cp, "earliest").collect())
    assert got == list(range(8))


def test_latest_skips_what_exists_at_first_start(spark, tmp_path):
    src, out, cp = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "cp")
    envelope_rows(spark, 0, 5).coalesce(1).write.parquet(src)
    started = time.time()
    assert consume(spark, src, out, cp, "latest").count() == 0
    envelope_rows(spark, 5, 3).coalesce(1).write.mode("append").parquet(src)
    for name in os.listdir(src):  # times do not matter: a file may be written before the start and moved in later
        os.utime(os.path.join(src, name), (started - 3600, started - 3600))
    got = sorted(r.offset for r in consume(spark, src, out, cp, "latest").collect())
    assert got == [5, 6, 7]


def test_other_topics_are_not_delivered(spark, tmp_path):
    src, out, cp = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "cp")
    envelope_rows(spark, 0, 3).withColumn("topic", F.lit("autre")).write.parquet(src)
    assert consume(spark, src, out, cp, "earliest").count() == 0


def test_kafka_options_subscribe_one_topic():
    opts = kafka_options("broker:9092", "capteur", "earliest")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "capteur", "startingOffsets": "earliest"}


def test_published_messages_carry_the_fourteen_columns(spark, small_dir):
    cleaned = clean_transactions(load_table(spark, small_dir, "topic_messages"))
    messages = as_messages(cleaned, "out", CLEAN_COLUMNS).collect()
    expected = sorted(cleaned.collect(), key=repr)
    decoded = []
    for m in messages:
        assert m.key is None and m.topic == "out"
        obj = json.loads(bytes(m.value).decode("utf-8"))
        assert list(obj) == list(CLEAN_COLUMNS)
        if obj["date"] is not None:
            assert len(obj["date"]) == 26 and obj["date"][10] == "T"
            obj["date"] = dt.datetime.fromisoformat(obj["date"])
        decoded.append(obj)
    assert len(decoded) == len(expected)
    def by_key(r):
        return (r["id_transaction"] or "", r["date"] or dt.datetime.min, r["lieu"] or "", str(r["montant"]))

    for got, want in zip(sorted(decoded, key=by_key), sorted([r.asDict() for r in expected], key=by_key)):
        for k in CLEAN_COLUMNS:
            if k in ("montant", "prix_unitaire") and want[k] is not None:
                assert abs(got[k] - want[k]) <= 1e-6 * max(1.0, abs(want[k]))
            else:
                assert got[k] == want[k], k


def test_streaming_publish_restart_publishes_nothing_twice(spark, tmp_path):
    src, out, cp = str(tmp_path / "landed"), str(tmp_path / "topic"), str(tmp_path / "cp")

    def load_rows():
        return spark.readStream.schema(LANDED).parquet(src).drop("file_name")

    spark.createDataFrame([("f", "tx-1", None, 1.0, "EUR", None, "a", "b", None, None, None, None, None, None, None)],
                          LANDED).write.parquet(src)
    for _ in range(2):
        run_to_end(write_topic(as_messages(load_rows()), "capteur", path=out, checkpoint=cp, available_now=True), 300)
    assert read_table(spark, out).count() == 1


def test_mirror_from_events_copies_each_file_once(spark, tmp_path):
    events_dir, dest, cp = str(tmp_path / "events"), str(tmp_path / "bucket"), str(tmp_path / "cp")
    schema = "event_id bigint, event_time timestamp, event_type string, src_path string, dest_path string, is_directory boolean"
    t = dt.datetime(2024, 1, 1)
    first = [(1, t, "created", "/data/landing/a.parquet", None, False),
             (2, t, "created", "/data/landing/a.parquet", None, False),
             (3, t, "moved", "/data/landing/b.tmp", "/data/landing/b.parquet", False),
             (4, t, "created", "/data/landing/.c.parquet.crc", None, False),
             (5, t, "created", "/data/landing/sub", None, True),
             (6, t, "modified", "/data/landing/c.parquet", None, False)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(events_dir)
    def land(*names):
        rows = [(n, f"tx-{n}-{i}", None, 1.0, "EUR", None, "p", "m", None, None, None, None, None, None, None)
                for n in names for i in range(2)]
        spark.createDataFrame(rows, LANDED).coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))

    def announce(*events):
        spark.createDataFrame(list(events), schema).coalesce(1).write.mode("append").parquet(events_dir)

    def copied():
        return sorted(r.source_file for r in mirrored_rows(spark, dest, LANDED).collect())

    reads = []

    def read(paths):
        reads.append(len(paths))
        return spark.read.schema(LANDED).parquet(*paths)

    def start(available_now=False):
        events = spark.readStream.schema(schema).parquet(events_dir)
        files = landed_files(spark.readStream.schema(LANDED).parquet(str(tmp_path / "landed")))
        return mirror_from_events(events, files, read, dest, cp, available_now=available_now)

    land("a.parquet", "c.parquet")
    query = start()
    query.processAllAvailable()
    assert copied() == ["a.parquet"] * 2
    land("b.parquet", "d.parquet")  # b was announced before; no other event follows
    query.processAllAvailable()
    assert copied() == ["a.parquet"] * 2 + ["b.parquet"] * 2
    announce((7, t, "created", "/data/landing/a.parquet", None, False), (8, t, "created", "/data/landing/d.parquet", None, False))
    query.processAllAvailable()
    query.stop()
    assert copied() == ["a.parquet"] * 2 + ["b.parquet"] * 2 + ["d.parquet"] * 2
    assert reads == [1, 1, 1]  # each batch reads only the files that it copies
    announce((9, t, "created", "/data/landing/c.parquet", None, False))
    run_to_end(start(available_now=True), 300)
    assert copied() == [f"{n}.parquet" for n in "abcd" for _ in range(2)]
    run_to_end(start(available_now=True), 300)
    assert len(copied()) == 8


def test_mirror_counts_a_repeated_batch_once(spark, tmp_path):
    """The copy of a batch succeeded, but the query stopped before noting so in the checkpoint."""
    schema = "event_id bigint, event_time timestamp, event_type string, src_path string, dest_path string, is_directory boolean"
    events, landed, dest, cp = (str(tmp_path / n) for n in ("events", "landed", "bucket", "cp"))
    row = ("a b.parquet", "tx", None, 1.0, "EUR", None, "p", "m", None, None, None, None, None, None, None)
    spark.createDataFrame([row], LANDED).write.parquet(landed)
    spark.createDataFrame([(1, None, "created", "/data/landing/a b.parquet", None, False)], schema).write.parquet(events)

    def run():
        files = landed_files(spark.readStream.schema(LANDED).parquet(landed))
        run_to_end(mirror_from_events(spark.readStream.schema(schema).parquet(events), files,
                                      lambda paths: spark.read.schema(LANDED).parquet(*paths), dest, cp, available_now=True))

    run()
    os.rename(f"{cp}/commits", str(tmp_path / "lost"))
    run()
    assert len([n for n in os.listdir(dest) if n.startswith("copy-")]) == 2
    assert [r.source_file for r in mirrored_rows(spark, dest, LANDED).collect()] == ["a b.parquet"]


def test_restart_after_a_stop_before_the_commit_note(spark, tmp_path):
    """The first batch reached the table, but the query stopped before noting so in the checkpoint."""
    src, table, cp = (str(tmp_path / n) for n in ("src", "table", "cp"))
    spark.range(5).write.parquet(src)
    stream = spark.readStream.schema("id long").parquet(src)
    run_to_end(write_table_stream(stream, table, cp, available_now=True))
    os.rename(f"{cp}/commits", str(tmp_path / "lost"))
    run_to_end(write_table_stream(stream, table, cp, available_now=True))
    assert sorted(r.id for r in read_table(spark, table).collect()) == list(range(5))
    with pytest.raises(SinkInUseError):
        write_table_stream(stream, table, str(tmp_path / "new"), available_now=True)


def test_directory_mirror_backfills_then_copies_new_files(spark, tmp_path):
    src, dest, cp = str(tmp_path / "landing"), str(tmp_path / "bucket"), str(tmp_path / "cp")

    def row(i):
        return (None, f"tx-{i}", None, 1.0, "EUR", None, "p", "m", None, None, None, None, None, None, None)

    spark.createDataFrame([row(1), row(2)], LANDED).drop("file_name").coalesce(1).write.parquet(src)
    schema = spark.read.parquet(src).schema
    run_to_end(mirror_table(spark, src, dest, schema, cp, available_now=True), 300)
    spark.createDataFrame([row(3)], LANDED).drop("file_name").coalesce(1).write.mode("append").parquet(src)
    os.makedirs(os.path.join(src, "nested"))
    run_to_end(mirror_table(spark, src, dest, schema, cp, available_now=True), 300)
    out = read_table(spark, dest).collect()
    assert sorted(r.id_transaction for r in out) == ["tx-1", "tx-2", "tx-3"]
    assert all(r.source_file.endswith(".parquet") for r in out)


def resume_paths(tmp_path):
    return str(tmp_path / "table"), str(tmp_path / "log")


def test_resume_commits_one_batch_then_has_nothing_left(spark, small_dir, tmp_path):
    messages = load_table(spark, small_dir, "topic_messages")
    log = load_table(spark, small_dir, "offset_log")
    table, new_log = resume_paths(tmp_path)
    batch_id = resume.resume_ingest(spark, messages, log, table, new_log)
    assert batch_id == log.agg(F.max("batch_id")).first()[0] + 1
    expected = Counter(map(tuple, ckpt.resume_rows(messages, log).collect()))
    assert Counter(map(tuple, resume.committed_table(spark, table, new_log, batch_id).collect())) == expected
    full_log = log.unionByName(spark.read.parquet(new_log).drop("run"))
    assert ckpt.pending_messages(messages, full_log).count() == 0
    assert resume.resume_ingest(spark, messages, log, table, new_log) is None


def test_resume_after_a_crash_before_the_commit_writes_nothing_twice(spark, small_dir, tmp_path, monkeypatch):
    messages = load_table(spark, small_dir, "topic_messages")
    log = load_table(spark, small_dir, "offset_log")
    table, new_log = resume_paths(tmp_path)
    real_commit = resume.commit_batch

    def crash(*args, **kwargs):
        raise RuntimeError("driver lost before the commit")

    monkeypatch.setattr(resume, "commit_batch", crash)
    with pytest.raises(RuntimeError):
        resume.resume_ingest(spark, messages, log, table, new_log)
    monkeypatch.setattr(resume, "commit_batch", real_commit)
    batch_id = resume.resume_ingest(spark, messages, log, table, new_log)
    expected = Counter(map(tuple, ckpt.resume_rows(messages, log).collect()))
    assert Counter(map(tuple, resume.committed_table(spark, table, new_log).collect())) == expected
    assert spark.read.parquet(table).count() == 2 * sum(expected.values())
    assert batch_id == log.agg(F.max("batch_id")).first()[0] + 1


def test_streaming_quarantine_and_table_hold_every_message_once(spark, small_dir, tmp_path):
    from ledgerflow.streaming.ingest import run_ingest_with_quarantine

    topic = load_table(spark, small_dir, "topic_messages")
    src = str(tmp_path / "topic")
    topic.repartition(3).write.parquet(src)
    for _ in range(2):
        stream = read_topic(spark, path=src, starting_offsets="earliest", max_files_per_trigger=1)
        queries = run_ingest_with_quarantine(
            stream, str(tmp_path / "table"), str(tmp_path / "rejected"), str(tmp_path / "cp"), available_now=True
        )
        for q in queries:
            run_to_end(q, 300)
    kept = read_table(spark, str(tmp_path / "table")).count()
    rejected = read_table(spark, str(tmp_path / "rejected"))
    assert kept + rejected.count() == topic.count()
    assert kept == clean_transactions(topic).count()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"unparsable", "payment", "place"}


def test_kafka_reader_passes_batch_bounds():
    opts = kafka_options("b:9092", "capteur", "latest", maxOffsetsPerTrigger="1000", minPartitions="12")
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["minPartitions"] == "12"


def test_topic_as_a_table_reads_every_envelope_file(spark, tmp_path):
    from ledgerflow.sources.topic import read_topic_table

    src = str(tmp_path / "topic")
    envelope_rows(spark, 0, 4).coalesce(1).write.parquet(src)
    envelope_rows(spark, 4, 3, partition=1).coalesce(1).write.mode("append").parquet(src)
    envelope_rows(spark, 9, 2).withColumn("topic", F.lit("autre")).write.mode("append").parquet(src)
    table = read_topic_table(spark, src)
    assert table.columns == ENVELOPE.fieldNames()
    assert sorted((r.partition, r.offset) for r in table.collect()) == [(0, i) for i in range(4)] + [(1, i) for i in range(4, 7)]


def test_directory_mirror_of_a_sink_copies_committed_files_only(spark, tmp_path):
    src, landing, dest = str(tmp_path / "src"), str(tmp_path / "landing"), str(tmp_path / "bucket")

    def row(i):
        return (None, f"tx-{i}", None, 1.0, "EUR", None, "p", "m", None, None, None, None, None, None, None)

    spark.createDataFrame([row(1), row(2)], LANDED).drop("file_name").coalesce(1).write.parquet(src)
    schema = spark.read.parquet(src).schema
    run_to_end(write_table_stream(spark.readStream.schema(schema).parquet(src), landing, str(tmp_path / "cp1"),
                                  available_now=True), 300)
    spark.createDataFrame([row(9)], LANDED).drop("file_name").coalesce(1).write.parquet(str(tmp_path / "stray"))
    stray = [f for f in os.listdir(tmp_path / "stray") if f.endswith(".parquet")][0]
    os.rename(tmp_path / "stray" / stray, os.path.join(landing, "part-stray.parquet"))
    run_to_end(mirror_table(spark, landing, dest, schema, str(tmp_path / "cp2"), available_now=True), 300)
    assert sorted(r.id_transaction for r in read_table(spark, dest).collect()) == ["tx-1", "tx-2"]


def test_recovery_without_a_checkpoint_adds_what_is_missing_once(spark, small_dir, tmp_path):
    messages = load_table(spark, small_dir, "topic_messages").where("offset % 2 = 0 or offset < 50")
    held, later = messages.where("offset < 100"), messages.where("offset >= 100")
    committed = committed_table(spark, small_dir).select(*CLEAN_COLUMNS)
    paths = resume_paths(tmp_path)
    before = Counter(map(tuple, committed.collect()))
    assert recover.recover_ingest(spark, held, committed, *paths) == 0
    rows = Counter(map(tuple, recover.recovered_table(spark, committed, *paths).collect()))
    added = rows - before
    assert added and not before - rows and set(added.values()) == {1}
    assert {r[0] for r in rows} >= {r.id_transaction for r in clean_transactions(held).collect()}
    # Running it again adds nothing.
    assert recover.recover_ingest(spark, held.orderBy("value"), committed, *paths) == 1
    assert Counter(map(tuple, recover.recovered_table(spark, committed, *paths).collect())) == rows
    # The ingest goes on from the new log with exactly the messages that came later.
    no_log = load_table(spark, small_dir, "offset_log").limit(0)
    assert resume.resume_ingest(spark, messages, no_log, *paths) == 2
    new = Counter(map(tuple, clean_transactions(later).collect()))
    assert new and Counter(map(tuple, recover.recovered_table(spark, committed, *paths).collect())) == rows + new
    assert resume.resume_ingest(spark, messages, no_log, *paths) is None


def test_missing_transactions_are_told_by_id_or_without_one_by_all_columns(spark):
    def row(i, amount, place=None):
        return (i, None, amount, "EUR", None, place, "m", None, None, None, None, None, None, None)

    committed = spark.createDataFrame([row("a", 1.0), row("a", 1.0), row(None, 1.0)], CLEAN)
    cleaned = [row("a", 2.0), row("A", 1.0), row("b", 1.0), row("b", 1.0), row("b", 2.0), row(None, 1.0), row(None, 1.0, "p"), row(None, 2.0)]
    got = recover.missing_transactions(spark.createDataFrame(cleaned, CLEAN), committed)
    assert Counter(map(tuple, got.collect())) == Counter(
        [row("A", 1.0), row("b", 1.0), row("b", 2.0), row(None, 1.0, "p"), row(None, 2.0)])
