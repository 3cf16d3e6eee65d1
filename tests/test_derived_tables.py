"""The compact table, the analysts' copy, usual amounts and hourly failures, on small made-up rows."""

import datetime as dt
import json
import os
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.plans import compact as compaction
from ledgerflow.plans.quality import suspicious_amounts, usual_amounts
from ledgerflow.plans.share import without_personal_data
from ledgerflow.schema import CLEAN, ENVELOPE
from ledgerflow.sources.topic import read_topic
from ledgerflow.streaming import failures
from ledgerflow.streaming.failures import follow_failures, hourly_failures
from ledgerflow.streaming.sinks import run_to_end


def transaction(i, date=None, user=None, address=None, amount=1.0, currency="EUR"):
    return (f"tx-{i}", None, amount, currency, date, "p", "m", None, None, None, user, "Made Up", address, "made@up.example")


def test_compacting_twice_leaves_one_table_and_keeps_undated_rows(spark, tmp_path):
    days = [dt.datetime(2024, 1, 31, 23, 59), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1), None]
    rows = spark.createDataFrame([transaction(i, day) for i, day in enumerate(days)], CLEAN).repartition(4)
    dest = str(tmp_path / "compact")
    for _ in range(2):
        months = sorted(str(r.month) for r in compaction.compact(rows, dest).collect())
        assert months == ["2024-01-01", "2024-02-01", "2024-02-01", "None"]


def test_a_short_copy_does_not_replace_the_table(spark, tmp_path, monkeypatch):
    dest = str(tmp_path / "compact")
    compaction.compact(spark.createDataFrame([transaction(1)], CLEAN), dest)
    changing = spark.createDataFrame([transaction(2), transaction(3)], CLEAN)
    monkeypatch.setattr(type(changing), "count", lambda self: len(self.collect()) + ("month" not in self.columns))
    with pytest.raises(compaction.RowCountError):
        compaction.compact(changing, dest)
    assert [r.id_transaction for r in compaction.compacted_table(spark, dest).collect()] == ["tx-1"]


def test_shared_rows_link_users_without_naming_them(spark):
    people = [("User7", "1 rue X, Lyon"), ("User7", "None"), ("user7", "2 rue Y, Z, Metz"), (None, None)]
    rows = spark.createDataFrame([transaction(i, None, *p) for i, p in enumerate(people)], CLEAN)
    got = {r.id_transaction: r for r in without_personal_data(rows, "a").collect()}
    keys = [got[f"tx-{i}"].user_key for i in range(4)]
    assert keys[0] == keys[1] != keys[2] and keys[3] is None
    assert [got[f"tx-{i}"].user_town for i in range(4)] == ["Lyon", None, "Metz", None]
    assert without_personal_data(rows, "b").first().user_key not in keys
    assert not any("utilisateur" in c for c in got["tx-0"].asDict())
    with pytest.raises(ValueError):
        without_personal_data(rows, "")


@pytest.mark.parametrize("n", [1, 2, 3, 10, 20_001, 50_000])
def test_usual_amount_is_the_exact_median(spark, n):
    amounts = spark.range(n).select(
        F.when(F.col("id") % 3 > 0, F.lit("EUR")).alias("devise"), (F.pmod(F.xxhash64("id"), F.lit(30_000)) / 7).alias("montant"))
    values = {}
    for r in amounts.collect():
        values.setdefault(r.devise, []).append(r.montant)
    got = {r.devise: r.usual_montant for r in usual_amounts(amounts).collect()}
    assert got == {k: pytest.approx(statistics.median(v), rel=1e-12) for k, v in values.items()}


def test_slipped_decimals_are_suspicious(spark):
    rows = [transaction(i, amount=a) for i, a in enumerate([5.0, 5.0, 5.0, 50.0, 500.0, 500.0, None])]
    rows += [transaction(9, amount=500.0, currency=None)]
    got = sorted((r.id_transaction, r.usual_montant) for r in suspicious_amounts(spark.createDataFrame(rows, CLEAN), 5).collect())
    assert got == [("tx-4", 27.5), ("tx-5", 27.5)]


def test_replays_and_late_messages_count_once_in_their_hour(spark, tmp_path):
    def messages(*rows):
        return spark.createDataFrame(
            [(None, json.dumps({"moyen_paiement": method}).encode(), "capteur", 0, offset, dt.datetime(2024, 1, 1, hour, 30), 0)
             for offset, hour, method in rows], ENVELOPE).coalesce(1)

    src, hours, cp = (str(tmp_path / n) for n in ("topic", "hours", "cp"))
    batches = [[(0, 5, "carte"), (1, 5, "erreur"), (40_000, 6, "erreur")], [(1, 5, "erreur"), (2, 5, "Erreur"), (3, 7, None)]]
    for batch in batches:
        messages(*batch).write.mode("append").parquet(src)
        for _ in range(2):
            stream = read_topic(spark, path=src, starting_offsets="earliest")
            run_to_end(follow_failures(stream, hours, cp, available_now=True), 300)
    got = sorted((r.hour.hour, r.payments, r.failed) for r in hourly_failures(spark, hours).collect())
    assert got == [(5, 3, 1), (6, 1, 1)]


def test_payments_are_joined_to_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(failures, "JOINED", 2)
    src, hours, cp = (str(tmp_path / n) for n in ("src", "hours", "cp"))

    def send(offset, hour, method):
        value = json.dumps({"moyen_paiement": method}).encode()
        row = (None, value, "capteur", 0, offset, dt.datetime(2024, 1, 1, hour), 0)
        spark.createDataFrame([row], ENVELOPE).coalesce(1).write.mode("append").parquet(src)

    def follow():
        stream = read_topic(spark, path=src, starting_offsets="earliest", max_files_per_trigger=1)
        run_to_end(follow_failures(stream, hours, cp, available_now=True), 300)

    for i in range(7):
        send(i % 6, i % 6 // 3, "erreur" if i % 2 == 0 else "especes")  # the last one repeats the first
    follow()
    assert [(first, last) for first, last, _ in failures._folders(spark, hours)] == [(0, 3), (4, 5), (6, 6)]
    assert len(session.list_names(spark, hours)) < 7 + 3 + 1
    want = [(0, 3, 2), (1, 3, 1)]
    assert sorted((r.hour.hour, r.payments, r.failed) for r in hourly_failures(spark, hours).collect()) == want
    for note in ("6", ".6.crc"):  # the last batch runs again
        os.rename(f"{cp}/commits/{note}", str(tmp_path / f"lost{note}"))
    send(9, 5, "especes")
    follow()
    assert [(first, last) for first, last, _ in failures._folders(spark, hours)] == [(0, 7)]
    assert sorted((r.hour.hour, r.payments, r.failed) for r in hourly_failures(spark, hours).collect()) == [*want, (5, 1, 0)]
