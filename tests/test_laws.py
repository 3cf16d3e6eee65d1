"""Algebraic laws of the operators, checked on the small regular tables."""

from collections import Counter

from ledgerflow.functions.codec import encode_json, parse_transactions
from ledgerflow.plans.clean import clean_transactions, parsed_flat
from ledgerflow.schema import ENVELOPE, TRANSACTION_FIELDS
from ledgerflow.sources.tables import load_table
from ledgerflow.streaming.ingest import run_ingest
from ledgerflow.streaming.sinks import run_to_end


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_repartitioning_changes_nothing(spark, small_dir):
    topic = load_table(spark, small_dir, "topic_messages")
    assert rows(clean_transactions(topic.repartition(7))) == rows(clean_transactions(topic))


def test_batch_equals_stream_across_restarts(spark, small_dir, tmp_path):
    topic = load_table(spark, small_dir, "topic_messages")
    src = str(tmp_path / "topic")
    topic.repartition(6).write.parquet(src)
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    for _ in range(2):
        stream = spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", 2).parquet(src)
        run_to_end(run_ingest(stream, table, cp, available_now=True), 300)
    assert rows(spark.read.parquet(table)) == rows(clean_transactions(topic))


def test_encoding_then_parsing_gives_back_the_parsed_row(spark, small_dir):
    parsed = parse_transactions(load_table(spark, small_dir, "topic_messages"))
    again = parse_transactions(encode_json(parsed, TRANSACTION_FIELDS))
    assert rows(again) == rows(parsed)


def test_spread_adds_no_shuffle_to_a_well_split_scan(spark, tmp_path):
    from ledgerflow.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    many = str(tmp_path / "many")
    spark.range(0, 10000, 1, cores * 2).write.parquet(many)
    wide = spark.read.parquet(many)
    assert spread(wide) is wide
    narrow = spark.range(0, 100, 1, 1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_out.collect()) == list(range(100))
