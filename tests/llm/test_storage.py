"""Saved tables and the disk that making them takes."""

import time

from ledgerflow.llm.storage import saved


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_shuffle_files_go_once_the_table_is_saved(spark):
    before, settings = shuffle_files(spark), spark.conf.getAll
    rows = spark.range(1000).repartition(4, "id")
    table = saved(rows, "numbers")
    end = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert spark.conf.getAll == settings
    assert sorted(r.id for r in table.collect()) == list(range(1000))
    assert rows.count() == 1000
