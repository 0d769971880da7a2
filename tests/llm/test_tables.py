"""Stored tables leave nothing behind but themselves."""

from __future__ import annotations

import time

from pitwall.llm.tables import SharedTables


def shuffle_files(spark) -> int:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = manager.getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


def test_shuffle_files_of_a_stored_table_are_deleted(spark):
    before = shuffle_files(spark)
    rows = spark.range(1000).repartition(4, "id")
    table = SharedTables(spark).store(rows)
    deadline = time.time() + 20
    while shuffle_files(spark) > before and time.time() < deadline:
        time.sleep(0.2)
    assert shuffle_files(spark) <= before
    # the table and the rows it was made from can still be read
    assert table.count() == rows.count() == 1000
