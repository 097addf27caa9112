"""Intermediate tables leave nothing behind but themselves."""

from __future__ import annotations

import time

from carelake.llm.staging import stage


def test_shuffle_files_go_when_a_table_is_written(spark):
    def files():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    before = files()
    numbers = stage(spark.range(1000).repartition(7, "id"), "numbers")
    until = time.time() + 20
    while files() > before and time.time() < until:
        time.sleep(0.1)
    assert files() <= before
    assert numbers.count() == 1000
