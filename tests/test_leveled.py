"""Leveled tables: newest rows, bounded folders, repeated and stopped batches."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chorus.sources.leveled import LeveledTable


def _rows(spark, batch):
    # Each batch changes two keys; key 100 + batch is never changed again.
    return spark.createDataFrame([(batch % 5, batch), (100 + batch, batch)], "k int, v int")


def _expected(batches):
    newest = {}
    for b in batches:
        newest |= {b % 5: b, 100 + b: b}
    return newest


def test_newest_rows_stay_in_few_folders(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = LeveledTable(spark, path, "k int, v int", key=["k"], slots=2)
    for batch in range(11):
        table.write(_rows(spark, batch), batch)
        if batch % 4 == 0:
            table.write(_rows(spark, batch), batch)
        assert {r.k: r.v for r in table.batch(batch).collect()} == {batch % 5: batch, 100 + batch: batch}
    assert {r.k: r.v for r in table.read().collect()} == _expected(range(11))
    assert len([f for f in os.listdir(path) if f.startswith("part=")]) <= 8


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_a_stop_between_writes_loses_nothing(spark, monkeypatch, writes):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = LeveledTable(spark, path, "k int, v int", key=["k"], slots=2)
    for batch in range(6):
        table.write(_rows(spark, batch), batch)
    # The next batch first merges two levels; stop after some of its writes.
    put, done = LeveledTable._put, []

    def stopping(self, *args):
        if len(done) == writes:
            raise RuntimeError("stopped")
        put(self, *args)
        done.append(args)
        if len(done) == writes:
            raise RuntimeError("stopped")

    monkeypatch.setattr(LeveledTable, "_put", stopping)
    with pytest.raises(RuntimeError):
        table.write(_rows(spark, 6), 6)
    monkeypatch.undo()
    for batch in range(6, 11):
        table.write(_rows(spark, batch), batch)
    assert {r.k: r.v for r in table.read().collect()} == _expected(range(11))


def test_without_a_key_rows_are_a_set(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = LeveledTable(spark, path, "v int, day string", within="day", slots=2)
    assert table.read().collect() == []
    for batch in range(5):
        table.write(spark.range(batch, batch + 3).select(F.col("id").cast("int").alias("v"), F.lit("d").alias("day")), batch)
    table.write(spark.createDataFrame([], "v int, day string"), 5)
    assert sorted(r.v for r in table.read().collect()) == list(range(7))
