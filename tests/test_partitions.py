"""Partitions of a table are replaced several at a time, whole or with the error of the one that failed."""

import threading

import pytest

from candleworks.operators import partitions
from candleworks.session import for_each, run_dir


def test_partitions_are_moved_several_at_a_time(spark, monkeypatch):
    table = run_dir(spark, "partitions")
    rows = spark.createDataFrame([(n, f"p{n % 4}") for n in range(40)], "n long, part string")
    move, together = partitions.move_path, threading.Barrier(4, timeout=20)

    def meet(spark, src, dst):
        if "part=" in src:
            together.wait()
        move(spark, src, dst)

    monkeypatch.setattr(partitions, "move_path", meet)
    partitions.replace_partitions(spark, rows, table, "part", ["p0", "p1", "p2", "p3"])
    assert sorted(r[0] for r in spark.read.parquet(table).select("n").collect()) == list(range(40))


def test_an_error_is_raised_after_the_other_calls_have_ended():
    done = []

    def act(item):
        if item == 0:
            raise OSError("no such folder")
        done.append(item)

    with pytest.raises(OSError, match="no such folder"):
        for_each(act, range(50))
    assert sorted(done) == list(range(1, 50))
