import os

import pytest

from candleworks.plans import recovery
from candleworks.streaming import jobs
from tests.oracle import assert_matches_sql, assert_same_multiset, spark_rows

CASES = [
    (jobs.topic_to_raw_job, jobs.TOPIC_TO_RAW_SQL),
    (recovery.recover_raw_job, recovery.RECOVER_RAW_SQL),
    (recovery.lost_candles_job, recovery.LOST_CANDLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recovery_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, root), root, sql)


def test_failed_loads_are_logged_and_retried(spark, monkeypatch):
    from candleworks.plans import lake as plans
    from candleworks.session import run_dir
    from candleworks.sources.lake import read_raw, stage_load
    from candleworks.streaming.landing import LakeLanding, land_stream, read_topic_files

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = run_dir(spark, "test-commits")
    lake = LakeLanding(spark, f"{base}/lake")
    landed = land_stream(spark, read_topic_files(spark, root, name_glob="topic_messages.parquet"), lake).count()

    def broken(rows, path, load_id):
        raise OSError("storage is away")

    monkeypatch.setattr(plans.lk, "stage_load", broken)
    paths = f"{base}/raw", f"{base}/log"
    assert plans.load_commits(spark, lake, *paths) is None
    monkeypatch.setattr(plans.lk, "stage_load", stage_load)
    plans.follow_commits(spark, lake, *paths, until_done=True, limit=20)
    assert read_raw(spark, paths[0]).count() == landed
    assert plans.load_commits(spark, lake, *paths) == 0
    log = spark.read.parquet(paths[1]).groupBy("status", "error_message").count()
    assert {r[:2] for r in spark_rows(log)} == {("FAILED", "storage is away"), ("SUCCESS", None)}


@pytest.mark.parametrize("step", ["before the log", "after the log", "between two files"])
def test_interrupted_loads_neither_lose_nor_repeat_rows(spark, monkeypatch, step):
    from candleworks.plans import lake as plans
    from candleworks.session import run_dir
    from candleworks.sources import lake as lk
    from candleworks.streaming.landing import LakeLanding, land_stream, read_topic_files

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = run_dir(spark, "test-interrupted")
    lake = LakeLanding(spark, f"{base}/lake")
    landed = land_stream(spark, read_topic_files(spark, root, name_glob="topic_messages.parquet"), lake)
    paths = f"{base}/raw", f"{base}/log"
    moves, move = [], lk.move_path

    def ends(*args):
        raise KeyboardInterrupt("the process ends here")

    def second_move_ends(spark, src, dst):
        if moves:
            ends()
        moves.append(src)
        move(spark, src, dst)

    with monkeypatch.context() as patched:
        if step == "before the log":
            stage = lk.stage_load
            patched.setattr(lk, "stage_load", lambda *args: (stage(*args), ends()))
        elif step == "after the log":
            patched.setattr(lk, "settle_load", ends)
        else:
            patched.setattr(lk, "move_path", second_move_ends)
        with pytest.raises(KeyboardInterrupt):
            plans.load_commits(spark, lake, *paths)
    plans.follow_commits(spark, lake, *paths, until_done=True)
    assert_same_multiset(spark_rows(lk.read_raw(spark, paths[0])), spark_rows(lk.lake_as_raw(landed)))


def test_a_second_recovery_appends_nothing(spark):
    from candleworks.session import run_dir
    from candleworks.sources.lake import append_raw, read_raw
    from candleworks.sources.tables import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table = f"{run_dir(spark, 'test-recover')}/raw"
    raw, topic = read_table(spark, root, "raw_klines"), read_table(spark, root, "topic_messages")
    append_raw(raw, table)
    recovery.recover_raw(spark, topic, table)
    once = read_raw(spark, table).count()
    recovery.recover_raw(spark, topic, table)
    assert read_raw(spark, table).count() == once > raw.count()
