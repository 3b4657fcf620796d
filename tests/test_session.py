from candleworks.session import list_names, make_dirs, path_exists, publish_once, run_dir, shared_dir


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base.rstrip("/").endswith(spark.conf.get("spark.checkpoint.dir").rstrip("/").split(":")[-1])
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_publish_once_writes_a_folder_once(spark):
    base = run_dir(spark, "publish")
    calls = []

    def write(path):
        calls.append(path)
        make_dirs(spark, path)

    assert publish_once(spark, write, f"{base}/b-1", f"{base}/_scratch")
    assert not publish_once(spark, write, f"{base}/b-1", f"{base}/_scratch")
    assert len(calls) == 1 and path_exists(spark, f"{base}/b-1")
    assert list_names(spark, base) == ["_scratch", "b-1"]
