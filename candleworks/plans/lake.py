"""Lake jobs: commit decisions, progress, reconciliation, loading, compaction, retention."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.functions.time import partition_label, to_timestamp_literal
from candleworks.operators import listing, watermarks
from candleworks.operators.compaction import rewrite_buckets
from candleworks.operators.dedup import dedup_latest, keyed
from candleworks.operators.partitions import finish_replacement
from candleworks.session import delete_path, list_names, newest_change, path_exists, run_dir
from candleworks.sources import lake as lk
from candleworks.sources.tables import read_table
from candleworks.streaming.landing import LakeLanding

# Retention is judged as of the end of the bundled half-year of data.
RETENTION_AS_OF = "2025-06-30 00:00:00"
POLL_INTERVAL_S = 10
MAX_FAILURES = 3


def latest_lake_candles(lake: DataFrame) -> DataFrame:
    """The newest landed version of every candle, lake columns unchanged."""
    return dedup_latest(keyed(lake)).select(*schemas.LAKE_COLUMNS)


def lake_raw_reconcile(lake: DataFrame, raw: DataFrame, width_s: int = 60) -> DataFrame:
    """Per lake bucket: rows and distinct rows in the lake and in raw.

    Raw rows are labelled with their close-time bucket and cut down to the
    lake's buckets by a semi join before anything is grouped; exact copies
    collapse in the map-side combine of the first grouping.
    """
    cols = schemas.RAW_COLUMNS

    def stats(rows: DataFrame, prefix: str) -> DataFrame:
        per_row = rows.groupBy("folder_ts", *cols).agg(F.count(F.lit(1)).alias("n"))
        return per_row.groupBy("folder_ts").agg(
            F.sum("n").alias(f"{prefix}_rows"), F.count(F.lit(1)).alias(f"{prefix}_distinct")
        )

    lake_rows = lake.where(F.col("folder_ts").isNotNull()).select(
        "folder_ts", *[F.col(c).cast(schemas.RAW[c].dataType) for c in cols]
    )
    buckets = lake_rows.select("folder_ts").distinct()
    raw_rows = raw.withColumn("folder_ts", partition_label("close_time", width_s)).join(
        buckets, on="folder_ts", how="left_semi"
    )
    out = stats(lake_rows, "lake").join(stats(raw_rows, "raw"), on="folder_ts", how="left")
    return out.select(
        "folder_ts",
        "lake_rows",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        "lake_distinct",
        F.coalesce("raw_distinct", F.lit(0)).cast("bigint").alias("raw_distinct"),
    )


def load_partitions(lake: DataFrame, buckets: DataFrame) -> DataFrame:
    """Lake rows of the given buckets, the NULL bucket too, in the raw table's schema.

    ``buckets`` is one poll's list, at most the poll cap long, so it is
    broadcast to the semi join.
    """
    chosen = F.broadcast(buckets.select(F.col("folder_ts").alias("chosen")).distinct())
    return lk.lake_as_raw(lake.join(chosen, F.col("folder_ts").eqNullSafe(F.col("chosen")), "left_semi"))


def load_raw(
    spark: SparkSession,
    lake: DataFrame,
    objects: DataFrame,
    load_log: DataFrame,
    raw_table: str,
    log_table: str,
    loaded_at: dt.datetime | None = None,
) -> int:
    """Append newly committed buckets to raw and record the load; returns buckets loaded.

    Every (folder_ts, generation) marker that has no successful load is
    loaded once: its rows are appended (raw is at-least-once, so a bucket
    recommitted under a new generation is appended again in full) and one
    log row per source file is written with status SUCCESS.  A failed append
    is logged as FAILED with its error and, having no successful load, is
    picked up again by the next run.  Buckets whose rows are not in the lake
    yet are left pending.
    """
    lk.create_raw_table(spark, raw_table)
    _settle_logged(spark, raw_table, log_table)
    landed = lake.select("folder_ts").distinct()
    pending = listing.committed_partitions(objects, load_log).join(landed, "folder_ts", "left_semi").cache()
    n = pending.count()
    if n == 0:
        pending.unpersist()
        return 0
    files = listing.data_files(objects).select("folder_ts", F.col("object_name").alias("source_object"))
    sources = pending.join(files, on="folder_ts", how="left").withColumn(
        "source_object", F.coalesce("source_object", "object_name")
    )
    _append_and_log(lake, pending, sources, load_log, raw_table, log_table, loaded_at)
    pending.unpersist()
    return n


def _append_and_log(
    lake: DataFrame,
    pending: DataFrame,
    sources: DataFrame,
    load_log: DataFrame,
    raw_table: str,
    log_table: str,
    loaded_at: dt.datetime | None = None,
) -> bool:
    """Append one poll's buckets to raw and log a row per source; whether the append succeeded.

    The candles are staged first and count from the moment the log names their
    load.  So a run that ends before that leaves nothing, and one that ends
    after it leaves only files to move, which the next run does.
    """
    spark = lake.sparkSession
    last_id = max([load_log.agg(F.coalesce(F.max("load_id"), F.lit(0))).first()[0], *lk.staged_loads(spark, raw_table)])
    entries = sources.select(
        (F.lit(last_id) + F.dense_rank().over(Window.orderBy("folder_ts"))).alias("load_id"),
        "folder_ts",
        "generation",
        "source_object",
        (F.lit(loaded_at) if loaded_at else F.current_timestamp()).alias("loaded_at"),
    )
    try:
        lk.stage_load(load_partitions(lake, pending), raw_table, last_id + 1)
        error_text = None
    except Exception as exc:  # the failure is recorded and retried by the next run
        error_text = str(exc)
    status = F.lit("SUCCESS" if error_text is None else "FAILED").alias("status")
    entries.select("*", status, F.lit(error_text).cast("string").alias("error_message")).select(
        *schemas.LOAD_LOG.fieldNames()
    ).coalesce(1).write.mode("append").parquet(log_table)
    if error_text is None:
        lk.settle_load(spark, raw_table, last_id + 1)
    return error_text is None


def _settle_logged(spark: SparkSession, raw_table: str, log_table: str) -> None:
    """Add the candles of loads that an interrupted run logged but did not finish."""
    staged = lk.staged_loads(spark, raw_table)
    if staged and path_exists(spark, log_table):
        log = spark.read.schema(schemas.LOAD_LOG).parquet(log_table)
        logged = log.where(F.col("load_id").isin(staged) & (F.col("status") == "SUCCESS")).select("load_id").distinct()
        for row in logged.collect():
            lk.settle_load(spark, raw_table, row.load_id)


def load_commits(spark: SparkSession, lake: LakeLanding, raw_table: str, log_table: str, limit: int = listing.POLL_LIMIT) -> int | None:
    """One poll: append up to ``limit`` buckets that the landing stream committed and raw lacks.

    Returns the number of buckets loaded, or None if the append failed; the
    failure is in the log and the same buckets are pending again.
    """
    lk.create_raw_table(spark, raw_table)
    if not path_exists(spark, log_table):
        spark.createDataFrame([], schemas.LOAD_LOG).write.parquet(log_table)
    _settle_logged(spark, raw_table, log_table)
    load_log = spark.read.schema(schemas.LOAD_LOG).parquet(log_table)
    pending = listing.pending_commits(lake.read_commits(), load_log, limit).cache()
    n = pending.count()
    loaded = not n or _append_and_log(lake.read_data(), pending, pending, load_log, raw_table, log_table)
    pending.unpersist()
    return n if loaded else None


def follow_commits(
    spark: SparkSession,
    lake: LakeLanding,
    raw_table: str,
    log_table: str,
    until_done: bool = False,
    interval_s: float = POLL_INTERVAL_S,
    limit: int = listing.POLL_LIMIT,
) -> None:
    """Poll the landing stream's commits, waiting ``interval_s`` after a poll that loaded nothing.

    With ``until_done`` it returns at the first poll with nothing pending,
    and raises if the same buckets fail ``MAX_FAILURES`` times in a row.
    """
    failures = 0
    while True:
        n = load_commits(spark, lake, raw_table, log_table, limit)
        failures = failures + 1 if n is None else 0
        if until_done and n == 0:
            return
        if until_done and failures == MAX_FAILURES:
            raise RuntimeError(f"loads keep failing; see the errors in {log_table}")
        if not n:
            time.sleep(interval_s)


def compact_partitions(
    spark: SparkSession,
    lake_path: str,
    buckets: DataFrame,
    target_bytes: int = listing.COMPACTION_TARGET_BYTES,
) -> list[str]:
    """Rewrite the given buckets' small files in place into files near ``target_bytes``.

    Only the buckets' names reach the driver; other buckets are not touched.
    """
    finish_replacement(spark, lake_path)
    labels = [r["folder_ts"] for r in buckets.select("folder_ts").distinct().collect() if r["folder_ts"]]
    rewrite_buckets(spark, lk.read_lake(spark, lake_path), lake_path, labels, target_bytes, marked=True)
    return labels


# Jobs over a folder of tables -------------------------------------------------


def commit_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Lake buckets the event-time watermark has completed."""
    return watermarks.commit_partitions(read_table(spark, root, "lake_candles"))


def active_watermark_job(spark: SparkSession, root: str) -> DataFrame:
    """The commit watermark over the lake's active symbols."""
    return watermarks.active_watermark(read_table(spark, root, "lake_candles"))


def symbol_progress_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol progress and idleness of the landed stream."""
    return watermarks.symbol_progress(read_table(spark, root, "lake_candles"))


def late_rows_by_bucket_job(spark: SparkSession, root: str) -> DataFrame:
    """Lake buckets that received rows after their first commit."""
    return watermarks.late_rows_by_bucket(read_table(spark, root, "lake_candles"))


def latest_lake_candles_job(spark: SparkSession, root: str) -> DataFrame:
    """The newest landed version of every candle in the lake."""
    return latest_lake_candles(read_table(spark, root, "lake_candles"))


def lake_raw_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """The lake against the raw table, bucket by bucket."""
    return lake_raw_reconcile(read_table(spark, root, "lake_candles"), read_table(spark, root, "raw_klines"))


def marker_globs_job(spark: SparkSession, root: str) -> DataFrame:
    """The glob selecting each committed bucket's files, per commit marker in the listing."""
    return listing.marker_globs(read_table(spark, root, "lake_objects"))


def committed_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Committed buckets whose current marker is not yet loaded, oldest first, one poll's worth."""
    return listing.committed_partitions(read_table(spark, root, "lake_objects"), read_table(spark, root, "load_log"))


def load_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows of one poll's pending buckets, in the raw table's schema."""
    pending = committed_partitions_job(spark, root)
    return load_partitions(read_table(spark, root, "lake_candles"), pending)


def repeated_loads_job(spark: SparkSession, root: str) -> DataFrame:
    """Marker generations loaded into raw more than once."""
    return listing.repeated_loads(read_table(spark, root, "load_log"))


def compaction_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Committed buckets of several small files, with the file count compaction leaves."""
    return listing.compaction_plan(read_table(spark, root, "lake_objects"))


def expire_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Lake buckets past the 90-day retention, judged from the listing."""
    return listing.expire_partitions(read_table(spark, root, "lake_objects"), RETENTION_AS_OF)


def load_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """One load run against a deployment whose raw table and load log are the given snapshots."""
    base = run_dir(spark, "load_raw")
    raw_table, log_table = f"{base}/raw", f"{base}/load_log"
    lk.create_raw_table(spark, raw_table)
    lk.append_raw(read_table(spark, root, "raw_klines"), raw_table)
    read_table(spark, root, "load_log").write.parquet(log_table)
    load_raw(
        spark,
        read_table(spark, root, "lake_candles"),
        read_table(spark, root, "lake_objects"),
        spark.read.schema(schemas.LOAD_LOG).parquet(log_table),
        raw_table,
        log_table,
    )
    return lk.read_raw(spark, raw_table)


def compact_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the lake rows as small files, then compact the committed buckets."""
    lake_path = f"{run_dir(spark, 'compact_partitions')}/lake"
    rows = read_table(spark, root, "lake_candles")
    lk.write_lake(rows, lake_path, mode="overwrite", files_per_bucket=4)
    landed = lk.read_lake(spark, lake_path)
    compact_partitions(spark, lake_path, watermarks.commit_partitions(landed))
    return lk.read_lake(spark, lake_path)


# DuckDB statements stating the lake jobs, over views named after the tables.

COMMIT_PARTITIONS_SQL = """
with w as (select max(close_time) - interval 5 second as wm from lake_candles)
select folder_ts, strptime(folder_ts, '%Y-%m-%d %H:%M:%S')::timestamp at time zone 'UTC' as bucket_start, count(*) as row_count
from lake_candles, w
group by folder_ts, wm
having wm > strptime(folder_ts, '%Y-%m-%d %H:%M:%S')::timestamp at time zone 'UTC' + interval 70 second
"""

ACTIVE_WATERMARK_SQL = """
with r as (select * from lake_candles where symbol is not null and close_time is not null and ingested_at is not null),
s as (select symbol, max(close_time) as lc, max(ingested_at) as li from r group by symbol),
g as (select max(ingested_at) as g from r)
select min(lc) filter (where li >= g - interval 10 second) - interval 5 second as watermark,
       count(*) filter (where li >= g - interval 10 second) as active_symbols,
       count(*) filter (where li < g - interval 10 second) as idle_symbols
from s, g
"""

SYMBOL_PROGRESS_SQL = """
with g as (select max(ingested_at) as g from lake_candles)
select symbol, max(close_time) as last_close_time, max(ingested_at) as last_ingested_at, count(*) as row_count,
       case when max(ingested_at) is null then null else max(ingested_at) < any_value(g) - interval 10 second end as idle
from lake_candles, g where symbol is not null group by symbol
"""

# The replay stated literally: the watermark after each arrival time, the first
# arrival time at which it passes a bucket holding an arrived row, then late rows.
LATE_ROWS_BY_BUCKET_SQL = """
with r as (select * from lake_candles where close_time is not null and ingested_at is not null),
t as (select distinct ingested_at as t from r),
w as (select t.t, (select max(close_time) from r where r.ingested_at <= t.t) - interval 5 second as wm from t),
b as (select folder_ts, strptime(folder_ts, '%Y-%m-%d %H:%M:%S')::timestamp at time zone 'UTC' as s,
             min(ingested_at) as first_ingest from r group by folder_ts),
fc as (select b.folder_ts, min(w.t) as first_commit from b join w
         on w.wm > b.s + interval 70 second and w.t >= b.first_ingest group by b.folder_ts)
select fc.folder_ts, fc.first_commit, count(*) as late_rows
from fc join r on r.folder_ts = fc.folder_ts and r.ingested_at > fc.first_commit
group by fc.folder_ts, fc.first_commit
"""

LATEST_LAKE_CANDLES_SQL = """
select * from lake_candles where symbol is not null and close_time is not null
qualify row_number() over (partition by symbol, close_time order by ingested_at desc nulls last,
  trades desc nulls last, volume desc nulls last, close desc nulls last, high desc nulls last,
  low desc nulls last, open desc nulls last, open_time desc nulls last) = 1
"""

LAKE_RAW_RECONCILE_SQL = """
with l as (select folder_ts, count(*) as lake_rows from lake_candles where folder_ts is not null group by 1),
ld as (select folder_ts, count(*) as lake_distinct from (
         select distinct folder_ts, symbol, open_time, close_time, open, high, low, close, volume,
                cast(trades as bigint), ingested_at from lake_candles where folder_ts is not null) group by 1),
rr as (select strftime(time_bucket(interval 60 second, close_time), '%Y-%m-%d %H:%M:%S') as folder_ts, * from raw_klines
       where close_time is not null),
r as (select folder_ts, count(*) as raw_rows from rr group by 1),
rd as (select folder_ts, count(*) as raw_distinct from (select distinct * from rr) group by 1)
select l.folder_ts, l.lake_rows, coalesce(r.raw_rows, 0) as raw_rows, ld.lake_distinct, coalesce(rd.raw_distinct, 0) as raw_distinct
from l join ld using (folder_ts) left join r using (folder_ts) left join rd using (folder_ts)
"""

MARKER_GLOBS_SQL = """
select object_name, '/lake/' || left(object_name, length(object_name) - 8) || '*' as glob
from lake_objects where regexp_full_match(object_name, '.*folder_ts=.*_SUCCESS')
"""

COMMITTED_PARTITIONS_SQL = """
with m as (
  select replace(regexp_extract(object_name, 'folder_ts=([^/]*)', 1), '%3A', ':') as folder_ts, generation, object_name
  from lake_objects where regexp_full_match(object_name, '.*folder_ts=.*_SUCCESS') and object_name like '%/\\_SUCCESS' escape '\\')
select * from m
where not exists (select 1 from load_log l where l.status = 'SUCCESS' and l.folder_ts = m.folder_ts and l.generation = m.generation)
order by folder_ts limit 1000
"""

LOAD_PARTITIONS_SQL = """
with p as (""" + COMMITTED_PARTITIONS_SQL + """)
select symbol, open_time, close_time, open, high, low, close, volume, cast(trades as bigint) as trades, ingested_at
from lake_candles where folder_ts in (select folder_ts from p)
"""

LOAD_RAW_SQL = "select * from raw_klines union all select * from (" + LOAD_PARTITIONS_SQL + ")"

REPEATED_LOADS_SQL = """
select folder_ts, generation, count(distinct load_id) as loads, min(loaded_at) as first_loaded_at, max(loaded_at) as last_loaded_at
from load_log where status = 'SUCCESS' group by 1, 2 having count(distinct load_id) > 1
"""

COMPACTION_PLAN_SQL = """
with o as (select *, regexp_extract(object_name, '(^|/)folder_ts=([^/]*)/', 2) as label,
                  regexp_extract(object_name, '[^/]*$') as last from lake_objects),
d as (select replace(label, '%3A', ':') as folder_ts, count(*) as data_files, sum(size_bytes) as total_bytes
      from o where label <> '' and starts_with(last, 'part-') group by 1),
c as (select distinct replace(label, '%3A', ':') as folder_ts from o where label <> '' and last = '_SUCCESS')
select folder_ts, data_files, cast(total_bytes as bigint) as total_bytes,
       cast(greatest(1, ceil(total_bytes / 134217728)) as bigint) as target_files
from d where data_files > 1 and folder_ts in (select folder_ts from c)
"""

EXPIRE_PARTITIONS_SQL = """
with o as (select *, regexp_extract(object_name, '(^|/)folder_ts=([^/]*)(/|$)', 2) as label from lake_objects)
select replace(label, '%3A', ':') as folder_ts, max(updated_at) as newest_update, count(*) as objects
from o where label <> '' group by 1
having max(updated_at) <= timestamptz '2025-06-30 00:00:00+00' - interval 90 day
"""

COMPACT_PARTITIONS_SQL = "select * from lake_candles"


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Data files under ``path`` with size and modification time, listed by Spark.

    The binary-file source lists in parallel and, with its content column
    unselected, opens no file.
    """
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select("path", "length", "modificationTime")
    )


def expire_lake(spark: SparkSession, lake_base: str, as_of, days: int = listing.RETENTION_DAYS) -> list[str]:
    """Drop whole lake buckets, and landing batches, whose newest file is ``days`` old at ``as_of``.

    A bucket folder goes only as a whole, and its marker's age counts too.  A
    landing batch stays as long as a living bucket may be rebuilt from it.
    Returns the expired bucket labels.
    """
    base = lake_base.rstrip("/")
    cutoff = to_timestamp_literal(as_of) - F.make_dt_interval(F.lit(int(days)))
    expired: list[str] = []
    data = f"{base}/data"
    if path_exists(spark, data):
        label = F.regexp_extract("path", r"/folder_ts=([^/]*)/[^/]*$", 1)
        buckets = (
            file_listing(spark, data).withColumn("_label", label).where(F.col("_label") != "")
            .groupBy("_label").agg(F.max("modificationTime").alias("newest"))
            .where(F.col("newest") <= cutoff)
        )
        for row in buckets.withColumn("until", F.unix_millis(cutoff)).toLocalIterator():
            if newest_change(spark, f"{data}/folder_ts={row['_label']}") > row["until"]:
                continue
            delete_path(spark, f"{data}/folder_ts={row['_label']}")
            expired.append(row["_label"].replace("%3A", ":").replace("%20", " "))
    living = [n.removeprefix("folder_ts=").replace("%3A", ":") for n in list_names(spark, data)]
    needed = LakeLanding(spark, base).batches_of(living)
    for folder in ("landing", "quarantine"):
        root = f"{base}/{folder}"
        if not list_names(spark, root):
            continue
        batch = F.regexp_extract("path", r"/(b-[0-9]+-[0-9]+)/[^/]*$", 1)
        old = (
            file_listing(spark, root).withColumn("_batch", batch).where(F.col("_batch") != "")
            .groupBy("_batch").agg(F.max("modificationTime").alias("newest"))
            .where(F.col("newest") <= cutoff)
        )
        for row in old.toLocalIterator():
            if folder == "quarantine" or row["_batch"] not in needed:
                delete_path(spark, f"{root}/{row['_batch']}")
    return sorted(expired)
