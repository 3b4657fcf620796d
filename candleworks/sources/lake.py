"""The Parquet lake and the raw table.

The lake is partitioned by ``folder_ts``, the 60-second bucket of a
candle's close time.  Spark writes ':' in partition folder names as
``%3A``, the form the object listing shows.  The raw table is partitioned
by the UTC date of ``close_time`` and sorted by symbol within each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks import schemas
from candleworks.session import list_names, move_path, path_exists

RAW_PARTITION = "close_date"
#: Folder name of a staged load, before its id; readers skip it.
STAGED = "_load-"
RAW_TABLE_SCHEMA = T.StructType(schemas.RAW.fields + [T.StructField(RAW_PARTITION, T.DateType())])


def write_lake(rows: DataFrame, path: str, mode: str = "append", files_per_bucket: int | None = None) -> None:
    """Write lake rows partitioned by ``folder_ts``."""
    out = rows.select(*schemas.LAKE_COLUMNS)
    if files_per_bucket:
        slot = F.pmod(F.xxhash64(*schemas.LAKE_COLUMNS), F.lit(int(files_per_bucket)))
        out = out.repartition("folder_ts", slot)
    out.write.mode(mode).partitionBy("folder_ts").parquet(path)


def read_lake(spark: SparkSession, path: str, schema: T.StructType = schemas.LAKE) -> DataFrame:
    """Read lake rows with a declared schema: ``folder_ts`` stays text, never inferred."""
    return spark.read.schema(schema).parquet(path)


def lake_as_raw(lake: DataFrame) -> DataFrame:
    """Lake rows in the raw table's ten columns: ``trades`` widened, ``folder_ts`` dropped."""
    return lake.select(*[F.col(c).cast(schemas.RAW[c].dataType) for c in schemas.RAW_COLUMNS])


def create_raw_table(spark: SparkSession, path: str) -> None:
    """Create the raw table if it is absent, partitioned by the date of ``close_time``."""
    if not path_exists(spark, path):
        spark.createDataFrame([], RAW_TABLE_SCHEMA).write.partitionBy(RAW_PARTITION).parquet(path)


def _clustered(rows: DataFrame):
    out = rows.select(*schemas.RAW_COLUMNS).withColumn(RAW_PARTITION, F.to_date("close_time"))
    order = (RAW_PARTITION, "symbol", "close_time")
    return out.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(RAW_PARTITION)


def append_raw(rows: DataFrame, path: str) -> None:
    """Append candles to the raw table, clustered by symbol within each date."""
    _clustered(rows).mode("append").parquet(path)


def stage_load(rows: DataFrame, path: str, load_id: int) -> None:
    """Write a load's candles beside the raw table's own, where readers don't see them yet."""
    _clustered(rows).parquet(f"{path}/{STAGED}{load_id}")


def staged_loads(spark: SparkSession, path: str) -> list[int]:
    """Loads whose candles wait to be added to the raw table, or were given up."""
    return sorted(int(n.removeprefix(STAGED)) for n in list_names(spark, path) if n.startswith(STAGED))


def settle_load(spark: SparkSession, path: str, load_id: int) -> None:
    """Add a staged load's files to the raw table; what an earlier try has added is not there any more."""
    staged = f"{path}/{STAGED}{load_id}"
    for date in [n for n in list_names(spark, staged) if "=" in n]:
        for name in list_names(spark, f"{staged}/{date}"):
            move_path(spark, f"{staged}/{date}/{name}", f"{path}/{date}/{name}")
    move_path(spark, staged, f"{path}/_settled-{load_id}")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(path).select(*schemas.RAW_COLUMNS)
