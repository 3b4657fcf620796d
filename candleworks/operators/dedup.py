"""Latest version of each candle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.keys import surrogate_key

CANDLE_KEY = ("symbol", "close_time")
# Rank of candle versions: newest receipt first, then ties broken by these
# columns, each descending with NULLs last.
VERSION_ORDER = ("ingested_at", "trades", "volume", "close", "high", "low", "open", "open_time")


def version_rank_order(prefix: str = ""):
    return [F.col(prefix + c).desc_nulls_last() for c in VERSION_ORDER]


def dedup_latest(df: DataFrame, keys=CANDLE_KEY, order=VERSION_ORDER) -> DataFrame:
    """One row per key: the highest-ranked version.

    ``row_number() = 1`` lets the planner add a partial per-key limit before
    the shuffle (WindowGroupLimit), so repeated versions collapse map-side.
    The key includes ``close_time``, so even a symbol holding a large share
    of the rows spreads over all shuffle partitions.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def reject_null_keys(df: DataFrame) -> DataFrame:
    """Rows that cannot form a candle key."""
    return df.where(F.col("symbol").isNull() | F.col("close_time").isNull())


def keyed(df: DataFrame) -> DataFrame:
    """Rows with a full candle key."""
    return df.where(F.col("symbol").isNotNull() & F.col("close_time").isNotNull())


def project_staging(df: DataFrame) -> DataFrame:
    """Raw columns with the surrogate key in front."""
    cols = ["symbol", "open_time", "close_time", "open", "high", "low", "close", "volume", "trades", "ingested_at"]
    return df.select(surrogate_key().alias("kline_pk"), *cols)


def staging_rows(raw: DataFrame) -> DataFrame:
    """Raw rows to staging rows: reject NULL keys, keep the latest version, add the key."""
    return project_staging(dedup_latest(keyed(raw)))
