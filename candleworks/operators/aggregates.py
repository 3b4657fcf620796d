"""Report aggregates, shares and orderings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.math import safe_divide
from candleworks.functions.time import floor_to_seconds, to_timestamp_literal

REPORT_HOURS = 24
REPORT_BUCKET_S = 300


def filter_trailing(fact: DataFrame, as_of, hours: int = REPORT_HOURS) -> DataFrame:
    """Rows with ``open_time >= as_of - hours``; inclusive, no upper bound."""
    return fact.where(F.col("open_time") >= to_timestamp_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(int(hours))))


def volume_by_symbol(df: DataFrame) -> DataFrame:
    return df.groupBy("symbol").agg(F.sum("volume").alias("total_volume"))


def volume_by_category(df: DataFrame) -> DataFrame:
    return df.groupBy("category").agg(F.sum("volume").alias("total_volume"))


def volume_by_bucket(df: DataFrame, width_s: int = REPORT_BUCKET_S) -> DataFrame:
    return df.groupBy(floor_to_seconds("close_time", width_s).alias("kline_5min"), "symbol").agg(
        F.sum("volume").alias("total_volume")
    )


def share_of_total(df: DataFrame, value: str = "total_volume", partition: list[str] | None = None) -> DataFrame:
    """Each group's share of the grand total, NULL when the total is 0 or NULL.

    Runs after grouping, over one row per group, so the window's single
    partition stays as small as the number of groups.
    """
    w = Window.partitionBy(*(partition or []))
    total = F.sum(value).over(w)
    return df.withColumn("volume_share", safe_divide(F.col(value), total))


def order_by_share(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col("volume_share").desc_nulls_last(), F.col(key).asc_nulls_first())


def order_by_time_volume(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("kline_5min").asc_nulls_first(),
        F.col("total_volume").desc_nulls_last(),
        F.col("symbol").asc_nulls_first(),
    )


def join_symbols(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join on exact symbol, fact columns first; unknown or NULL symbols keep NULL attributes."""
    attributes = [c for c in dim.columns if c != "symbol"]
    return fact.join(dim, on="symbol", how="left").select(*fact.columns, *attributes)


def freshness_status(age_seconds: Column, warn_s: int, error_s: int) -> Column:
    return (
        F.when(age_seconds.isNull(), F.lit("error"))
        .when(age_seconds > F.lit(float(error_s)), F.lit("error"))
        .when(age_seconds > F.lit(float(warn_s)), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
