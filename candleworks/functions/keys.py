"""Candle surrogate key and topic message encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key text: symbol, '-', close time in UTC with milliseconds, then '+00'.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
KEY_SUFFIX = "+00"


def surrogate_key(symbol="symbol", close_time="close_time") -> Column:
    """``kline_pk``; NULL when either part is NULL (concat, not concat_ws)."""
    sym = F.col(symbol) if isinstance(symbol, str) else symbol
    ts = F.col(close_time) if isinstance(close_time, str) else close_time
    return F.concat(sym, F.lit("-"), F.date_format(ts, KEY_TIME_FORMAT), F.lit(KEY_SUFFIX))


def encode_message(key: Column, fields: list[Column]) -> list[Column]:
    """Topic record columns: UTF-8 key and compact UTF-8 JSON value.

    NULL fields are written as ``null`` rather than omitted.
    """
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return [F.encode(key, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value")]
