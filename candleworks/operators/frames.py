"""Exchange feed frames to closed candles.

A frame is a combined-stream envelope ``{"stream": ..., "data": {"s": SYMBOL,
"k": {...}}}``.  The candle body is parsed as a string map, because its keys
``t`` and ``T`` differ only by case and a struct would confuse them.  Numbers
are quoted before the parse, so the map holds every value's text as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.keys import encode_message
from candleworks.functions.once import STRICT_JSON, quoted_numbers, with_column_once
from candleworks.functions.time import ingest_stamp, millis_to_timestamp

# Candle body fields every closed frame must carry, as the feed names them.
REQUIRED_K = ("t", "T", "o", "h", "l", "c", "v", "n")
PRICE_FIELDS = (("open", "o"), ("high", "h"), ("low", "l"), ("close", "c"), ("volume", "v"))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add the envelope (``_top``), ``data`` object (``_data``) and candle body (``_k``), NULL where there is no such object.

    Of a repeated key the first value counts.
    """
    # As the only element of an array a text fails to parse when more follows it.
    listed = F.concat(F.lit("["), quoted_numbers(F.col("payload")), F.lit("]"))
    text = with_column_once(frames, "_text", listed)
    # Declared as objects, data and data.k are NULL when they are strings or numbers.
    both = F.struct(
        F.from_json("_text", "array<struct<data:map<string,string>>>", STRICT_JSON).alias("data"),
        F.from_json("_text", "array<struct<data:struct<k:map<string,string>>>>", STRICT_JSON).alias("body"),
    )
    parsed = with_column_once(text, "_parsed", both)
    return parsed.select(
        *frames.columns,
        F.when(F.size("_parsed.data") == 1, F.col("_parsed.data")[0]).alias("_top"),
        F.when(F.size("_parsed.data") == 1, F.col("_parsed.data")[0]["data"]).alias("_data"),
        F.when(F.size("_parsed.body") == 1, F.col("_parsed.body")[0]["data"]["k"]).alias("_k"),
    )


def is_closed(k: Column) -> Column:
    """The closed flag: JSON true or the text "true"."""
    return F.coalesce(k["x"] == F.lit("true"), F.lit(False))


def reject_reason() -> Column:
    """Why a parsed frame cannot become a candle, or NULL.

    Checked in order: not a JSON object; no ``data`` or ``data.k`` object;
    no closed flag; a closed candle missing ``data.s`` or a body field (a
    JSON null counts as present).  Open candles are never rejected.
    """
    top, data, k = F.col("_top"), F.col("_data"), F.col("_k")
    missing = ~F.map_contains_key(data, F.lit("s"))
    for name in REQUIRED_K:
        missing = missing | ~F.map_contains_key(k, F.lit(name))
    return (
        F.when(top.isNull(), F.lit("invalid_json"))
        .when(data.isNull() | k.isNull(), F.lit("missing_data"))
        .when(~F.map_contains_key(k, F.lit("x")), F.lit("missing_flag"))
        .when(is_closed(k) & missing, F.lit("missing_field"))
    )


def classify_frames(frames: DataFrame) -> DataFrame:
    """Parsed frames with their reject reason in ``_reason``."""
    parsed = parse_frames(frames)
    return parsed.withColumn("_reason", reject_reason())


def rejected_frames(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_reason").isNotNull()).select("frame_id", F.col("_reason").alias("reason"))


def split_bad_frames(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): classified frames without a reject reason, and ``frame_id, reason`` rejects."""
    classified = classify_frames(frames)
    return classified.where(F.col("_reason").isNull()), rejected_frames(classified)


def filter_closed(classified: DataFrame) -> DataFrame:
    """Closed candles that passed every check."""
    return classified.where(F.col("_reason").isNull() & is_closed(F.col("_k")))


def filter_symbols(classified: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep frames whose ``data.s``, ignoring case, is one of ``symbols.symbol``.

    The list is deduplicated; the planner decides how to join it.
    """
    listed = symbols.where(F.col("symbol").isNotNull()).select(F.lower("symbol").alias("_sym")).distinct()
    return classified.join(listed, F.lower(F.col("_data")["s"]) == F.col("_sym"), "left_semi")


def flatten_candles(accepted: DataFrame) -> DataFrame:
    """Typed candle rows; ``ingested_at`` is the frame's receipt time."""
    k = F.col("_k")
    return accepted.select(
        "frame_id",
        F.col("_data")["s"].alias("symbol"),
        millis_to_timestamp(k["t"].try_cast("bigint")).alias("open_time"),
        millis_to_timestamp(k["T"].try_cast("bigint")).alias("close_time"),
        *[k[src].try_cast("double").alias(name) for name, src in PRICE_FIELDS],
        k["n"].try_cast("int").alias("trades"),
        F.col("received_at").alias("ingested_at"),
    )


def message_fields(accepted: DataFrame) -> list[Column]:
    """The topic value's fields, in order; prices and volume keep their text."""
    k = F.col("_k")
    return [
        F.col("_data")["s"].alias("symbol"),
        k["t"].try_cast("bigint").alias("open_time"),
        k["T"].try_cast("bigint").alias("close_time"),
        *[k[src].alias(name) for name, src in PRICE_FIELDS],
        k["n"].try_cast("int").alias("trades"),
        ingest_stamp(F.col("received_at")).alias("ingested_at"),
    ]


def to_messages(accepted: DataFrame) -> DataFrame:
    """``frame_id, key, value`` topic records plus the routing columns ``symbol, close_ms``."""
    key_value = encode_message(F.col("_data")["s"], message_fields(accepted))
    return accepted.select(
        "frame_id",
        *key_value,
        F.col("_data")["s"].alias("symbol"),
        F.col("_k")["T"].try_cast("bigint").alias("close_ms"),
        F.col("received_at"),
    )


def tap_line(accepted: DataFrame) -> DataFrame:
    """One monitoring line per published candle: symbol, close, volume and trades."""
    def shown(c: Column) -> Column:
        return F.coalesce(c, F.lit("None"))

    n = F.col("_k")["n"].try_cast("bigint").cast("string")
    line = F.concat(
        shown(F.col("_data")["s"]),
        F.lit(" | close="),
        shown(F.col("_k")["c"]),
        F.lit(" | volume="),
        shown(F.col("_k")["v"]),
        F.lit(" | trades="),
        shown(n),
    )
    return accepted.select("frame_id", line.alias("line"))
