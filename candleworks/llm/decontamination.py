"""Removal of benchmark text: a prefix-filtered join of item windows with the documents.

An item's windows are its runs of ten words.  A document can hold a window
only if it holds the window's rarest word, so one word per window is enough
as its prefix: words are ordered by their count in the documents, occurrences
of the rarest are joined, the window is placed around them, and only windows
that fit into the document are compared word for word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.text import ascii_lower, documents, join_by_document, text_key, words
from candleworks.sources.tables import table_path

WINDOW = 10
#: Windows up to which the join may broadcast them (about 150 bytes each).
MAX_BROADCAST_WINDOWS = 200_000


def _word_key(word: str):
    return F.xxhash64(F.lower(word))


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: window (text), length, item_ids (as strings)."""
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), words(ascii_lower(F.col("text"))).alias("words"))
    last = F.greatest(F.size("words") - size, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, size))
    return (
        texts.where(F.size("words") > 0)
        .select("item_id", F.explode(runs).alias("run"))
        .groupBy(F.array_join("run", " ").alias("window"), F.size("run").alias("length"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _positions(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words(F.col("text")).alias("words"))
    return texts.select("*", F.posexplode("words").alias("position", "word")).withColumn(
        "word_key", _word_key("word")
    )


def contaminated_spans(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Occurrences of item windows: doc_id, text_key, start, length, item_ids.

    ``start`` counts words from 0.  Items without words have no windows; an
    item of fewer than ``size`` words is one window.
    """
    windows = item_windows(items, size)
    few = windows.limit(MAX_BROADCAST_WINDOWS + 1).count() <= MAX_BROADCAST_WINDOWS
    sized = F.broadcast if few else (lambda df: df)

    in_window = windows.select("*", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    in_window = in_window.withColumn("word_key", _word_key("word"))
    vocabulary = in_window.select("word_key").distinct()
    counts = _positions(docs).join(sized(vocabulary), "word_key", "left_semi").groupBy("word_key").count()
    rarest = F.min_by(F.struct("word_key", "offset"), F.struct("count", "word_key", "offset"))
    # A word that no document holds counts 0 and rules its windows out.
    prefixes = (
        in_window.join(counts, "word_key", "left")
        .fillna(0, ["count"])
        .groupBy("window", "length", "item_ids")
        .agg(rarest.alias("prefix"), F.min("count").alias("count"))
        .where("count > 0")
        .select("window", "length", "item_ids", "prefix.*")
    )
    start = F.col("position") - F.col("offset")
    return (
        _positions(docs)
        .join(sized(prefixes), "word_key")
        .where((start >= 0) & (start + F.col("length") <= F.size("words")))
        .where(ascii_lower(F.array_join(F.slice("words", start + 1, F.col("length")), " ")) == F.col("window"))
        .select("doc_id", "text_key", start.alias("start"), "length", "item_ids")
        .distinct()
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark text in each document, one row per input row.

    ``n_hit`` counts the words inside any window, ``item_list`` holds the
    items found, sorted as strings.  Null and empty texts have no hits.
    """
    spans = contaminated_spans(docs, items)
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc_id", "text_key").orderBy("start", "length").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered = F.coalesce(F.max(end).over(before), F.lit(0))
    found = (
        spans.withColumn("new_words", F.greatest(end - F.greatest("start", covered), F.lit(0)))
        .groupBy("doc_id", "text_key")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_list"),
        )
    )
    rows = docs.select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        F.size(words(F.col("text"))).cast("long").alias("n_words"),
    )
    return join_by_document(rows, found).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_list", F.array().cast("array<string>")).alias("item_list"),
    )


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that each document repeats."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    return contamination(documents(spark, root), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_list").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_list", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
