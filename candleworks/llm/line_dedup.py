"""Removal of lines that many sites share, by the spread of each line over sites.

One HyperLogLog sketch per line counts the different sites that hold it.
Sketches merge by aggregation, so a line on every page of the web costs no
more than a rare one.  Lines near the limit are counted again exactly, and
lines that reach it are dropped from every document but the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.text import documents, join_by_document, text_key, written

#: Sites from which on a line is boilerplate.
MIN_SITES = 10
#: Estimates within this share of the limit are replaced by exact counts.
MARGIN = 0.15
#: A letter or digit of any script, or an underscore; ``\w`` alone knows only ASCII.
WORD_CHARACTER = r"[\w\p{L}\p{N}]"


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with a word: doc_id, text_key, source, position, line (hash of the normalised line)."""
    plain = F.lower(F.trim(F.regexp_replace("_line", r"\s+", " ")))
    return (
        docs.select(
            "doc_id",
            text_key(F.col("text")).alias("text_key"),
            "source",
            F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("position", "_line"),
        )
        .where(F.col("_line").rlike(WORD_CHARACTER))
        .withColumn("line", F.xxhash64(plain))
        .drop("_line")
    )


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Of rows (doc_id, source, line), the lines on at least ``min_sites`` different sites: line, sites, first_doc_id.

    Documents without a source count for no site.
    """
    estimated = (
        lines.groupBy("line")
        .agg(F.hll_sketch_agg("source").alias("sketch"), F.min("doc_id").alias("first_doc_id"))
        .select("line", "first_doc_id", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN))
    )
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    # One row per line and site before the count keeps frequent lines small.
    near = (
        lines.join(estimated.where(~sure).select("line"), "line", "left_semi")
        .groupBy("line", "source")
        .agg(F.min("doc_id").alias("first_doc_id"))
        .groupBy("line")
        .agg(F.min("first_doc_id").alias("first_doc_id"), F.count("source").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return estimated.where(sure).unionByName(near)


def drop_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with the boilerplate lines cut from ``text``, and ``n_removed``, the lines cut.

    The first document (by id) that holds a line keeps it, so no text is lost
    altogether.  Null texts stay null; blank lines stay.  Columns that clash
    with ``n_removed`` are replaced.
    """
    lines = written(_lines(docs), "lines")
    removed = (
        lines.join(widespread_lines(lines, min_sites), "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc_id")))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("position").alias("_removed"))
    )
    keyed = docs.drop("n_removed", "text_key", "_removed").withColumn("text_key", text_key(F.col("text")))
    rest = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_removed", i))
    return (
        join_by_document(keyed, removed)
        .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
        .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)).cast("long"))
        .drop("text_key", "_removed")
    )


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more sites share."""
    return drop_widespread_lines(documents(spark, root)).select("doc_id", "text", "n_removed")
