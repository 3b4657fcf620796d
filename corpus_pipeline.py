"""From raw documents to packed training sequences.

Each stage gets the documents that its predecessor kept and returns those it
keeps, in the same columns; the last one returns packed sequences.  ``run``
writes every stage's result to the shared folder and reads it back, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.decontamination import contamination
from candleworks.llm.line_dedup import WORD_CHARACTER, drop_widespread_lines
from candleworks.llm.near_duplicates import near_duplicates
from candleworks.llm.packing import TOKENIZER, pack_documents
from candleworks.llm.quality_rules import quality_verdicts
from candleworks.llm.text import documents, written
from candleworks.sources.tables import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids; a null id matches a null id."""
    ids = rejected.select(F.col("doc_id").alias("rejected_id"))
    return docs.join(ids, docs.doc_id.eqNullSafe(ids.rejected_id), "left_anti")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly their host's boilerplate."""
    return _without(docs, quality_verdicts(docs).where("not kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sites share, and drop documents that had nothing else."""
    cut = drop_widespread_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(WORD_CHARACTER))
    n_chars = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _without(docs, contamination(docs, items).where("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences from the documents of a folder of tables."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
