"""Quality rules: text measures, and the share of a document that is its host's boilerplate.

Lines that stand in many different documents of one host (navigation,
notices, templates) say nothing about a document.  Without them some
documents have nothing left; those are rejected along with very short and
repetitive ones.  The first document that holds such a line is not judged by
it, so of a page with many edited copies one stays.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.text import documents, join_by_document, map_texts, text_key, written

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A line is boilerplate of a host when more than this share of the host's
#: different documents hold it, and at least so many do.
MAX_LINE_SHARE = 0.1
MIN_LINE_DOCUMENTS = 10
#: Share of a document's words that must remain without boilerplate lines.
MIN_REMAINING = 0.3

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside a run of ``size`` words that the text holds twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for i in range(size):
        inside[i : i + n] |= repeated
    return int(inside.sum())


def measures(text: str | None) -> tuple:
    """The columns of ``MEASURES``, then the distinct normalised lines as (hash, words)."""
    raw = (text or "").encode()
    words = raw.split()
    lines, exact, repeats = {}, set(), 0
    for line in raw.split(b"\n"):
        if parts := line.split():
            repeats += line in exact
            exact.add(line)
            key = xxhash.xxh3_64_intdigest(b" ".join(parts).lower()) - (1 << 63)
            lines[key] = lines.get(key, 0) + len(parts)
    spaces = len(raw) - len(raw.translate(None, SPACES))
    return (
        len(words),
        len(text or "") - spaces,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        repeats,
        repeated_words(words),
        [{"line": k, "words": n} for k, n in lines.items()],
    )


def _measured(batch) -> dict:
    rows = [measures(text) for text in batch["text"].to_pylist()]
    names = [*(part.split()[0] for part in MEASURES.split(", ")), "lines"]
    kept = {name: batch[name] for name in ("doc_id", "source", "text_key")}
    return kept | {name: [row[i] for row in rows] for i, name in enumerate(names)}


def boilerplate_lines(measured: DataFrame) -> DataFrame:
    """Lines that too many different documents of a host hold: source, line, first_doc_id.

    Copies of one text count as one document, so copying a page does not
    turn its lines into boilerplate.  A null source is a host of its own.
    ``first_doc_id`` is the smallest id among the holders that did not fail
    the other rules.
    """
    different = measured.groupBy("source", "text_key").agg(
        F.min(F.when(~F.col("base_failed"), F.col("doc_id"))).alias("doc_id"), F.first("lines").alias("lines")
    )
    sizes = different.groupBy("source").agg(F.count("*").alias("host_documents"))
    lines = (
        different.select("doc_id", "source", F.explode("lines.line").alias("line"))
        .groupBy("source", "line")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc_id"))
        .where(F.col("documents") >= MIN_LINE_DOCUMENTS)
    )
    hosts = sizes.withColumnRenamed("source", "host")
    return (
        lines.join(hosts, lines.source.eqNullSafe(hosts.host))
        .where(F.col("documents") > MAX_LINE_SHARE * F.col("host_documents"))
        .select("source", "line", "first_doc_id")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document, one row per input row.

    ``base_failed`` marks documents of too few words or too much repetition;
    ``n_boilerplate_words`` counts the words in boilerplate lines; ``kept`` is
    false for both kinds of rejects.  A boilerplate line does not count against
    the first document of its host that holds it.  Null and empty texts have no words and
    are rejected.
    """
    keyed = docs.select("doc_id", "source", text_key(F.col("text")).alias("text_key"), "text")
    schema = f"doc_id long, source string, text_key long, {MEASURES}, lines array<struct<line: long, words: long>>"
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    measured = written(map_texts(keyed, _measured, schema, "doc_id", "source", "text_key"), "measures").withColumn(
        "base_failed", failed
    )
    frequent = boilerplate_lines(measured).withColumnRenamed("source", "host")
    lines = measured.dropDuplicates(["doc_id", "text_key"]).select(
        "doc_id", "source", "text_key", F.inline("lines")
    )
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
    lost = (
        lines.join(frequent, (lines.line == frequent.line) & lines.source.eqNullSafe(frequent.host))
        .groupBy("doc_id", "text_key")
        .agg(
            F.sum("words").alias("n_boilerplate_words"),
            F.sum(F.when(elsewhere, F.col("words")).otherwise(0)).alias("n_lost_words"),
        )
    )
    remaining = F.col("n_words") - F.col("n_lost_words")
    names = [part.split()[0] for part in MEASURES.split(", ")]
    return (
        join_by_document(measured.drop("lines"), lost)
        .fillna(0, ["n_boilerplate_words", "n_lost_words"])
        .withColumn("kept", ~F.col("base_failed") & (remaining >= MIN_REMAINING * F.col("n_words")))
        .select("doc_id", "source", "text_key", *names, "n_boilerplate_words", "base_failed", "kept")
    )


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_verdicts(documents(spark, root)).drop("source", "text_key")
