"""Removal of passages that an earlier document already holds, byte for byte.

Every document's suffixes that start a repeated passage must meet those of
other documents.  Comparing all suffixes would shuffle many times the
corpus, so a sparse suffix array is built: of each window of ``PASSAGE``
bytes only the sampled suffix with the smallest fingerprint of its leading
bytes counts, and equal windows choose equal suffixes.  The suffixes are
range-partitioned by sampled splitters and sorted by leading fingerprint,
then by a fingerprint of all windows they stand for.  Neighbours in that
order that agree in both are repeats as a whole; where only the leading part
agrees, a passage begins or ends, and the windows there are compared singly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.rolling import byte_runs, mixed
from candleworks.llm.text import documents, map_texts, written

PASSAGE = 50
LEADING = 20
#: Windows that one suffix stands for at most.
SPAN = PASSAGE - LEADING + 1

SUFFIXES = "doc_id long, leading long, whole long, place long"
#: ``place`` holds the first window's position and, in its low byte, the number of windows.
COUNT_BITS = 8


def sampled_suffixes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a text's sampled suffixes: leading and whole fingerprints, place."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    if len(raw) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    leading, windows = byte_runs(raw, LEADING, PASSAGE)
    least, width = mixed(leading), 1
    while width < SPAN:
        step = min(width, SPAN - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(first, len(least)))
    if counts.max() > SPAN:  # one suffix repeats itself, as in a row of equal characters
        parts = -(-counts // SPAN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, counts = np.repeat(first, parts) + nth * SPAN, np.repeat(counts, parts) - nth * SPAN
        counts = np.minimum(counts, SPAN)
    ends = windows[first + counts - 1]
    whole = mixed(windows[first] * np.uint64(3) + mixed(ends) + counts.astype(np.uint64))
    return least[first].view(np.int64), whole.view(np.int64), (first << COUNT_BITS) | counts


def _suffix_rows(batch) -> dict:
    found = [sampled_suffixes(text) for text in batch["text"].to_pylist()]
    columns = [np.concatenate(part) for part in zip(*found, strict=True)]
    ids = np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found])
    return dict(zip(("doc_id", "leading", "whole", "place"), (ids, *columns), strict=True))


def _starts(places: list[int]) -> np.ndarray:
    """Start positions of all windows that the places stand for."""
    places = np.array(places, np.int64)
    counts = places & ((1 << COUNT_BITS) - 1)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(places >> COUNT_BITS, counts) + within


def _window_rows(batch) -> dict:
    ids, hashes, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for doc_id, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places")), strict=True):
        (windows,) = byte_runs(np.frombuffer(text.encode(), np.uint8), PASSAGE)
        at = _starts(places)
        ids.append(np.full(len(at), doc_id))
        hashes.append(mixed(windows[at]).view(np.int64))
        starts.append(at)
    return {"doc_id": np.concatenate(ids), "window": np.concatenate(hashes), "start": np.concatenate(starts)}


def repeated_places(docs: DataFrame) -> DataFrame:
    """Windows that also start in a document with a smaller id: doc_id, places (array).

    ``docs`` has doc_id (not null) and text.
    """
    suffixes = map_texts(docs, _suffix_rows, SUFFIXES, "doc_id").repartitionByRange("leading")
    alike, equal = Window.partitionBy("leading"), Window.partitionBy("leading", "whole")
    is_first = F.col("doc_id") == F.min("doc_id").over(equal)
    differ = F.min("whole").over(alike) != F.max("whole").over(alike)
    # Of equal suffixes the first document's speaks for all in the closer look.
    marked = written(
        suffixes.select("doc_id", "place", is_first.alias("is_first"), differ.alias("differ"))
        .where(~F.col("is_first") | F.col("differ"))
        .select("doc_id", "place", "is_first"),
        "suffixes",
    )
    unsettled = marked.where("is_first").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    windows = map_texts(
        docs.join(unsettled, "doc_id"), _window_rows, "doc_id long, window long, start long", "doc_id", "places"
    )
    again = F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("window"))
    single = windows.select("doc_id", "start", again.alias("again")).where("again")
    return (
        marked.where("not is_first")
        .select("doc_id", "place")
        .unionByName(single.select("doc_id", (F.shiftleft("start", COUNT_BITS) + 1).alias("place")))
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
    )


def _without_repeats(batch) -> dict:
    out = {"doc_id": batch["doc_id"], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
    for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
        raw = np.frombuffer((text or "").encode(), np.uint8)
        edges = np.zeros(len(raw) + 1, np.int32)
        if places:
            starts = _starts(places)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + PASSAGE, -1)
        removed = np.cumsum(edges)[:-1] > 0
        out["n_bytes"].append(len(raw))
        out["n_removed"].append(int(removed.sum()))
        out["n_spans"].append(int((removed & ~np.append(False, removed[:-1])).sum()) if len(raw) else 0)
        out["kept"].append(raw[~removed].tobytes())
    return out


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the bytes covered by a passage that an earlier document holds.

    One row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept (the remaining bytes, joined).  Matches count on
    the input and never cross documents.  Null texts are empty.  Rows without
    an id are kept whole and are nobody's source; rows that share an id are
    expected to be copies, and no source for each other.
    """
    texts = docs.select("doc_id", "text")
    numbered = texts.where("doc_id is not null")
    placed = numbered.join(repeated_places(numbered), "doc_id", "left").unionByName(
        texts.where("doc_id is null"), allowMissingColumns=True
    )
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_texts(placed, _without_repeats, schema, "doc_id", "places")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without repeated passages of 50 bytes or more."""
    return drop_repeated_passages(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
