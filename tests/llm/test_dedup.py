"""Duplicate removal by line, passage and document against plain Python."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleworks.llm.components import components
from candleworks.llm.line_dedup import drop_widespread_lines
from candleworks.llm.near_duplicates import near_duplicates_job
from candleworks.llm.passages import repeated_passages_job
from corpus_pipeline import drop_shared_lines


def test_lines_of_many_sites_stay_in_their_first_document(spark):
    rows = [(i, f"own {i}\nShared  line\n\nrare", f"site{i % 12}") for i in range(24)]
    rows += [(100 + i, "nine sites", f"site{i}") for i in range(9)]
    rows += [(200 + i, "ten sites", f"site{i}") for i in range(10)] + [(300, None, None), (301, "", None), (None, "rare", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_removed", F.lit("old"))
    got = {r.doc_id: (r.text, r.n_removed) for r in drop_widespread_lines(docs).collect()}
    assert got[0] == (rows[0][1], 0)
    assert got[5] == ("own 5\n", 2)
    assert got[100] == got[108] == ("nine sites", 0)
    assert got[200] == ("ten sites", 0) and got[209] == ("", 1)
    assert got[300] == (None, 0) and got[301] == ("", 0) and got[None] == ("", 1)
    assert drop_widespread_lines(docs.limit(0)).count() == 0


def test_shared_lines_of_any_script(spark):
    shared = ["Все права защищены", "版权所有", "All rights reserved"]
    own = ["Своя строка номер", "自己的文字"]
    texts = ["\n".join([*shared, f"{own[i % 2]} {'я' * i}"]) for i in range(12)]
    rows = [(i, text, f"site{i}", len(text)) for i, text in enumerate(texts)]
    # Without the shared line, only letters outside ASCII are left.
    rows.append((12, "All rights reserved\n独立的中文内容", "site12", 27))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = {r.doc_id: r.text for r in drop_shared_lines(spark, docs, "").collect()}
    assert got == {0: texts[0], 12: "独立的中文内容"} | {i: texts[i].split("\n")[3] for i in range(1, 12)}


def remains(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        raw = (text or "").encode()
        windows = [raw[p : p + 50] for p in range(len(raw) - 49)]
        covered = bytearray(len(raw))
        for p, window in enumerate(windows):
            if window in seen:
                covered[p : p + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(b for b, c in zip(raw, covered, strict=True) if not c)
        runs = [run for run in bytes(covered).split(b"\0") if run]
        out[doc_id] = (len(raw), sum(covered), len(runs), hashlib.sha256(kept).hexdigest())
    return out


def groups(docs, percent):
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    smallest = {i: i for i in sets}

    def root(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    ids = sorted(sets)
    for n, b in enumerate(ids):
        for a in ids[:n]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (small + large - common):
                    x, y = sorted((root(a), root(b)))
                    smallest[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(50, 50), (119, 130)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 120), 130]}
