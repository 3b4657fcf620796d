"""Hard negatives and vector codes against plain numpy over all pairs."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleworks.llm import hard_negatives as mining
from candleworks.llm.hard_negatives import Codes, hard_negatives, hard_negatives_job, rotation
from candleworks.llm.product_codes import compressed, vector_codes_job

VECTORS = "vec_id long, label int, vector array<int>, codes string, rank int"


def given(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    whole = [r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return sorted(((r.vec_id, r.label, r.embedding) for r in whole), key=lambda r: r[0])


def negatives(rows, is_anchor, positives=5, count=10):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x, found = np.array([r[2] for r in rows], np.int64), set()
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        alike = [k for k in order if labels[k] == labels[a] and k != a][:positives]
        others = order[labels[order] != labels[a]]
        for p in alike:
            near = others[(30 * score[p] <= 100 * score[others]) & (100 * score[others] <= 90 * score[p])]
            found |= {
                (int(ids[a]), int(ids[p]), n + 1, int(ids[k]), int(score[p]), int(score[k]))
                for n, k in enumerate(near[:count])
            }
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_hard_negatives_of_given_embeddings(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [
        (i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(np.array(x) * 256))
        for i, label, x in given(spark, root)
        if label is not None
    ]
    assert {tuple(r) for r in hard_negatives_job(spark, root).collect()} == negatives(rows, lambda i: i % 100 == 0)


def test_hard_negatives_in_many_blocks_with_ties(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS", 16)
    monkeypatch.setattr(mining, "ROWS", 50)
    monkeypatch.setattr(mining, "FIRST_SCORED", 12)
    rng = np.random.default_rng(5)
    x = rng.integers(-9, 10, (300, 70))
    x[100:200] = x[100]  # a third of all rows is one vector
    x[200:203] = 0
    rows = [(i, int(rng.integers(0, 3)), x[i].tolist()) for i in range(300)]
    odd = [(None, 1, [1]), (900, None, [1]), (901, 1, None)] + rows[:5]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], VECTORS)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 7 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == negatives(rows, lambda i: i % 7 == 0)


def test_hard_negatives_without_rows_or_partners(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [3, 4], "x", 1), (2, 2, [3], "x", 1)], VECTORS)
    assert hard_negatives(alone, F.lit(True)).count() == 0


@pytest.mark.parametrize("width", [3, 64, 100])
def test_scores_lie_within_the_estimated_interval(width):
    rng = np.random.default_rng(3)
    x, y = (rng.integers(-300, 300, (n, width)) for n in (20, 500))
    y[0] = 0
    estimate, slack = Codes.of(y @ rotation(width)).estimates(x @ rotation(width))
    assert (np.abs(x @ y.T - estimate) <= slack).all()


def codebooks_and_codes(x, parts, entries, rounds):
    x = np.array(x, np.int64).reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        apart = ((x[:, :, None] - books[None]) ** 2).sum(3)
        codes = apart.argmin(2)
        if last:
            return books, codes, apart.min(2).sum(1)
        for part in range(parts):
            for entry in np.unique(codes[:, part]):
                chosen = x[codes[:, part] == entry, part]
                books[part, entry] = chosen.sum(0) // len(chosen)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_codes_of_given_embeddings(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = given(spark, root)
    books, codes, errors = codebooks_and_codes([np.floor(np.array(x) * 1024) for *_, x in rows], 4, 256, 4)
    by_label = Counter()
    for (_, label, _), error in zip(rows, errors, strict=True):
        by_label[label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    want = {
        (i, bytes(code.tolist()).hex(), int(error), by_label[label], digest)
        for (i, label, _), code, error in zip(rows, codes, errors, strict=True)
    }
    assert {tuple(r) for r in vector_codes_job(spark, root).collect()} == want


def test_codes_with_ties_and_large_components(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(-3, 4, (400, 6))
    x[300:] *= 4_000_000
    rows = [(i, None, v.tolist(), "x", 1) for i, v in enumerate(x)]
    codes, books = compressed(spark.createDataFrame(rows, VECTORS), parts=2, entries=40, rounds=6)
    want, numbers, errors = codebooks_and_codes(x, 2, 40, 6)
    assert (books == want).all() and codes.columns == ["vec_id", "label", "rank", "codes", "error"]
    got = {r.vec_id: (bytes(r.codes), r.error) for r in codes.collect()}
    assert got == {i: (bytes(c.tolist()), e) for i, (c, e) in enumerate(zip(numbers, errors, strict=True))}


def test_codes_of_few_or_uneven_vectors(spark):
    none, books = compressed(spark.createDataFrame([], VECTORS))
    assert none.count() == 0 and books.size == 0
    codes, books = compressed(spark.createDataFrame([(None, 1, [1, 2, 3], "x", 1), (4, 1, [5], "x", 1)], VECTORS), parts=2)
    assert books.tolist() == [[[5, 0], [1, 2]], [[0, 0], [3, 0]]]
    assert {(r.vec_id, bytes(r.codes), r.error) for r in codes.collect()} == {(None, b"\1\1", 0), (4, b"\0\0", 0)}
