"""Quality classifier learnt from trusted positives and unlabelled text.

Good documents are easy to name and bad ones are endless in kind, so the
model never sees negatives.  It minimises the non-negative risk of
positive-unlabelled learning: unlabelled text counts as negative, less the
share of positives in it that the class prior predicts, and that difference
is kept from falling below zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.text import documents, map_texts
from candleworks.sources.tables import table_path

#: Documents of either kind that the model is fitted on, at most (about).
FIT_ROWS = 20_000
STEPS = 1500
RATE = 0.05
PENALTY = 1e-4


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the intercept

    def score(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights[:-1] + self.weights[-1], -30, 30)))


def features(text: str | None) -> list[float]:
    """Shape of a text: shares of character classes, word lengths and repetition."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n = max(len(raw), 1)
    words = raw.split()
    k = max(len(words), 1)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    marks = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    plain = counts[[ord(c) for c in ".,'\"-"]].sum()
    # How often the most frequent pair of neighbouring words comes back.
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        upper / n,
        lower / n,
        counts[48:58].sum() / n,
        (marks - plain) / n,
        plain / n,
        counts[ord("!")] / n,
        counts[ord("|")] / n,
        counts[128:].sum() / n,
        counts[:32].sum() / n,
        np.log1p(len(words)),
        sum(map(len, words)) / k,
        len(set(words)) / k,
        pairs / k,
        len(set(lines)) / max(len(lines), 1),
        np.log1p(k / max(len(lines), 1)),
        upper / max(upper + lower, 1),
    ]


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Logistic model minimising the non-negative positive-unlabelled risk with the sigmoid loss."""
    both = np.vstack([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-6
    sets = [
        np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))]) for x in (positive, unlabelled)
    ]
    weights = np.zeros(both.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        chance = [1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in sets]
        slope = [(c * (1 - c)) @ x / len(x) for c, x in zip(chance, sets, strict=True)]
        negative_risk = chance[1].mean() - prior * chance[0].mean()
        negative_slope = slope[1] - prior * slope[0]
        # Below zero the estimate overfits; its gradient is then followed back up.
        gradient = -prior * slope[0] + negative_slope if negative_risk >= 0 else -negative_slope
        gradient = gradient + PENALTY * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights = weights - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, weights)


def held_out(doc_id):
    """A third of all ids, whose labels the model never sees."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def _sampled(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows chosen by a hash of their id, or all when there are fewer."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000)


def _feature_rows(docs: DataFrame) -> np.ndarray:
    found = map_texts(docs, lambda batch: {"x": [features(t) for t in batch["text"].to_pylist()]}, "x array<double>")
    return np.array([row.x for row in found.collect()]).reshape(-1, len(features("")))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most about ``FIT_ROWS`` positives and as many unlabelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad, null unknown).  Labelled
    rows outside the held-out third give the positives, and the share of
    positives among them is the class prior.  Without any positive every score is 0.5.
    """
    seen = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    prior = seen.agg(F.avg("quality")).first()[0]
    width = len(features(""))
    nothing = Model(np.zeros(width), np.ones(width), np.zeros(width + 1))
    if not prior:
        return nothing
    # At most about FIT_ROWS ids.
    chosen = F.broadcast(_sampled(seen.where("quality = 1"), FIT_ROWS).select("doc_id"))
    positive = _feature_rows(docs.join(chosen, "doc_id", "left_semi"))
    unlabelled = _feature_rows(_sampled(docs.select("doc_id", "text"), FIT_ROWS))
    return fit(positive, unlabelled, min(prior, 0.99)) if len(positive) and len(unlabelled) else nothing


def quality_scores(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of each row; null texts count as empty."""

    def scored(batch) -> dict:
        rows = np.array([features(t) for t in batch["text"].to_pylist()]).reshape(batch.num_rows, -1)
        return {"doc_id": batch["doc_id"], "score": model.score(rows) if batch.num_rows else []}

    return map_texts(docs, scored, "doc_id long, score double", "doc_id")


def quality_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a model fitted without the held-out third's labels."""
    docs = documents(spark, root)
    model = train(docs, spark.read.parquet(table_path(root, "labels")))
    return quality_scores(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
