"""Hard negatives for contrastive training: close vectors of another label, but not too close.

Vectors are turned by a random rotation and kept as a few one-bit codes, each
of what the codes before it leave, with its alignment to that rest.  Bit
counts then estimate the score of any anchor and row, and by the inequality
of Cauchy and Schwarz the true score can't be further away than the product of
the anchor's length and the length of what the codes leave.  Only pairs whose
interval reaches the wanted ranks are scored on whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.text import written
from candleworks.llm.vectors import embeddings, is_finite, matrix, of_equal_length, scaled

POSITIVES = 5
NEGATIVES = 10
#: Least and greatest score of a negative, in hundredths of the positive's.
BAND = (30, 90)
#: One-bit codes of a vector, and bits to which an anchor's components are rounded.
CODES = 4
ANCHOR_BITS = 6
#: Anchors and rows that are compared at once.
ANCHORS = 512
ROWS = 4096
#: Rows of highest estimate that are scored first, to learn how high the others must reach.
FIRST_SCORED = 64

_WORD = 64


def rotation(width: int) -> np.ndarray:
    """Random orthogonal matrix that also fills vectors up to whole 64-bit words."""
    size = -(-width // _WORD) * _WORD
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0][:width]


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


class Codes:
    """One-bit codes of rows: ``words`` (codes x rows x 64-bit words), ``steps`` (alignments) and ``rest`` (lengths)."""

    def __init__(self, words: np.ndarray, steps: np.ndarray, rest: np.ndarray, lengths: np.ndarray):
        self.words, self.steps, self.rest, self.lengths = words, steps, rest, lengths

    @classmethod
    def of(cls, turned: np.ndarray) -> Codes:
        rest, words, steps = turned.copy(), [], []
        for _ in range(CODES):
            up = rest >= 0
            step = np.abs(rest).mean(1)
            rest -= np.where(up, step[:, None], -step[:, None])
            words.append(_packed(up))
            steps.append(step)
        return cls(np.stack(words), np.stack(steps), np.linalg.norm(rest, axis=1), np.linalg.norm(turned, axis=1))

    def take(self, rows: np.ndarray) -> Codes:
        return Codes(self.words[:, rows], self.steps[:, rows], self.rest[rows], self.lengths[rows])

    def estimates(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of turned ``anchors`` with the rows, and how far off they may be."""
        low = anchors.min(1, initial=0)
        unit = np.maximum((anchors.max(1, initial=0) - low) / (2**ANCHOR_BITS - 1), 1e-9)
        levels = np.rint((anchors - low[:, None]) / unit[:, None]).astype(np.uint8)
        rounded = low[:, None] + levels * unit[:, None]
        planes = [_packed((levels >> bit & 1).astype(bool)) for bit in range(ANCHOR_BITS)]
        found = np.zeros((len(anchors), len(self.rest)))
        for words, step in zip(self.words, self.steps, strict=True):
            sums = np.zeros(found.shape, np.int32)
            for bit, plane in enumerate(planes):
                for k in range(words.shape[1]):
                    sums += np.bitwise_count(plane[:, None, k] & words[None, :, k]).astype(np.int32) << bit
            ones = np.bitwise_count(words).sum(1, dtype=np.int64)
            found += step * (2 * (low[:, None] * ones + unit[:, None] * sums) - rounded.sum(1)[:, None])
        lost = np.linalg.norm(anchors - rounded, axis=1)
        lengths = np.linalg.norm(anchors, axis=1)
        # The last term covers the rounding of doubles.
        slack = np.outer(lengths, self.rest + 1e-9 * self.lengths) + np.outer(lost, self.lengths + self.rest) + 1e-6
        return found, slack


def coded(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (vec_id, label, vector) with their codes, alignments and lengths."""
    turn = rotation(width)

    def codes(batches):
        for batch in batches:
            found = Codes.of(matrix(batch["vector"], width) @ turn)
            words = [row.tobytes() for row in found.words.transpose(1, 0, 2)]
            numbers = np.column_stack([found.steps.T, found.rest, found.lengths])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(words, pa.binary()), pa.array([row.tobytes() for row in numbers], pa.binary())],
                [*batch.schema.names, "codes", "numbers"],
            )

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(codes, f"{kinds}, codes binary, numbers binary")


def _read_codes(table: pa.Table) -> Codes:
    n = table.num_rows
    words = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint64).reshape(n, CODES, -1)
    numbers = np.frombuffer(b"".join(table["numbers"].to_pylist())).reshape(n, CODES + 2)
    return Codes(words.transpose(1, 0, 2), numbers[:, :CODES].T, numbers[:, CODES], numbers[:, CODES + 1])


def _blocks(anchors: DataFrame, rows: DataFrame, function, names: list[str]) -> DataFrame:
    """Whole-number columns ``names`` that ``function(anchors, rows)`` returns for every block of each, as Arrow tables."""
    n_anchors, n_rows = -(-anchors.count() // ANCHORS) or 1, -(-rows.count() // ROWS) or 1

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # Of the same type as the other number, or equal blocks would land in different partitions.
        block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("*", block, every).repartition(tasks, "anchor_block", "row_block")

    # Small blocks are much work, so they mustn't be merged into few tasks for their size.
    tasks = min(4 * n_anchors * n_rows, 20_000)
    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        found = function(left, right) if left.num_rows and right.num_rows else [[] for _ in names]
        return pa.table([pa.array(column, pa.int64()) for column in found], names)

    left = dealt(anchors, "anchor_block", n_anchors, "row_block", n_rows).groupBy("anchor_block", "row_block")
    right = dealt(rows, "row_block", n_rows, "anchor_block", n_anchors).groupBy("anchor_block", "row_block")
    return left.cogroup(right).applyInArrow(compared, ", ".join(f"{name} long" for name in names))


def _best(owner: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int) -> np.ndarray:
    """Positions of each owner's first ``count`` rows by falling score, then id."""
    order = np.lexsort((vec_id, -score, owner))
    starts = np.flatnonzero(np.append(True, np.diff(owner[order]) != 0)) if len(order) else order
    sizes = np.diff(np.append(starts, len(order)))
    return order[np.arange(len(order)) - np.repeat(starts, sizes) < count]


def _scores(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of the pairs of rows ``i`` of ``x`` and ``j`` of ``y``."""
    parts = [np.zeros(0, np.int64)]
    for start in range(0, len(i), 100_000):
        part = slice(start, start + 100_000)
        parts.append(np.einsum("nd,nd->n", x[i[part]], y[j[part]]))
    return np.concatenate(parts)


def closest_alike(anchors: DataFrame, rows: DataFrame, width: int, count: int) -> DataFrame:
    """anchor_id, positive_id and positive_score of each anchor's best ``count`` other rows of its label."""
    turn = rotation(width)
    names = ["anchor_id", "positive_id", "positive_score"]

    def found(left: pa.Table, right: pa.Table):
        x, y = matrix(left["vector"].combine_chunks(), width), matrix(right["vector"].combine_chunks(), width)
        ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        labels, codes = right["label"].to_numpy(), _read_codes(right)
        i, j = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for label in np.unique(left["label"].to_numpy()):
            mine, alike = np.flatnonzero(left["label"].to_numpy() == label), np.flatnonzero(labels == label)
            estimate, slack = codes.take(alike).estimates(x[mine] @ turn)
            itself = ids[mine][:, None] == others[alike]
            estimate[itself] = -np.inf
            least = np.full((len(mine), 1), -np.inf)
            if len(alike) > count:
                least = np.partition(estimate - slack, -count, axis=1)[:, [-count]]
            a, b = np.nonzero((estimate + slack >= least) & ~itself)
            i.append(mine[a])
            j.append(alike[b])
        i, j = np.concatenate(i), np.concatenate(j)
        score = _scores(x, y, i, j)
        best = _best(i, score, others[j], count)
        return ids[i[best]], others[j[best]], score[best]

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    partial = _blocks(anchors, rows, found, names)
    return partial.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= count).drop("_rank")


def _limits(score, band: tuple[int, int]):
    """Least and greatest whole score within the band of a positive's score."""
    return -((-band[0] * score) // 100), (band[1] * score) // 100


def close_others(
    anchors: DataFrame, rows: DataFrame, width: int, count: int, band: tuple[int, int]
) -> DataFrame:
    """Rows of another label that may be among the first ``count`` of a positive: anchor_id, negative_id, negative_score.

    ``anchors`` also has ``positive_scores``.
    """
    turn = rotation(width)
    names = ["anchor_id", "negative_id", "negative_score"]

    def within(i, j, score, vec_id, positives):
        """Positions of the pairs that are among the best of a positive, and each positive's least score needed."""
        kept, needed = [np.zeros(0, np.int64)], []
        for nth in range(positives.shape[1]):
            low, high = _limits(positives[:, nth], band)
            inside = np.flatnonzero((score >= low[i]) & (score <= high[i]))
            best = inside[_best(i[inside], score[inside], vec_id[j[inside]], count)]
            full = np.bincount(i[best], minlength=len(positives)) == count
            least = np.full(len(positives), np.iinfo(np.int64).max)
            np.minimum.at(least, i[best], score[best])
            needed.append(np.where(full, np.maximum(least, low), low))
            kept.append(best)
        return np.unique(np.concatenate(kept)), np.stack(needed, 1)

    def found(left: pa.Table, right: pa.Table):
        x, y = matrix(left["vector"].combine_chunks(), width), matrix(right["vector"].combine_chunks(), width)
        others = right["vec_id"].to_numpy()
        scores = left["positive_scores"].to_pylist()
        # The last positive fills up shorter lists.
        positives = np.array([s + s[-1:] * (max(map(len, scores)) - len(s)) for s in scores], np.int64)
        estimate, slack = _read_codes(right).estimates(x @ turn)
        alike = left["label"].to_numpy()[:, None] == right["label"].to_numpy()
        low, high = _limits(positives, band)
        possible = ~alike & (estimate - slack <= high.max(1)[:, None])
        estimate[~possible] = -np.inf
        first = min(FIRST_SCORED, len(others))
        j = np.argpartition(-estimate, first - 1, axis=1)[:, :first].ravel()
        i = np.repeat(np.arange(len(x)), first)
        i, j = i[possible[i, j]], j[possible[i, j]]
        _, needed = within(i, j, _scores(x, y, i, j), others, positives)
        i, j = np.nonzero(possible & (estimate + slack >= needed.min(1)[:, None]))
        score = _scores(x, y, i, j)
        kept, _ = within(i, j, score, others, positives)
        return left["vec_id"].to_numpy()[i[kept]], others[j[kept]], score[kept]

    return _blocks(anchors, rows, found, names)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
) -> DataFrame:
    """Negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and vector (whole numbers within
    ``vectors.LARGEST`` of zero); other columns are ignored.  Scores are inner
    products with the anchor.  An anchor's positives are its best rows of the
    same label, a positive's negatives the best rows of other labels whose
    score lies within ``band``, in hundredths of the positive's; the smaller id
    comes first among equals.  Rows with a null take no part.  Of rows that
    share an id only the one with the smallest label, then vector counts.
    Shorter vectors are filled up with zeros.
    """
    whole = vectors.select("vec_id", "label", "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna()
    single = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*")
    rows, width = of_equal_length(single, "vector")
    rows = written(coded(rows, width), "coded")
    anchors = written(rows.where("is_anchor").select("vec_id", "label", "vector"), "anchors")
    rows = rows.drop("is_anchor")
    pairs = written(closest_alike(anchors, rows, width, positives), "positives")
    scores = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("positive_score").alias("positive_scores"))
    close = close_others(written(anchors.join(scores, "vec_id"), "anchors"), rows, width, negatives, band)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    hundredfold = 100 * F.col("negative_score")
    return (
        pairs.join(close, "anchor_id")
        .where(hundredfold.between(band[0] * F.col("positive_score"), band[1] * F.col("positive_score")))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def hard_negatives_job(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, where a seventh of the labels is shifted by one."""
    rows = embeddings(spark, root).where(is_finite(F.col("embedding")))
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", shifted.alias("label"), scaled(F.col("embedding"), 256).alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
