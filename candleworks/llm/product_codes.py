"""Compression of vectors to one byte for each of their parts.

Every part has a codebook of its own, fitted to all vectors by rounds of
exact nearest-entry assignment and averaging.  Most entries needn't be looked
at in most rounds: a vector keeps, for each group of entries, a lower bound of
its distance to them and the round in which that was measured.  The codebooks
of all rounds are retained, so the bound shrinks only by how far the group's
entries are now from where they were then, which is less than the sum of their
moves in between.  Only groups whose bound doesn't exceed the distance to the
vector's own entry are measured again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.text import written
from candleworks.llm.vectors import embeddings, is_finite, matrix, of_equal_length, products, scaled

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Entries that share a bound.
GROUP = 16
#: Covers the rounding of bounds and square roots.
MARGIN = 1e-5

STATE = "vector array<int>, codes binary, errors binary, bounds binary, stamps binary"


def moved(history: np.ndarray) -> np.ndarray:
    """For each earlier round and group of entries, how far any of them is now from where it was then."""
    now = history[-1]
    apart = np.sqrt(((history - now).astype(np.float64) ** 2).sum(2))
    starts = np.arange(0, len(now), GROUP)
    return np.maximum.reduceat(apart, starts, axis=1)


def nearest(x: np.ndarray, codes, bounds, stamps, history: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Assign each row of ``x`` to its nearest entry of the last codebook; return the squared distances.

    ``codes`` (entry of each row), ``bounds`` and ``stamps`` (rows x groups)
    are brought up to date in place.  Of entries at equal distance the first wins.
    """
    entries = history[-1]
    own = ((x - entries[codes]) ** 2).sum(1)
    near = bounds * (1 - MARGIN) - shifts[stamps, np.arange(bounds.shape[1])] <= np.sqrt(own)[:, None] * (1 + MARGIN)
    # A row that may leave its entry needs a bound that covers it.
    near[near.any(1), codes[near.any(1)] // GROUP] = True
    lengths, sizes = (x * x).sum(1), (entries * entries).sum(1)
    best, found = own.copy(), codes.copy()
    measured = []
    for group in range(bounds.shape[1]):
        rows = np.flatnonzero(near[:, group])
        part = slice(group * GROUP, (group + 1) * GROUP)
        apart = lengths[rows, None] + sizes[part] - 2 * products(x[rows], entries[part])
        first = apart.argmin(1)
        least = apart[np.arange(len(rows)), first]
        nth = first + part.start
        better = (least < best[rows]) | ((least == best[rows]) & (nth < found[rows]))
        best[rows[better]], found[rows[better]] = least[better], nth[better]
        measured.append((rows, apart))
    for group, (rows, apart) in enumerate(measured):
        # Bounds hold for all entries but the row's own.
        apart = apart.astype(np.float64)
        inside = np.flatnonzero(found[rows] // GROUP == group)
        apart[inside, found[rows[inside]] % GROUP] = np.inf
        bounds[rows, group] = np.sqrt(apart.min(1, initial=np.inf))
        stamps[rows, group] = len(history) - 1
    codes[:] = found
    return best


def _assigned(rows: DataFrame, history: np.ndarray, width: int, columns: list[str]) -> DataFrame:
    """``rows`` with the state after an assignment to the last codebooks of ``history`` (rounds x parts x entries)."""
    parts, size = history.shape[1], history.shape[3]
    groups = -(-history.shape[2] // GROUP)
    shifts = [moved(history[:, part]) for part in range(parts)]
    first = len(history) == 1

    def state(batch, name: str, kind, shape, fresh):
        if first:
            return np.full((len(batch), *shape), fresh, kind)
        return np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(-1, *shape).copy()

    def assigned(batches):
        for batch in batches:
            x = matrix(batch["vector"], width).reshape(-1, parts, size)
            codes = state(batch, "codes", np.uint8, (parts,), 0).astype(np.int64)
            bounds = state(batch, "bounds", np.float32, (parts, groups), -np.inf)
            stamps = state(batch, "stamps", np.uint8, (parts, groups), 0)
            errors = np.zeros((len(x), parts), np.int64)
            for part in range(parts):
                errors[:, part] = nearest(
                    x[:, part], codes[:, part], bounds[:, part], stamps[:, part], history[:, part], shifts[part]
                )
            blobs = [[row.tobytes() for row in part] for part in (codes.astype(np.uint8), errors, bounds, stamps)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in (*columns, "vector")), *(pa.array(b, pa.binary()) for b in blobs)],
                [*columns, "vector", "codes", "errors", "bounds", "stamps"],
            )

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(assigned, ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", " + STATE)


def _averages(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry's assigned parts averaged and rounded down; entries without any stay."""
    parts, entries, size = codebooks.shape

    def summed(batches):
        sums = np.zeros((parts * entries, size + 1), np.int64)
        for batch in batches:
            x = matrix(batch["vector"], parts * size).reshape(-1, parts, size)
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
            for part in range(parts):
                order = np.argsort(codes[:, part], kind="stable")
                used, starts = np.unique(codes[order, part], return_index=True)
                if len(used):
                    slots = part * entries + used.astype(np.int64)
                    sums[slots, :size] += np.add.reduceat(x[order, part], starts)
                    sums[slots, size] += np.diff(np.append(starts, len(order)))
        used = np.flatnonzero(sums[:, size])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["slot", "sums"])

    partial = rows.select("vector", "codes").mapInArrow(summed, "slot long, sums array<long>")
    # One row for each entry of the codebooks.
    found = partial.groupBy("slot").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(size + 1))).alias("sums")).collect()
    new = codebooks.reshape(-1, size).copy()
    for slot, sums in found:
        new[slot] = np.array(sums[:size]) // sums[size]
    return new.reshape(codebooks.shape)


def compressed(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (parts x entries x components) they refer to.

    ``vectors`` has vec_id, vector (whole numbers within ``vectors.LARGEST`` of
    zero) and any other columns, which are kept but for those named like the
    new ones: codes (binary, a byte for each part) and error (squared distance
    to what the codes stand for).  The codebooks start from the vectors with
    the smallest ids, at most 256.  Shorter vectors are filled up with zeros,
    as are all if their length isn't a multiple of ``parts``.  Repeated rows
    each count.  Without vectors the codebooks are empty.
    """
    vectors = vectors.drop("codes", "error", "errors", "bounds", "stamps")
    columns = [c for c in vectors.columns if c != "vector"]
    vectors, width = of_equal_length(vectors, "vector")
    if width % parts:
        vectors = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), parts - width % parts)))
        width += parts - width % parts
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([row.vector for row in first], np.int64).reshape(len(first), parts, width // parts)
    history = start.transpose(1, 0, 2)[None]
    if not first:
        return vectors.select(*columns, F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), history[0]
    rows = vectors
    for _ in range(rounds):
        rows = written(_assigned(rows, history, width, columns), "codes")
        history = np.concatenate([history, _averages(rows, history[-1])[None]])

    def totals(batches):
        for batch in batches:
            errors = np.frombuffer(b"".join(batch["errors"].to_pylist()), np.int64).reshape(-1, parts).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in (*columns, "codes")), pa.array(errors)], [*columns, "codes", "error"]
            )

    kinds = dict(vectors.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", codes binary, error long"
    return _assigned(rows, history, width, columns).mapInArrow(totals, schema), history[-1]


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors singly and by label."""
    rows = embeddings(spark, root).where(is_finite(F.col("embedding")))
    codes, codebooks = compressed(rows.select("vec_id", "label", scaled(F.col("embedding"), 1024).alias("vector")))
    codes = written(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
