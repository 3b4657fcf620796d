"""Near-duplicate detection with HyperMinHash signatures.

A document's shingle hashes fall into buckets; each bucket keeps its
smallest hash as a register of two bytes, the exponent and ten leading bits
of the mantissa.  Documents that agree on a band of registers are candidates.
In every band group all members are first paired with the most central one,
which connects most groups with as many pairs as they have members.  Members
that this leaves in different components are then compared with each other,
block by block, so that no candidate goes unseen: first their signatures, then
the full shingle sets of those that may be close.  Only links that join two
components leave a block, never all of its pairs.  Similarity is estimated with
a correction for registers that agree by chance, and confirmed on full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.components import components
from candleworks.llm.rolling import word_runs
from candleworks.llm.text import documents, map_texts, written

SHINGLE = 5
REGISTERS = 128
#: Bands as (number, registers each): many narrow ones find every similar pair,
#: wide ones separate the closest documents within large groups.
BANDS = [(25, 5), (12, 10)]
#: Chance that registers of unrelated documents agree: equal exponents (about
#: one in three) and ten equal bits.
CHANCE = 2.0**-10 / 3
#: Standard errors that an estimate may lie below the limit.
SLACK = 4
#: Members of a band group that are compared at once with as many others, and shingles that they hold, about.
BLOCK = 128
BLOCK_SHINGLES = 500_000

_BUCKET_BITS = REGISTERS.bit_length() - 1
_PROBES = np.random.default_rng(7).integers(0, REGISTERS, (64, REGISTERS))


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs, with A-Z in lower case."""
    return np.unique(word_runs((text or "").encode().lower().split(), size))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Registers of a non-empty sorted set; empty buckets borrow a random other one's."""
    starts = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
    first = np.searchsorted(hashes, starts)
    least = hashes[np.minimum(first, len(hashes) - 1)]
    own = np.uint64(64 - _BUCKET_BITS)
    filled = (first < len(hashes)) & (least >> own == starts >> own)
    rest = (least & np.uint64((1 << (64 - _BUCKET_BITS)) - 1)).astype(np.float64) + 1
    registers = (rest.view(np.uint64) >> np.uint64(42)).astype(np.uint16)
    source = np.arange(REGISTERS)
    for probe in _PROBES:
        empty = ~filled[source]
        if not empty.any():
            break
        source[empty] = probe[empty]
    source[~filled[source]] = np.flatnonzero(filled)[0]
    return registers[source]


def _signed(batch) -> dict:
    out = {"doc_id": batch["doc_id"], "n_shingles": [], "digest": [], "registers": []}
    for text in batch["text"].to_pylist():
        hashes = shingles(text)
        out["n_shingles"].append(len(hashes))
        out["digest"].append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
        out["registers"].append(signature(hashes).astype("<u2").tobytes() if len(hashes) else b"")
    return out


def band_groups(signed: DataFrame) -> DataFrame:
    """Rows that agree on a band with others: doc_id, nth (of the band), band, members (the size of the group)."""
    keys = []
    for number, rows in BANDS:
        start = 1
        for _ in range(number):
            keys.append(F.xxhash64(F.lit(len(keys)), F.substring("registers", start, 2 * rows)))
            start += 2 * rows
    bands = signed.select("doc_id", F.posexplode(F.array(*keys)).alias("nth", "band"))
    groups = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    return written(bands.join(groups, "band"), "bands")


def central_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b): every member of a band group with its centre."""
    # The original of many edited copies shares the largest groups.
    central = shared.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    centres = (
        shared.join(central, "doc_id")
        .groupBy("band")
        .agg(F.min_by("doc_id", F.struct(-F.col("weight"), "doc_id")).alias("centre"))
    )
    return (
        shared.join(centres, "band")
        .where("doc_id <> centre")
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct()
    )


def _least_agreement(similarity: float) -> float:
    """Share of equal registers from which on a pair is not clearly below the limit."""
    error = (similarity * (1 - similarity) / REGISTERS) ** 0.5
    return CHANCE + (1 - CHANCE) * (similarity - SLACK * error)


def _likely(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose estimated similarity is not clearly below the limit."""
    registers = signed.select("doc_id", "registers")
    joined = pairs.join(registers.toDF("a", "of_a"), "a").join(registers.toDF("b", "of_b"), "b")
    least = _least_agreement(similarity)

    def estimated(batches):
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("of_a", "of_b")
            )
            yield batch.select(["a", "b"]).filter((a == b).mean(1) >= least)

    return joined.select("a", "b", "of_a", "of_b").mapInArrow(estimated, "a long, b long")


def _met_first(x: np.ndarray, y: np.ndarray, nth: int) -> np.ndarray:
    """Whether the ``nth`` band is the first on which the registers of each pair agree."""
    agree, start, met = x == y, 0, np.zeros(len(x), bool)
    for number, rows in BANDS:
        for _ in range(number):
            if nth == 0:
                return ~met
            met |= agree[:, start : start + rows].all(1)
            start, nth = start + rows, nth - 1
    raise ValueError("no such band")


def _across(members: DataFrame) -> DataFrame:
    """Members of band groups to be compared: nth, band, outside and others (both arrays of members).

    ``members`` has band, nth, doc_id, component, n_shingles, registers and
    hashes.  Any two members of different components meet once or twice.
    """
    # Of two components at least one is not the group's largest: its members meet all others.
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    several = (
        sizes.groupBy("band")
        .agg(
            F.max_by("component", F.struct("n", "component")).alias("largest"),
            F.greatest(F.ceil(F.sum("n") / BLOCK), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("n_blocks"),
            F.count("*").alias("parts"),
        )
        .where("parts > 1")
    )
    member = F.struct(
        "doc_id", "component", "registers", "hashes", (F.col("component") != F.col("largest")).alias("outside")
    )
    blocks = written(
        members.join(several, "band")
        .groupBy("band", "nth", "n_blocks", F.pmod(F.xxhash64("doc_id"), "n_blocks").alias("block"))
        .agg(F.collect_list(member).alias("others")),
        "blocks",
    )
    outside = blocks.select(
        "band",
        F.filter("others", lambda row: row["outside"]).alias("outside"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("block"),
    ).where(F.size("outside") > 0)
    return blocks.join(outside, ["band", "block"]).select("nth", "band", "outside", "others")


class _Members:
    def __init__(self, rows):
        rows = rows.values
        self.doc_id, self.component = (rows.field(c).to_numpy() for c in ("doc_id", "component"))
        self.registers = np.frombuffer(b"".join(rows.field("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
        self.hashes = rows.field("hashes")

    def likely(self, others: _Members, nth: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of different components that may be similar enough and meet in no earlier band."""
        close = (self.registers[:, None] == others.registers).mean(2) >= least
        i, j = np.nonzero(close & (self.component[:, None] != others.component))
        here = _met_first(self.registers[i], others.registers[j], nth)
        return i[here], j[here]

    def similar(self, others: _Members, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Which of the pairs, sorted by ``i``, are similar enough as full sets."""
        sets = [np.frombuffer(h, np.uint64) for h in others.hashes.to_pylist()]
        sizes = np.array([len(h) for h in sets])
        merged = np.concatenate(sets)
        order = np.argsort(merged, kind="stable")
        merged, owner = merged[order], np.repeat(np.arange(len(sets)), sizes)[order]
        keep = np.zeros(len(i), bool)
        for row in np.unique(i):
            mine = np.frombuffer(self.hashes[int(row)].as_py(), np.uint64)
            first, end = np.searchsorted(merged, mine, "left"), np.searchsorted(merged, mine, "right")
            counts = end - first
            places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            common = np.bincount(owner[places], minlength=len(sets))
            pairs = slice(*np.searchsorted(i, [row, row + 1]))
            shared = common[j[pairs]]
            keep[pairs] = 100 * shared >= percent * (len(mine) + sizes[j[pairs]] - shared)
        return keep


def open_links(docs: DataFrame, shared: DataFrame, signed: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between components of ``found``: for each member of a band group at most one to each other component."""
    placed = (
        shared.drop("members")
        .join(signed.select("doc_id", "n_shingles", "registers"), "doc_id")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    placed = written(placed, "members")
    least, percent = _least_agreement(similarity), round(100 * similarity)

    def near(batches):
        for batch in batches:
            bands, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for nth, band, *sides in zip(*batch.columns, strict=True):
                left, right = map(_Members, sides)
                i, j = left.likely(right, nth.as_py(), least)
                ids.append(np.union1d(left.doc_id[i], right.doc_id[j]))
                bands.append(np.full(len(ids[-1]), band.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (bands, ids)], ["band", "doc_id"])

    def linked(batches):
        for batch in batches:
            pairs = [np.zeros((0, 2), np.int64)]
            for nth, _, *sides in zip(*batch.columns, strict=True):
                left, right = map(_Members, sides)
                i, j = left.likely(right, nth.as_py(), least)
                if len(i):
                    similar = left.similar(right, i, j, percent)
                    i, j = i[similar], j[similar]
                    _, one = np.unique(np.stack([i, right.component[j]]), axis=1, return_index=True)
                    pairs.append(np.sort(np.stack([left.doc_id[i[one]], right.doc_id[j[one]]], 1), 1))
            links = np.unique(np.concatenate(pairs), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    # Without the hashes, which only few members need, signatures tell who may be close to whom.
    signatures = placed.select("*", F.lit(None).cast("binary").alias("hashes")).withColumn("n_shingles", F.lit(0))
    close = written(_across(signatures).mapInArrow(near, "band long, doc_id long").distinct(), "close")
    texts = docs.select("doc_id", "text").join(close.select("doc_id").distinct(), "doc_id", "left_semi")
    hashes = map_texts(
        texts,
        lambda batch: {"doc_id": batch["doc_id"], "hashes": [shingles(t).tobytes() for t in batch["text"].to_pylist()]},
        "doc_id long, hashes binary",
        "doc_id",
    ).dropDuplicates(["doc_id"])
    members = placed.join(close, ["band", "doc_id"]).join(hashes, "doc_id")
    return _across(written(members, "close-members")).mapInArrow(linked, "a long, b long").distinct()


def links(docs: DataFrame, likely: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of ``likely`` whose texts are similar enough."""
    percent = round(100 * similarity)
    pairs = written(likely, "pairs")
    texts = docs.select("doc_id", "text")
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def confirmed(batches):
        for batch in batches:
            keep, last, of_last = [], None, None
            for x, y in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist(), strict=True):
                if y != last:
                    last, of_last = y, shingles(y)
                of_x = shingles(x)
                common = len(np.intersect1d(of_x, of_last, assume_unique=True))
                keep.append(100 * common >= percent * (len(of_x) + len(of_last) - common))
            yield batch.select(["a", "b"]).filter(np.array(keep, bool))

    return joined.select("a", "b", "text_a", "text_b").mapInArrow(confirmed, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Component of each document under links of at least ``similarity`` (Jaccard, five-word shingles).

    One row per input row: doc_id, n_shingles, component_id (the smallest id
    in reach) and kept (whether that is the row's own).  Documents with fewer
    words are one shingle; null and empty texts have none and link with
    nothing.  Ids are expected to be unique: of rows that share an id, one text is compared.  A row without an
    id is kept unless its text has a copy with one.
    """
    signed = written(
        map_texts(docs, _signed, "doc_id long, n_shingles long, digest binary, registers binary", "doc_id"),
        "signatures",
    )
    with_words = signed.where("n_shingles > 0")
    # Equal sets collapse to their smallest id before anything is paired.
    classes = with_words.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    classes = written(classes.where("class_id is not null"), "classes")
    different = classes.select(F.col("class_id").alias("doc_id"), "n_shingles", "registers").dropDuplicates(["doc_id"])
    shared = band_groups(different)
    found = components(links(docs, _likely(central_pairs(shared), different, similarity), similarity))
    missed = open_links(docs, shared, different, found, similarity)
    found = components(found.toDF("a", "b").unionByName(missed))
    membership = (
        signed.join(classes.select("digest", "class_id"), "digest", "left")
        .join(found, F.col("class_id") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "class_id", "doc_id"))
    )
    return membership.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.85."""
    return near_duplicates(documents(spark, root), 0.85)
