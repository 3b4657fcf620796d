"""Packing of tokenised documents into sequences of one length.

Documents are cut only where they exceed a sequence.  Their last pieces are
dealt out at random, and each task packs a few million tokens at a time by
first-fit decreasing: a tournament tree over the sequences' free room finds
the first one that a piece fits into.  The few sequences a group leaves
underfull are cut to lengths that need no padding.
"""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from tokenizers import Tokenizer

from candleworks.llm.text import documents, map_texts

LENGTH = 4096
END_OF_TEXT = 2
TOKENIZER = "word_bpe_49k.json"
#: Tokens that one group packs together.
GROUP_TOKENS = 8_000_000
#: Words whose ids a worker remembers, about 150 bytes each.
KNOWN_WORDS = 1_000_000

PIECES = "doc_id long, start long, doc_tokens long, ids binary"
PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space and never joins words across it.

    Each word's ids are looked up once and remembered, which is several times
    faster than encoding whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        # Special tokens may span words, and Python also splits at four control characters.
        if any(s in text for s in self.special) or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [text]
        return text.split()

    @staticmethod
    def parts(word: str) -> tuple[str, ...]:
        """A word of letters and the punctuation after it have ids of their own; case never counts."""
        stem = word.rstrip(string.punctuation)
        if not stem.isalpha():
            return (word,)
        return (stem.lower() if stem.isascii() else stem, word[len(stem) :])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = [self.words(text) for text in texts]
        parts = {word: self.parts(word) for word in set().union(*split).difference(self.known)}
        new = list(set().union(*parts.values()).difference(self.known))
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[part] = np.array(found.ids, "<u4").tobytes()
        for word, own in parts.items():
            self.known[word] = b"".join([self.known[part] for part in own])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in split]


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    # Spark runs a worker on every core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class FreeRoom:
    """Free room of sequences in order, with the first that has enough found in log time."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(sequences - 1, 1).bit_length()
        self.best = [length] * (2 * self.leaves)

    def take(self, size: int) -> int:
        best, node = self.best, 1
        while node < self.leaves:
            node *= 2
            if best[node] < size:
                node += 1
        found = node - self.leaves
        best[node] -= size
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
        return found


def first_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes of ``sizes`` by sequence; each sequence holds at most ``length``."""
    room, sequences = FreeRoom(len(sizes), length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = room.take(sizes[i])
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(i)
    return sequences


def without_padding(used: int, length: int) -> list[int]:
    """``used`` as one length when it fills a sequence, else as a sum of powers of two."""
    return [used] if used == length else [1 << b for b in range(used.bit_length() - 1, -1, -1) if used >> b & 1]


def pack(pieces: list[tuple], length: int) -> list[list[tuple]]:
    """Sequences of pieces (doc_id, start, doc_tokens, ids) from one group.

    Underfull sequences are filled up with cut pieces of the emptiest; what
    remains of those goes into sequences of lengths without padding.
    """
    full, rest = [], []
    for members in first_fit_decreasing([len(p[3]) for p in pieces], length):
        used = sum(len(pieces[i][3]) for i in members)
        (full if used == length else rest).append((used, members))
    sequences = [[pieces[i] for i in members] for _, members in full]
    # The emptiest sequences are taken apart until they can fill all others.
    rest.sort(key=lambda sequence: sequence[0])
    gaps = sum(length - used for used, _ in rest)
    cut, left = [], 0
    while left < gaps:
        used, members = rest.pop(0)
        gaps -= length - used
        left += used
        cut += [pieces[i] for i in members]

    def taken(wanted: int) -> list[tuple]:
        out = []
        while wanted and cut:
            doc_id, start, total, ids = cut.pop()
            out.append((doc_id, start, total, ids[:wanted]))
            if len(ids) > wanted:
                cut.append((doc_id, start + wanted, total, ids[wanted:]))
            wanted -= min(wanted, len(ids))
        return out

    for used, members in rest:
        sequences.append([pieces[i] for i in members] + taken(length - used))
        left -= length - used
    while left:
        for part in without_padding(min(left, length), length):
            sequences.append(taken(part))
            left -= part
    return sequences


def tokenised_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Documents as pieces of at most ``length`` ids, each document closed by ``END_OF_TEXT``."""

    def cut(batch) -> dict:
        rows = {"doc_id": [], "start": [], "doc_tokens": [], "ids": []}
        texts = [text or "" for text in batch["text"].to_pylist()]
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer).encode(texts), strict=True):
            ids = np.append(ids, END_OF_TEXT)
            # Two bytes an id where they suffice: pieces are shuffled once.
            ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
            for start in range(0, len(ids), length):
                part = ids[start : start + length]
                for name, value in zip(rows, (doc_id, start, len(ids), part.tobytes()), strict=True):
                    rows[name].append(value)
        return rows

    return map_texts(docs, cut, PIECES, "doc_id")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    One row per piece: doc_id, start (ids of the document before it), length,
    doc_tokens, sequence_id, offset and ids (little-endian unsigned 32-bit).
    Null and empty texts are one closing id; repeated rows are packed each.
    """
    pieces = tokenised_pieces(docs, tokenizer, length)
    group = F.xxhash64("doc_id", "start", "ids")
    dealt = pieces.withColumn("_deal", group).repartition("_deal").sortWithinPartitions("_deal", "doc_id", "start").drop("_deal")
    target = to_arrow_schema(_parse_datatype_string(PACKED))

    def placed(group: list[tuple], first: int):
        sequences = pack(group, length)
        rows = []
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for doc_id, start, total, ids in sequence:
                rows.append((doc_id, start, len(ids), total, number, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
        for i in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows[i : i + 1000], strict=True), target, strict=True)],
                schema=target,
            )

    def run(batches):
        number, group, tokens = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                left = min(length, row["doc_tokens"] - row["start"])
                ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // left}")
                group.append((row["doc_id"], row["start"], row["doc_tokens"], ids))
                tokens += len(ids)
            if tokens >= GROUP_TOKENS:
                yield from placed(group, number)
                number, group, tokens = number + len(group) + 64, [], 0
        if group:
            yield from placed(group, number)

    return dealt.mapInArrow(run, PACKED)


def packing_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in packed sequences, with a checksum of their ids.

    ``tokenizer`` is a tokenizer file, by default ``word_bpe_49k.json`` in
    the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return (
        pack_documents(documents(spark, root), tokenizer)
        .withColumn("ids_crc32", F.crc32("ids"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )
