"""Likelihood of texts under a hidden Markov language model learnt from the corpus.

Every word of the training texts is counted.  Words common enough that only a
bounded number of them can exist are symbols of their own; rarer ones share a
symbol with the words that end alike, and within that symbol follow their
counts.  So the model covers the whole vocabulary, while all that workers keep
in memory is bounded: the rare words' counts are joined to the texts instead.
Baum-Welch runs over all training texts: partitions return expected counts,
which are summed per symbol before the next model is made of them.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.hidden_markov import Counts, Model, log_likelihoods
from candleworks.llm.text import documents, map_texts, written

#: Share of all tokens from which on a word is its own symbol; there can't be more such words than one in this share.
COMMON = 2.0**-18
#: Longer words are never symbols, however common.
SYMBOL_BYTES = 64
#: Symbols that rarer words share, by a hash of their last two bytes.
ENDINGS = 256
STATES = 8
#: Chance of a move to a state chosen blindly.
ANY_MOVE = 1e-4
ROUNDS = 4
#: Words a worker counts before it passes them on.
COUNTED_WORDS = 500_000
#: Closes each text; no word is empty.
END = b""


class Vocabulary(NamedTuple):
    words: list[bytes]
    counts: np.ndarray  # of each common word, then of all rare words of each ending
    kinds: np.ndarray  # different rare words of each ending
    tokens: int
    distinct: int

    def unigrams(self) -> np.ndarray:
        """Share of each symbol, none of them zero."""
        counts = self.counts + 1.0
        return counts / counts.sum()


class Recipe(NamedTuple):
    states: int = STATES
    rounds: int = ROUNDS
    common: float = COMMON


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def _texts(batch) -> list[bytes | None]:
    return batch["text"].cast(pa.binary()).to_pylist()


def word_counts(docs: DataFrame) -> DataFrame:
    """word (binary) and n, its uses in all of ``docs``."""

    def counted(batches):
        counts = Counter()
        for batch in batches:
            for text in _texts(batch):
                counts.update(tokens(text))
            if len(counts) > COUNTED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts = Counter()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    return docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, common: float = COMMON) -> Vocabulary:
    """The common words of a table of word counts, and sums over the others."""
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    own = (F.col("n") >= common * (total.tokens or 0)) & (F.length("word") <= SYMBOL_BYTES)
    # At most 1 / common rows.
    found = sorted((bytes(r.word), r.n) for r in counts.where(own).collect())
    ending = F.pmod(F.crc32(F.substring("word", -2, 2)), F.lit(ENDINGS))
    sums, kinds = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for row in counts.where(~own).groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("k")).collect():
        sums[row.ending], kinds[row.ending] = row.n, row.k
    numbers = np.concatenate([np.array([n for _, n in found], np.int64), sums])
    return Vocabulary([w for w, _ in found], numbers, kinds, total.tokens or 0, total.distinct)


def encoded(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, trained) as doc_id, trained, symbols (32-bit integers) and their rare words."""
    symbols = {word: i for i, word in enumerate(words)}

    def columns(batch) -> dict:
        lines, rare, ends = [], [], [0]
        for text in _texts(batch):
            found = tokens(text)
            line = np.fromiter(map(symbols.get, found, repeat(-1)), np.int32, len(found))
            unknown = np.flatnonzero(line < 0)
            others = [found[i] for i in unknown.tolist()]
            line[unknown] = [len(words) + crc32(word[-2:]) % ENDINGS for word in others]
            lines.append(line.tobytes())
            rare.extend(others)
            ends.append(len(rare))
        return {
            "doc_id": batch["doc_id"],
            "trained": batch["trained"],
            "symbols": lines,
            "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.binary())),
        }

    schema = "doc_id long, trained boolean, symbols binary, rare array<binary>"
    return map_texts(docs, columns, schema, "doc_id", "trained")


def _lines(batch) -> list[np.ndarray]:
    return [np.frombuffer(line, np.int32) for line in batch["symbols"].to_pylist()]


def expected_counts(lines: DataFrame, model: Model) -> Model:
    """Uses of starts, moves and emissions that ``model`` expects in all ``lines``, summed over partitions."""
    states, n_symbols = model.emissions.shape
    # Only a symbol's relative emissions matter here, and they fit short numbers.
    short = Model(*(part.astype(np.float32) for part in (*model[:2], model.emissions / model.emissions.max(0))))

    def expected(batches):
        counts = Counts(short)
        for batch in batches:
            counts.add(_lines(batch))
        # Moves and starts follow the symbols.
        rows = np.vstack([counts.emissions.T, counts.moves, counts.start])
        used = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(rows[used, k]) for k in range(states))], ["row", *names])

    names = [f"s{k}" for k in range(states)]
    parts = lines.select("symbols").mapInArrow(expected, "row long, " + ", ".join(f"{name} double" for name in names))
    # As many rows as the model has, whatever the input.
    found = parts.groupBy("row").agg(*(F.sum(name).alias(name) for name in names)).collect()
    rows = np.zeros((n_symbols + states + 1, states))
    for row in found:
        rows[row[0]] = row[1:]
    return Model(rows[-1], rows[n_symbols:-1], rows[:n_symbols].T)


def _shares(uses: np.ndarray) -> np.ndarray:
    return uses / uses.sum(-1, keepdims=True)


def trained_model(lines: DataFrame, known: Vocabulary, recipe: Recipe) -> Model:
    """Model after the recipe's rounds of Baum-Welch over all ``lines``, from states that differ at random."""
    unigrams, states = known.unigrams(), recipe.states
    emissions = unigrams * np.random.default_rng(0).uniform(0.5, 1.5, (states, len(unigrams)))
    moves = 0.1 / states + 0.9 * np.eye(states)
    model = Model(np.full(states, 1 / states), moves, _shares(emissions))
    for _ in range(recipe.rounds):
        uses = expected_counts(lines, model)
        # Any state may follow any other, and each knows every symbol as if it saw 50 tokens of the whole corpus.
        moves = (1 - ANY_MOVE) * _shares(uses.moves + 0.1) + ANY_MOVE / states
        model = Model(_shares(uses.start + 0.1), moves, _shares(uses.emissions + 50 * unigrams))
    return model


def text_likelihoods(docs: DataFrame, trained, recipe: Recipe = Recipe()) -> DataFrame:
    """Probability of each text under the model learnt from the rows for which ``trained`` holds.

    One row per row of ``docs`` (doc_id, text): doc_id, trained, n_tokens (its
    words and an end), n_known (those that training texts hold), train_tokens,
    base_score and score: the logarithms to base 10 of the text's probability
    by word counts alone and by the model.  Null texts are empty, and a null
    ``trained`` is false.  Without training texts each word is equally likely.
    """
    docs = docs.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("trained"))
    counts = written(word_counts(docs.where("trained")), "words")
    known = vocabulary(counts, recipe.common)
    # The row number joins the rare words back; it's fixed once written.
    lines = written(encoded(docs, known.words).withColumn("row", F.monotonically_increasing_id()), "lines")
    model = trained_model(lines.where("trained"), known, recipe)

    n_common = len(known.words)
    common_logs = np.append(np.log10(known.counts[:n_common] + 1.0), np.zeros(ENDINGS))
    # A rare word's share of its symbol, but for its own count.
    shares = np.append(np.zeros(n_common), np.log10(known.counts[n_common:] + known.kinds + 1.0))
    per_token = np.log10(known.tokens + known.distinct + 1.0)

    def scored(batches):
        for batch in batches:
            texts = _lines(batch)
            sizes = np.array([len(t) for t in texts], np.int64)
            starts = np.cumsum(sizes) - sizes
            symbols = np.concatenate([*texts, np.zeros(0, np.int32)])
            sums = [
                np.add.reduceat(values[symbols], starts) if len(texts) else np.zeros(0)
                for values in (common_logs, shares, np.arange(len(shares)) < n_common)
            ]
            score = log_likelihoods(texts, model) / np.log(10) - sums[1]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["trained"], pa.array(sizes)]
                + [pa.array(values) for values in (sums[2].astype(np.int64), sums[0] - sizes * per_token, score)],
                ["row", "doc_id", "trained", "n_tokens", "n_common", "base", "model"],
            )

    schema = "row long, doc_id long, trained boolean, n_tokens long, n_common long, base double, model double"
    scores = lines.select("row", "doc_id", "trained", "symbols").mapInArrow(scored, schema)
    rare = (
        lines.select(F.col("row").alias("of_row"), F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("of_row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return scores.join(rare, F.col("row") == F.col("of_row"), "left").select(
        "doc_id",
        "trained",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )


def text_likelihoods_job(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document, learnt without the seventh of them that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_likelihoods(documents(spark, root), ~held_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
