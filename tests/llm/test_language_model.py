"""The hidden Markov recursions against all state paths, and text likelihoods against plain counts."""

import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest

from candleworks.llm import hidden_markov
from candleworks.llm.hidden_markov import Counts, Model, log_likelihoods
from candleworks.llm.language_model import END, text_likelihoods_job


def some_model(states, symbols):
    rng = np.random.default_rng(1)
    return Model(
        rng.dirichlet(np.ones(states)),
        rng.dirichlet(np.ones(states), states),
        rng.dirichlet(np.ones(symbols), states),
    )


def paths(model, text):
    """Each path of states through a text with its probability."""
    for path in itertools.product(range(len(model.start)), repeat=len(text)):
        steps = math.prod(model.moves[a, b] for a, b in itertools.pairwise(path))
        yield path, model.start[path[0]] * steps * math.prod(model.emissions[k, s] for s, k in zip(text, path, strict=True))


def test_recursions_equal_sums_over_all_paths(monkeypatch):
    monkeypatch.setattr(hidden_markov, "SEGMENT", 3)
    model = some_model(3, 5)
    texts = [np.random.default_rng(n).integers(0, 5, n) for n in (1, 2, 3, 4, 6, 7)]
    expected = [np.zeros_like(part) for part in model]
    logs = []
    for text in texts:
        found = list(paths(model, text))
        total = sum(p for _, p in found)
        logs.append(math.log(total))
        for path, p in found:
            expected[0][path[0]] += p / total
            for a, b in itertools.pairwise(path):
                expected[1][a, b] += p / total
            for symbol, state in zip(text, path, strict=True):
                expected[2][state, symbol] += p / total
    assert np.allclose(log_likelihoods(texts, model), logs)
    counts = Counts(model)
    counts.add(texts)
    for got, want in zip((counts.start, counts.moves, counts.emissions), expected, strict=True):
        assert np.allclose(got, want)


def base_rows(rows, trained):
    texts = {i: [*(t or "").encode().lower().split(), END] for i, t in rows}
    counts = Counter(w for i, words in texts.items() if trained(i) for w in words)
    n, kinds = sum(counts.values()), len(counts)
    return {
        i: (len(ws), sum(counts[w] > 0 for w in ws), n, sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in ws))
        for i, ws in texts.items()
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_beats_word_counts_on_held_out_documents(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = text_likelihoods_job(spark, root).where("held_out").collect()
    tokens = sum(r.n_tokens for r in rows)
    assert sum(r.score for r in rows) / tokens > sum(r.base_score for r in rows) / tokens + 0.3
