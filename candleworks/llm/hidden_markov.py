"""Recursions of a hidden Markov model over many texts at once.

Texts are cut into segments of equal length, and all segments advance side by
side.  What a whole segment does to the distribution over states is a small
matrix; the product of a text's matrices tells each segment what came before
and after it.  So a text of any length is treated exactly, without one step of
Python for each of its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Symbols that a segment holds; only a text's last segment may be shorter.
SEGMENT = 128
#: Steps after which matrices are scaled; the likelihood of so many symbols fits the numbers used.
SCALED = 4


class Model(NamedTuple):
    start: np.ndarray  # states
    moves: np.ndarray  # states x states
    emissions: np.ndarray  # states x symbols


class Segments(NamedTuple):
    symbols: np.ndarray  # steps x segments
    lengths: np.ndarray  # falling
    text: np.ndarray  # number of the text that each one belongs to
    order: np.ndarray  # place within that text

    def active(self, step: int) -> int:
        """How many segments have a symbol at this step."""
        return int(np.searchsorted(-self.lengths, -step, side="left"))

    def by_place(self) -> list[np.ndarray]:
        """Numbers of the segments that come first in their texts, then of those that come second, and so on."""
        rows = np.lexsort((self.text, self.order))
        return [part for part in np.split(rows, np.flatnonzero(np.diff(self.order[rows])) + 1) if len(part)]


def cut(texts: list[np.ndarray]) -> tuple[Segments, Segments]:
    """Whole segments of texts of at least one symbol each, and the last segment of each text."""
    sizes = np.array([len(t) for t in texts])
    before = (sizes - 1) // SEGMENT
    text = np.repeat(np.arange(len(texts)), before)
    order = np.arange(before.sum()) - np.repeat(np.cumsum(before) - before, before)
    whole = np.concatenate([t[: n * SEGMENT] for t, n in zip(texts, before, strict=True)]).reshape(-1, SEGMENT)
    lengths = sizes - before * SEGMENT
    rest = np.zeros((len(texts), lengths.max()), np.int32)
    rest[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(
        [t[n * SEGMENT :] for t, n in zip(texts, before, strict=True)]
    )
    longest = np.argsort(-lengths, kind="stable")
    return (
        Segments(whole.T.copy(), np.full(len(text), SEGMENT), text, order),
        Segments(rest[longest].T.copy(), lengths[longest], longest, before[longest]),
    )


def _transfers(whole: Segments, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Matrices (state at the end x state at the start x segment), each scaled to a sum of one, and the scales' logarithms."""
    n, k = len(whole.text), len(model.start)
    found = np.repeat(np.eye(k, dtype=model.moves.dtype)[..., None], n, axis=2)
    logs, moves = np.zeros(n), model.moves.T.copy()
    for step, symbols in enumerate(whole.symbols):
        found *= model.emissions.take(symbols, 1)[:, None]
        found = (moves @ found.reshape(k, k * n)).reshape(k, k, n)
        if step % SCALED == SCALED - 1 or step == SEGMENT - 1:
            total = found.sum((0, 1))
            found /= total
            logs += np.log(total)
    return found, logs


def _reached(texts: int, whole: Segments, matrices: np.ndarray, model: Model):
    """The distribution each whole segment starts from, then each text's last one, and the logarithms of what was scaled."""
    before = np.empty((len(model.start), len(whole.text)), model.start.dtype)
    now, logs = np.repeat(model.start[:, None], texts, axis=1), np.zeros(texts)
    for rows in whole.by_place():
        at = whole.text[rows]
        before[:, rows] = now[:, at]
        after = (matrices[..., rows] * now[None, :, at]).sum(1)
        total = after.sum(0)
        now[:, at] = after / total
        logs[at] += np.log(total)
    return before, now, logs


def log_likelihoods(texts: list[np.ndarray], model: Model) -> np.ndarray:
    """Natural logarithm of each text's probability."""
    if not texts:
        return np.zeros(0)
    whole, last = cut(texts)
    matrices, scales = _transfers(whole, model)
    _, now, logs = _reached(len(texts), whole, matrices, model)
    np.add.at(logs, whole.text, scales)
    now = now[:, last.text]
    for step, symbols in enumerate(last.symbols):
        m = last.active(step)
        seen = now[:, :m] * model.emissions.take(symbols[:m], 1)
        total = seen.sum(0)
        logs[last.text[:m]] += np.log(total)
        now[:, :m] = model.moves.T @ (seen / total)
    return logs


class Counts:
    """Expected uses of starts, moves and emissions, summed over texts.

    They don't depend on the scale of a symbol's emissions, so a model may hold these relative to each other.
    """

    def __init__(self, model: Model):
        self.model = model
        self.start, self.moves, self.emissions = (np.zeros(part.shape) for part in model)

    def _expect(self, segments: Segments, now: np.ndarray, later: np.ndarray, closed: bool) -> np.ndarray:
        """Count ``segments`` between the distributions ``now`` and weights ``later``; return the weights at their start.

        ``closed`` segments end their texts, so no move follows their last symbol.
        """
        model, steps = self.model, len(segments.symbols)
        forward = model.moves.T.copy()
        seen = np.zeros((steps, *now.shape), now.dtype)
        for step, symbols in enumerate(segments.symbols):
            m = segments.active(step)
            filtered = np.multiply(now[:, :m], model.emissions.take(symbols[:m], 1), out=seen[step, :, :m])
            filtered /= filtered.sum(0)
            now[:, :m] = forward @ filtered
        moved = np.zeros(self.moves.shape)
        for step in range(steps - 1, -1, -1):
            m = segments.active(step)
            filtered, future = seen[step, :, :m], model.moves @ later[:, :m]
            states = filtered * future
            total = states.sum(0)
            moving = segments.active(step + 1) if closed else m
            moved += (filtered[:, :moving] / total[:moving]) @ later[:, :moving].T
            np.divide(states, total, out=filtered)
            future *= model.emissions.take(segments.symbols[step, :m], 1)
            later[:, :m] = future / future.sum(0)
        self.moves += moved * model.moves
        self.start += seen[0][:, segments.order == 0].sum(1)
        filled = np.arange(steps)[:, None] < segments.lengths
        symbols = segments.symbols[filled]
        for state, total in enumerate(self.emissions):
            total += np.bincount(symbols, seen[:, state][filled], len(total))
        return later

    def add(self, texts: list[np.ndarray]) -> None:
        """The expectation step of Baum and Welch for texts of at least one symbol."""
        if not texts:
            return
        whole, last = cut(texts)
        matrices, _ = _transfers(whole, self.model)
        before, now, _ = _reached(len(texts), whole, matrices, self.model)
        weights = np.ones_like(now)
        weights[:, last.text] = self._expect(last, now[:, last.text], np.ones_like(now), closed=True)
        if not len(whole.text):
            return
        after = np.empty_like(before)
        for rows in reversed(whole.by_place()):
            at = whole.text[rows]
            after[:, rows] = weights[:, at]
            reached = (matrices[..., rows] * weights[:, None, at]).sum(0)
            weights[:, at] = reached / reached.sum(0)
        self._expect(whole, before, after, closed=False)
