"""Hashes of all runs of bytes or words of a text at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A random 64-bit code for each byte.
_CODES = np.random.default_rng(2024).integers(0, 2**64, 256, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every bit depending on all others, so that minima are random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), exponent, 2**64))


def byte_runs(raw: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, the hash of the run of that many bytes at every position where it fits."""
    doubled = {1: _CODES[raw]}
    while (size := max(doubled)) * 2 <= max(sizes):
        h = doubled[size]
        doubled[size * 2] = h[:-size] * _power(size) + h[size:]
    found = []
    for size in sizes:
        done, out = 0, None
        for part in sorted((p for p in doubled if size & p), reverse=True):
            n = len(raw) - size + 1
            next_part = doubled[part][done : done + n]
            out = next_part if out is None else out[:n] * _power(part) + next_part
            done += part
        found.append(out)
    return found


def word_runs(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; fewer words are one run, none give none."""
    if not words:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(size, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    up = np.full(len(raw) + 1, _BASE)
    up[0] = 1
    down = np.full(len(raw) + 1, _power(-1))
    down[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[raw] * np.cumprod(up)[:-1])])
    return mixed((sums[ends] - sums[starts]) * np.cumprod(down)[starts])
