"""Hashed word shingles of whole texts, computed for many texts at once with numpy.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's shingles are its distinct runs of ``width`` words; a shorter text has
its whole word sequence as its only shingle, and a text without words has none.
Each shingle is a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WIDTH = 5
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CHUNK_BYTES = 1 << 20
_SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_CODES = np.arange(1, 257, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of a base modulo 2**64, extended when a longer text comes."""

    def __init__(self, base: int) -> None:
        self.base, self.table = np.uint64(base), np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, 2 * len(self.table)), self.base, np.uint64)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(pow(_BASE, -1, 1 << 64))


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into runs of about 1 MB; yields the first index and the encoded texts."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append((text or "").encode("utf-8", "replace"))
        size += len(run[-1])
        if size >= _CHUNK_BYTES:
            yield first, run
            first, size, run = i + 1, 0, []
    if run:
        yield first, run


def word_hashes(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, 64-bit hash) of every word of the texts, in order."""
    data = np.frombuffer(b"\n".join(run) + b"\n", np.uint8)
    inside = np.concatenate(([False], ~_SPACES[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Prefix sums of code * base**position; taking out base**start makes a word's hash
    # independent of where the word stands.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _UP.first(len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _DOWN.first(len(data))[starts])
    text_ends = np.cumsum([len(x) + 1 for x in run])
    return np.searchsorted(text_ends, starts, side="right"), hashes


def shingle_hashes(run: list[bytes], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """(text index, 64-bit hash) of every shingle of the texts, repeats included, ordered by text."""
    owner, words = word_hashes(run)
    n_words = np.bincount(owner, minlength=len(run))
    last = max(len(words) - width + 1, 0)
    total = np.full(last, np.uint64(width))
    for k in range(width):
        total = mix(total) + words[k:last + k]
    whole = owner[:last] == owner[width - 1:width - 1 + last]
    owners, hashes = [owner[:last][whole]], [mix(total[whole])]
    firsts = np.cumsum(n_words) - n_words
    for n in range(1, width):  # texts of fewer words
        short = np.flatnonzero(n_words == n)
        total = np.full(len(short), np.uint64(n))
        for k in range(n):
            total = mix(total) + words[firsts[short] + k]
        owners.append(short)
        hashes.append(mix(total))
    owner, found = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(owner, kind="stable")
    return owner[order], found[order]


def shingle_sets(texts: Sequence[str | None], width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    sets: list[np.ndarray] = []
    for _, run in chunks(texts):
        owner, hashes = shingle_hashes(run, width)
        bounds = np.searchsorted(owner, np.arange(len(run) + 1))
        sets += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return sets
