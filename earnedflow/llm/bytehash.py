"""Vectorised hashing of the words and n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_U = np.uint64
_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=_U) | _U(1)
_BASE = _U(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any bits of the result can be used."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def chunks(texts, most_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about this many characters; a longer text is a range of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t is not None else 0
        if size and size + n > most_chars:
            yield start, i
            start, size = i, 0
        size += n + 1
    if len(texts) > start:
        yield start, len(texts)


def joined(texts, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes with a line break after each, and where each text starts (plus the end).

    Null texts count as empty.  `lower` lower-cases all letters.
    """
    # An unpaired surrogate can't come from Spark, but must not end a job.
    parts = [((t.lower() if lower else t) if t is not None else "").encode("utf-8", "replace") for t in texts]
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), starts


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edge = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return edge[::2], edge[1::2]


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[_U(1)], np.full(max(0, n - 1), _BASE)]), dtype=_U)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are ascending, not empty and don't overlap."""
    if not len(starts):
        return np.zeros(0, _U)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    value = _VALUES[data[place + np.repeat(starts, lengths)]] * _powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(value, first) + lengths.astype(_U))


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each n consecutive values, one for every start that has n values."""
    if len(values) < n:
        return np.zeros(0, _U)
    total = np.zeros(len(values) - n + 1, _U)
    for k in range(n):
        total = total * _BASE + values[k:len(values) - n + 1 + k]
    return mixed(total)


def byte_grams(data: np.ndarray, n: int) -> np.ndarray:
    """`gram_hashes` of bytes."""
    return gram_hashes(_VALUES[data], n)
