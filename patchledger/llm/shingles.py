"""Hashed word shingles of whole texts, computed for an Arrow batch at a time.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A
shingle is five consecutive words; a text with fewer words has its whole word sequence as
its only shingle, and a text without words has none. Shingles are 64-bit hashes: word
hashes come from differences of one running polynomial over all bytes of the batch, so the
work per byte is a few vectorised operations and long texts need no special path.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_KEPT_POWERS = 5 << 19
_STEP = np.uint64(0xD1342543DE82EF95)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _first_powers(base: int) -> np.ndarray:
    return _powers(base, _KEPT_POWERS)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    if n < _KEPT_POWERS:
        return _first_powers(base)[:n]
    out = np.ones(max(n, 1), dtype=np.uint64)
    done = 1
    while done < n:
        take = min(done, n - done)
        out[done:done + take] = out[:take] * np.uint64(pow(base, done, 1 << 64))
        done += take
    return out[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a batch and each text's bounds in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a batch's texts begin and end in its bytes."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A text's first byte begins a word even if the text before it ended in one.
    cut = bounds[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    starts[cut] = inside[1:-1][cut]
    ends[cut - 1] = inside[1:-1][cut - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of bytes."""
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=running[1:])
    return mix((running[end] - running[begin]) * _powers(_BASE_INVERSE, len(data) + 1)[begin])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words among them."""
    data, bounds = text_bytes(texts)
    begin, end = word_spans(data, bounds)
    return span_hashes(_LOWER[data], begin, end), np.searchsorted(begin, bounds)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ascending, and their bounds in the joint array."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    size = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), size)
    first = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) \
        + np.arange(len(owner))
    value = np.zeros(len(owner), dtype=np.uint64)
    last = bounds[1:][owner]
    for k in range(SHINGLE_WORDS):
        at = first + k
        there = at < last
        value *= _STEP
        value += np.where(there, words[np.minimum(at, len(words) - 1)], np.uint64(k)) \
            if len(words) else np.uint64(0)
    value = mix(value)
    out, sizes = [], np.zeros(len(counts), dtype=np.int64)
    edges = np.concatenate([[0], np.cumsum(size)])
    for i in range(len(counts)):
        one = np.unique(value[edges[i]:edges[i + 1]])
        sizes[i] = len(one)
        out.append(one)
    joint = np.concatenate(out) if out else value
    return joint, np.concatenate([[0], np.cumsum(sizes)])
