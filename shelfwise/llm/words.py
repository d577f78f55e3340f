"""Words of many texts at once, as 64-bit hashes.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; A-Z count as a-z. Hashing whole Arrow
buffers keeps no Python object per word, which is what makes passes over every word of a corpus affordable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
WORDS_AT_ONCE = 1 << 17


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    """A random code per byte: zero between words, the same for a letter in either case."""
    byte = np.arange(256)
    folded = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    kept = (byte >= 128) | ((folded >= 97) & (folded <= 122)) | ((byte >= 48) & (byte <= 57))
    return np.where(kept, mixed(folded.astype(np.uint64) + np.uint64(1)) | np.uint64(1), np.uint64(0))


CODES = _byte_codes()
INSIDE = CODES != 0
_powers = {FACTOR: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers_of(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of FACTOR or INVERSE modulo 2**64, from the zeroth on."""
    if len(_powers[base]) < n:
        steps = np.full(n + n // 4, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (never 0), and per text the index of its first word, closed by the number of words.

    A null text has no words. Working memory beside the result is a few bytes per byte of text.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    inside = INSIDE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = at[:-1][np.diff(at) > 0]
    first[heads] = inside[heads]
    begin = np.flatnonzero(first)
    out = np.empty(len(begin), np.uint64)
    for k in range(0, len(begin), WORDS_AT_ONCE):
        some = begin[k:k + WORDS_AT_ONCE]
        a = some[0]
        b = begin[k + len(some)] if k + len(some) < len(begin) else len(data)
        some = some - a
        sums = np.add.reduceat(CODES[data[a:b]] * powers_of(FACTOR, b - a)[:b - a], some)
        out[k:k + len(some)] = mixed(sums * powers_of(INVERSE, b - a)[some]) | np.uint64(1)
    return out, np.searchsorted(begin, at)


def portions(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """A batch of texts in runs of about ``size`` bytes, for work that needs many times their memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(ends // size)) + 1), len(texts)]
    return (texts[a:b] for a, b in zip(edges, edges[1:]))
