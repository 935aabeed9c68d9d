"""Vectorised 64-bit fingerprints of words and word shingles."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that their order says nothing of the input (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, kept for the next call."""
    have = _powers.setdefault(base, np.ones(1, np.uint64))
    if len(have) < count:
        have = np.ones(max(count, 2 * len(have), 1 << 14), np.uint64)
        have[1:] = np.uint64(base)
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:count]


def folded_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text with A-Z lower-cased; none for null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of each word: what ASCII white space parts."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8)))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of the bytes in each span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A fingerprint for each word of a text, in order; none for a null or blank text."""
    data = folded_bytes(text)
    return span_hashes(data, *word_spans(data))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct fingerprints of a text's runs of ``size`` words.

    A text with fewer words gives one fingerprint of its whole word sequence, a
    text without words none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    span = min(size, len(words))
    factors = powers(_BASE, span + 1)[1:]
    total = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        total += words[k : k + len(total)] * factors[k]
    return np.unique(mix(total))
