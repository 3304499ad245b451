"""Hashed word shingles of whole Arrow batches, computed with numpy.

Words are runs of non-space characters with A-Z in lower case.  Hashing works
on all bytes of a batch at once, so its cost per document is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


#: A random 64-bit value for each byte, and the odd base of the polynomial over them.
_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95
_POWERS = np.cumprod(np.r_[_U(1), np.full(63, _BASE, _U)])


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base, modulo 2^64."""
    out = _POWERS
    while len(out) < n:
        out = np.r_[out, out * (out[-1] * _U(_BASE))]
    return out[:n]


def in_slices(texts: list[bytes | None], most: int = 1_000_000) -> Iterator[list[bytes | None]]:
    """``texts`` in runs of about ``most`` bytes, since hashing takes some 40 bytes for each byte of text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= most:
            yield texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield texts[first:]


def word_hashes(texts: list[bytes | None], read_as: bytes | None = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word of all texts in order, number of words of each text).

    ``read_as`` gives the byte that each byte counts as; None leaves all as they are.
    """
    data = np.frombuffer(b"\n".join([t or b"" for t in texts]).translate(read_as) + b"\n", np.uint8)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    letter = np.r_[False, ~_SPACE[data]]
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    start, end = edges[::2], edges[1::2]
    counts = np.diff(np.r_[0, np.searchsorted(start, ends)])
    # A word's hash is the sum over its bytes of value(byte) * base^(place in the word).
    length = end - start
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    values = _BYTE[data[letter[1:]]] * _powers(int(length.max(initial=1)))[place]
    if not len(start):
        return np.zeros(0, _U), counts
    return mix(np.add.reduceat(values, np.cumsum(length) - length) + length.astype(_U)), counts


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on; the last ``size`` - 1 have no meaning."""
    joined = np.zeros(len(words), _U)
    for k in range(min(size, len(words))):
        joined[: len(words) - k] += mix(words[k:] + _U(k + 1)) * _U(2 * k + 3)
    return mix(joined)


def shingle_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of ``size`` consecutive words of each text.

    A text of fewer words has its whole word sequence as its only shingle, one
    without words has none.
    """
    for some in in_slices(texts):
        words, counts = word_hashes(some)
        joined, at = shingle_hashes(words, size), 0
        for n in counts:
            if n >= size:
                yield np.unique(joined[at : at + n - size + 1])
            else:
                yield shingle_hashes(words[at : at + n], size)[:1]
            at += n
