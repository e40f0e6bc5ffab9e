"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. A text of five words or
more has its runs of five words as shingles; a shorter one has its whole word
sequence as its only shingle; a text without words has none. Two different
shingles share a hash with a chance of about 2**-50.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Texts hashed together hold about this many bytes; a longer text is hashed alone.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every input bit reaches every output bit."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first n + 1 powers of an odd base, modulo 2**64."""
    factors = np.full(n + 1, base, _U64)
    factors[0] = 1
    return np.cumprod(factors, dtype=_U64)


_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_WORD_FACTOR = mix(np.arange(1001, 1001 + WIDTH, dtype=_U64)) | _U64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_cached = (powers(_BASE, BLOCK_BYTES), powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES))


def _word_hashes(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the position where it begins; ``starts``: where texts begin."""
    up, down = _cached
    if len(raw) >= len(up):
        up, down = powers(_BASE, len(raw)), powers(pow(_BASE, -1, 1 << 64), len(raw))
    word = ~_SPACE[raw]
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = starts[starts < len(raw)]
    first[inner] = word[inner]
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    sums = np.cumsum(_BYTE_VALUE[raw] * up[: len(raw)], dtype=_U64)
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    before = np.where(begin > 0, sums[begin - 1], _U64(0))
    return mix((sums[end] - before) * down[begin]), begin


def _block(raw: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    words, begin = _word_hashes(raw, offsets[:-1])
    at = np.searchsorted(begin, offsets)
    n = max(0, len(words) - WIDTH + 1)
    total = np.zeros(n, _U64)
    for k in range(WIDTH):
        total += words[k : k + n] * _WORD_FACTOR[k]
    total = mix(total)
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= WIDTH:
            yield np.unique(total[a : b - WIDTH + 1])
        elif b > a:
            yield mix((words[a:b] * _WORD_FACTOR[: b - a]).sum(dtype=_U64, keepdims=True) + _U64(b - a))
        else:
            yield np.empty(0, _U64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text in order, its distinct shingles as a sorted array; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        k = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
        yield from _block(raw[offsets[i] : offsets[k]], offsets[i : k + 1] - offsets[i])
        i = k
