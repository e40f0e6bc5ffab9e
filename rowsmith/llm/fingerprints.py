"""Fingerprints of texts from their least probable byte windows.

The entropy of every window of 64 bytes is computed. Ordinary text keeps close to
a typical value, so the farther a window lies from it, the rarer it is. A window
that is the rarest within half a window to both sides is a feature; where two are
equally rare, a hash of their bytes decides, so the choice depends on nearby text
alone and survives edits elsewhere. Features fill Bloom filters in turn, 160 in
each, and two fingerprints are as alike as the bits that their filters share
beyond chance. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

from rowsmith.llm.shingles import mix, powers

WINDOW = 64
REACH = WINDOW // 2
#: Bits per byte of an ordinary window of prose.
TYPICAL_ENTROPY = 4.2
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 160, 5
#: Texts measured together hold about this many bytes; a longer text is measured alone.
BLOCK_BYTES = 1 << 18

_U64 = np.uint64
_BYTE_VALUE = mix(np.arange(3001, 3257, dtype=_U64))
_BASE = 0xD1342543DE82EF95
_cached = (powers(_BASE, BLOCK_BYTES), powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES))
_COUNTS = np.arange(1, WINDOW + 2)
#: n * log2(n) for each number of equal bytes, in whole steps, so that running sums stay exact.
_N_LOG_N = np.concatenate([[0], np.round(_COUNTS * np.log2(_COUNTS) * 65536)]).astype(np.int64)


def _entropy_sums(raw: np.ndarray) -> np.ndarray:
    """For each window, the sum of n * log2(n) over its different bytes, each occurring n times."""
    after, before = np.zeros(len(raw), np.uint8), np.zeros(len(raw), np.uint8)
    for step in range(1, WINDOW):
        same = raw[step:] == raw[:-step]
        after[:-step] += same
        before[step:] += same
    first = _N_LOG_N[np.bincount(raw[:WINDOW])].sum()
    out, into = after[: len(raw) - WINDOW].astype(np.int64) + 1, before[WINDOW:].astype(np.int64)
    change = _N_LOG_N[out - 1] - _N_LOG_N[out] + _N_LOG_N[into + 1] - _N_LOG_N[into]
    return np.concatenate([[0], np.cumsum(change)]) + first


def _window_hashes(raw: np.ndarray) -> np.ndarray:
    up, down = _cached
    if len(raw) >= len(up):
        up, down = powers(_BASE, len(raw)), powers(pow(_BASE, -1, 1 << 64), len(raw))
    sums = np.concatenate([np.zeros(1, _U64), np.cumsum(_BYTE_VALUE[raw] * up[: len(raw)], dtype=_U64)])
    return mix((sums[WINDOW:] - sums[:-WINDOW]) * down[: len(raw) - WINDOW + 1])


def _features(texts: list[bytes]) -> list[np.ndarray]:
    """The feature hashes of each text in order of position, all texts of at least one window."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    entropy = np.log2(WINDOW) - _entropy_sums(raw) / (65536 * WINDOW)
    hashes = _window_hashes(raw)
    rarity = (np.abs(entropy - TYPICAL_ENTROPY) * 1000).astype(_U64)
    key = (rarity << _U64(48)) + (hashes >> _U64(16)) + _U64(1)
    for end in ends[:-1]:
        key[end - WINDOW + 1 : end] = 0  # windows across two texts
    padded = np.concatenate([np.zeros(REACH, _U64), key, np.zeros(REACH, _U64)])
    most, width = padded, 1
    while width * 2 <= 2 * REACH + 1:
        most = np.maximum(most[:-width], most[width:])
        width *= 2
    rest = 2 * REACH + 1 - width
    most = np.maximum(most[: len(most) - rest], most[rest:])
    at = np.flatnonzero((key == most) & (key > 0))
    return [hashes[part] for part in np.split(at, np.searchsorted(at, ends[:-1]))]


def _filters(features: np.ndarray) -> bytes:
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    n = -(-len(features) // FILTER_FEATURES)
    bits = np.zeros((n, FILTER_BITS), bool)
    row = np.arange(len(features)) // FILTER_FEATURES
    for k in range(BITS_PER_FEATURE):
        bits[row, (features >> _U64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(bits, axis=1).tobytes()


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """Fingerprints as hexadecimal filters; a text shorter than one window is a feature itself, no text has none."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    out = [""] * len(data)
    run: list[int] = []
    size = 0
    for i, text in enumerate(data):
        if len(text) >= WINDOW:
            run.append(i)
            size += len(text)
        elif text:
            padded = np.frombuffer(text.ljust(WINDOW, b"\0"), np.uint8)
            out[i] = _filters(_window_hashes(padded)).hex()
        if run and (size >= BLOCK_BYTES or i == len(data) - 1):
            for k, features in zip(run, _features([data[k] for k in run]), strict=True):
                out[k] = _filters(features).hex()
            run, size = [], 0
    return out


def alike(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1: each filter's best overlap beyond chance, on average."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.unpackbits(np.frombuffer(bytes.fromhex(f), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for f in (a, b))
    n, m = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
    chance = n * m / FILTER_BITS
    shared = np.clip((x @ y.T - chance) / np.maximum(np.maximum(n, m) - chance, 1e-6), 0, 1)
    return float((shared.max(axis=1).mean() + shared.max(axis=0).mean()) / 2)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column as a string; null counts as empty."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprint_texts(texts.tolist()), dtype=object)

    return F.pandas_udf(of, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness (0 to 1) of two fingerprint columns."""

    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([alike(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    return F.pandas_udf(of, "double")(a, b)
