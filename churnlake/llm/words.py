"""Words of many texts at once, as byte positions and hashes, computed with NumPy."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}
# Sums of powers modulo 2**64 give some long words the same hash, so words beyond this many bytes are digested one by one.
LONG_WORD = 64


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(32))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table marking the bytes in the closed ranges."""
    marked = np.zeros(256, bool)
    for low, high in ranges:
        marked[low : high + 1] = True
    return marked


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts end to end, and where each begins (with the total at the end); null is empty."""
    texts = texts.fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data else np.zeros(0, np.uint8)
    return data, edges - edges[0]


def word_bounds(data: np.ndarray, edges: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are no separators, and each text's first word (with the total at the end)."""
    apart = separator[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = apart
    before[edges] = True
    starts = np.flatnonzero(~apart & before[:-1])
    after = np.ones(len(data) + 1, bool)
    after[:-1] = apart
    after[edges] = True
    ends = np.flatnonzero(~apart & after[1:]) + 1
    return starts, ends, np.searchsorted(starts, edges)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per word that ignores the case of A-Z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(LOWER[data[starts[i] : ends[i]]].tobytes(), digest_size=8).digest())
    return hashes


def rolled(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words."""
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        total = total * _STEP + hashes[k : k + len(total)]
    return mix(total)
