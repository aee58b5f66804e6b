"""Word and shingle hashes of many texts at once, as flat numpy arrays.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Two words get the same 64-bit hash when they are equal; different words collide
with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at a time; bounds the memory of a task whatever the length of a text.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverse
    if len(_powers) < n:
        steps = np.full(n, _BASE, np.uint64)
        back = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverse = np.multiply.accumulate(steps), np.multiply.accumulate(back)
    return _powers, _inverse


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _block_hashes(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a block that begins and ends between words."""
    a = np.frombuffer(block, np.uint8)
    blank = (a == 32) | ((a - np.uint8(9)) < 5)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(a) + 1)
    sums = np.zeros(len(a) + 1, np.uint64)
    np.cumsum(_CODES[a] * power[: len(a)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text in that array.

    Text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``; a null text has no words.
    """
    joined = b"\n".join(t or b"" for t in texts).lower()
    text_starts = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
    found, at = [], []
    begin = 0
    while begin < len(joined):
        end = min(begin + BLOCK_BYTES, len(joined))
        while end < len(joined) and joined[end] not in b" \t\n\v\f\r":
            end += 1
        starts, hashes = _block_hashes(joined[begin:end])
        at.append(starts + begin)
        found.append(hashes)
        begin = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(at), text_starts)


def shingle_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * factors[k]
    runs = mixed(runs)
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= size:
            yield np.unique(runs[begin : end - size + 1])
        elif end > begin:
            part = words[begin:end]
            yield mixed(np.array([(part * factors[: len(part)]).sum() + np.uint64(len(part))], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
