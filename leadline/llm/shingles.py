"""Word shingles of a text as hashed sets, computed in bulk with numpy.

A word is a maximal run of bytes that are not ASCII white space; A-Z are read as a-z. A set
holds one 64-bit hash per distinct run of ``words`` consecutive words. A text with fewer words
has its whole word sequence as its only shingle; a text without words has none.
"""

from __future__ import annotations

import re

import numpy as np

PIECE = 1 << 20  # bytes whose words are hashed at a time
_GAP = re.compile(rb"[\t-\r ]")
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
# A-Z as a-z; the zero byte as one that no UTF-8 text holds, so that it counts in a hash
_LETTERS = bytes([255, *range(1, 65), *range(97, 123), *range(91, 256)])
_INSIDE = bytes(b not in b"\t\n\v\f\r " for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(12, n - 1).bit_length()
            up, down = (np.full(size, b % 2**64, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in text order. Long texts are cut between words."""
    data, at, found = text.encode("utf-8", "surrogatepass"), 0, [np.empty(0, dtype=np.uint64)]
    while at < len(data):
        gap = _GAP.search(data, at + PIECE)
        end = gap.start() if gap else len(data)
        found.append(_hashes(data[at:end]))
        at = end
    return np.concatenate(found)


def _hashes(data: bytes) -> np.ndarray:
    inside = np.frombuffer(b"\0" + data.translate(_INSIDE) + b"\0", dtype=bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _POWERS.get(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    letters = np.frombuffer(data.translate(_LETTERS), dtype=np.uint8)
    np.cumsum(np.multiply(letters, up[: len(data)], dtype=np.uint64), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted, distinct values. Sorting takes a small part of the time of ``numpy.unique``, which hashes."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted, distinct shingle hashes of a text."""
    hashes = word_hashes(text) if text else np.empty(0, dtype=np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * _STEP + hashes[k:len(hashes) - width + 1 + k]
    return distinct(mix(total))


def set_fingerprint(features: np.ndarray) -> int:
    """One signed 64-bit number per set; equal sets have equal fingerprints."""
    with np.errstate(over="ignore"):
        total = mix(features + np.uint64(1)).sum(dtype=np.uint64) * _STEP + np.uint64(len(features))
        return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])
