"""Words and their hashes for whole Arrow batches of texts at a time.

Texts are read as UTF-8 bytes.  A `Block` holds some whole texts of a batch side by side, so that
numpy finds and hashes all their words in a few passes; no word ever spans two texts.  Hashes have
64 bits and do not depend on the partitioning, the task or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
"""Texts are taken together up to this many bytes; a longer text is a block of its own."""

_GROW = np.uint64(0x9E3779B97F4A7C15)
_SHRINK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SPACED = np.ones(256, bool)
"""Bytes of words that end at white space: all but space and 0x09 to 0x0D."""
SPACED[[0x20, *range(0x09, 0x0E)]] = False

ALPHANUMERIC = np.zeros(256, bool)
"""Bytes of words made of digits, letters and everything beyond ASCII."""
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_powers: dict[str, np.ndarray] = {"grow": np.ones(1, np.uint64), "shrink": np.ones(1, np.uint64)}


def powers(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    have = _powers[kind]
    if len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), _GROW if kind == "grow" else _SHRINK, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[kind] = have
    return have[:n]


class Block:
    """Some texts of a batch: `data` their bytes, text k at bounds[k]:bounds[k+1], rows first:last."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first, self.last = data, bounds, first, first + len(bounds) - 1

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and for each text the number of its first word (one more entry at the end)."""
        word = inside[self.data]
        flips = np.zeros(len(word) + 1, bool)
        if len(word):
            flips[0], flips[-1] = word[0], word[-1]
            np.not_equal(word[1:], word[:-1], out=flips[1:-1])
        cut = np.unique(self.bounds[1:-1])
        cut = cut[(cut > 0) & (cut < len(word))]
        cut = cut[word[cut] & word[cut - 1]]
        edges = np.flatnonzero(flips)
        if len(cut):
            edges = np.sort(np.concatenate([edges, cut, cut]))
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        """A 64-bit hash of each byte range; A-Z count as a-z if `lower`."""
        n = len(self.data)
        table = _BYTE[_LOWER] if lower else _BYTE
        run = np.zeros(n + 1, np.uint64)
        np.multiply(table[self.data], powers("grow", n), out=run[1:])
        np.cumsum(run, out=run)
        return mix((run[ends] - run[starts]) * powers("shrink", n + 1)[starts])

    def rolling(self, length: int, spread: bool = True) -> np.ndarray:
        """The hash of every run of `length` bytes; without `spread` its low bits say less."""
        n = len(self.data)
        run = np.zeros(n + 1, np.uint64)
        np.multiply(_BYTE[self.data], powers("grow", n), out=run[1:])
        np.cumsum(run, out=run)
        found = (run[length:] - run[:-length]) * powers("shrink", n + 1)[:n + 1 - length]
        return mix(found) if spread else found


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a binary column into blocks of whole texts; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.binary()) if column.type != pa.binary() else column
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32, n + 1, column.offset * 4).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Block(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first)
        first = last


def windows(h: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words inside one text, and for each text the number of its first run."""
    counts = np.diff(first)
    runs = np.maximum(counts - n + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    if len(h) < n:
        return np.zeros(0, np.uint64), bounds
    whole = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        whole += h[k:len(h) - n + 1 + k] * powers("grow", n + 1)[k + 1]
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    return mix(whole[at]), bounds
