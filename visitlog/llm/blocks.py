"""Vectorised word and window hashing over blocks of whole texts.

The text operators see documents as Arrow batches. A batch is cut into blocks
of a few megabytes (a longer text is a block of its own), and each step works
on the UTF-8 bytes of a whole block at once, so a task's memory follows the
block size and its longest text, not the table.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Equal words have equal 64-bit hashes on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, and one less is a multiple of four at most


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte, for hashing runs of bytes."""
    return _BYTE_CODE[data]


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z folded to a-z."""
    return _LOWER[data]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64; tables are shared between blocks of similar size."""
    return _powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``codes[start:end]``, from one running sum."""
    n = len(codes)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(_BASE, n + 1)[:n], out=total[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    return mix((total[ends] - total[starts]) * _power_table(inverse, n + 1)[starts])


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive codes."""
    count = max(0, len(codes) - width + 1)
    starts = np.arange(count)
    return run_hashes(codes, starts, starts + width)


@dataclass
class Block:
    """Some whole texts: their rows, joined bytes and where each text begins."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of about ``limit`` bytes of text; null texts count as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        texts = texts.cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
            yield Block(batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
            first = last


@dataclass
class Words:
    """The words of a block: byte positions, hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(block: Block, lower: bool = False) -> Words:
    """Find and hash all words of a block; ``lower`` folds A-Z to a-z first."""
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = _BYTE_CODE[_LOWER[data]] if lower else _BYTE_CODE[data]
    return Words(starts, ends, run_hashes(codes, starts, ends), np.searchsorted(starts, offsets))


def positions_within(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items grouped by ``offsets``: the group of each item and its place in the group."""
    sizes = np.diff(offsets)
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(offsets[-1]) - offsets[group]


def inside_windows(offsets: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows of ``width`` items that lie within one group."""
    group, place = positions_within(offsets)
    return np.flatnonzero(place + width <= np.diff(offsets)[group])
