"""Whole texts as NumPy arrays: words, word hashes and counts of many documents at once.

Arrow already stores a batch of texts as one byte buffer with offsets. The functions here
work on slices of that buffer of bounded size, so memory does not follow batch size.
Words are runs of bytes other than space and the ASCII control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class TextSlice:
    """Documents ``first`` to ``first + len(ends) - 1`` of a batch: their bytes, and where
    each document starts and ends in them."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a column of texts into slices of about ``slice_bytes``; one longer text is a
    slice of its own. Missing texts are empty."""
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + slice_bytes, "right")) - 1)
        to = min(to, len(texts))
        part = bounds[at : to + 1] - bounds[at]
        yield TextSlice(at, raw[bounds[at] : bounds[to]], part[:-1], part[1:])
        at = to


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        return np.cumprod(up), np.cumprod(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def words_of(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, doc)`` of every word of the slice, in order of position."""
    if not len(part.data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    solid = ~WHITE[part.data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = part.starts[part.starts < len(part.data)]
    begins[edges] = solid[edges]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    last = part.ends[part.ends > 0] - 1
    stops[last] = solid[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(part.ends, starts, "right")


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``: the difference of two running polynomial
    sums, shifted to the span's start, so equal spans hash alike wherever they stand."""
    size = 1 << max(20, (len(codes) - 1).bit_length())
    up, down = _powers(size)
    with np.errstate(over="ignore"):
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    return hash_spans(_BYTE_CODES[data], starts, ends)
