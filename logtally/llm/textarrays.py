"""Words, lines and hashes of Arrow text columns as numpy arrays.

Texts are handled a few at a time as one flat byte array, so the cost per word is
a handful of vectorised steps and memory stays near ten times ``SLICE_BYTES``, or
near ten times the longest text where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.Generator(np.random.PCG64(20))
BYTE_CODES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


class Texts(NamedTuple):
    """Consecutive texts: ``data`` holds their bytes, text ``i`` spans ``offsets[i:i + 2]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Spans(NamedTuple):
    """Byte spans (words or lines) and the index of the text that each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts; a null counts as an empty text.

    Arrow keeps freed memory for later use, in every worker of a machine; what earlier batches
    took goes back to the system here.
    """
    pa.default_memory_pool().release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def spans(texts: Texts, inside: np.ndarray) -> Spans:
    """Maximal runs of the bytes marked in ``inside``, cut where a text ends."""
    if not len(inside):
        return Spans(*(np.zeros(0, np.int64),) * 3)
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return Spans(starts, ends, np.searchsorted(texts.offsets, starts, "right") - 1)


def words(texts: Texts) -> Spans:
    """Maximal runs of bytes other than ASCII white space."""
    return spans(texts, ~SPACES[texts.data])


def lines(texts: Texts) -> Spans:
    """Non-empty stretches between line feeds."""
    return spans(texts, texts.data != 10)


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def prefix_hashes(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running polynomial hash modulo 2**64; ``span_hashes`` reads any stretch from it."""
    room = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers(int(BASE), room)[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each stretch of bytes, the same wherever the stretch stands."""
    room = max(SLICE_BYTES, 1 << int(len(prefix) - 1).bit_length())
    return mix((prefix[ends] - prefix[starts]) * _powers(int(BASE_INVERSE), room)[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(word_hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words inside one text, and the index of its first word."""
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(text[:count] == text[size - 1 :])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * BASE + word_hashes[at + k]
    return mix(out), at
