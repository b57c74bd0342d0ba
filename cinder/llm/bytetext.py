"""Words of whole Arrow text columns as NumPy arrays of 64-bit hashes.

Texts stay UTF-8 bytes. A word is a run of accepted bytes and never spans two
texts. Its hash is a polynomial over random values of neighbouring bytes, so
equal words get equal hashes on every machine, whatever the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in pieces of about this many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# A value for each pair of neighbouring bytes, and one for a last byte. With single bytes alone, long words of two
# letters in mirrored order would cancel out to the same hash.
_PAIRS = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, (256, 256), dtype=np.uint64)
_LAST = np.random.Generator(np.random.PCG64(20240301)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans that is true within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Everything but ASCII white space, and ASCII letters and digits with everything beyond ASCII.
NOT_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))
LETTERS_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        size = max(size, PIECE_BYTES)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Texts:
    """Consecutive rows of a text column: their bytes, and where each row starts (one more entry than rows)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows of about ``limit`` bytes; a null reads as empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


@dataclass
class Words:
    """Words in order: hashes, first byte and end byte of each, and where each text's words start."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, the same wherever the span lies.

    Starts and ends must both be in order. Spans are taken a piece of ``data``
    at a time, so that long texts need little room beyond the result.
    """
    found = np.empty(len(starts), np.uint64)
    row = 0
    while row < len(starts):
        low = starts[row]
        stop = max(row + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        part = data[low:ends[stop - 1]]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part), np.uint64)
        np.cumsum(_PAIRS[part[:-1], part[1:]] * up[:len(part) - 1], out=sums[1:])
        first, last = starts[row:stop] - low, ends[row:stop] - low - 1
        ended = sums + _LAST[part] * up[:len(part)]
        found[row:stop] = (ended[last] - sums[first]) * down[first]
        row = stop
    return mix(found)


def words(texts: Texts, accepted: np.ndarray = NOT_SPACE) -> Words:
    """The words of ``texts``, lower-casing A to Z only."""
    inside = accepted[texts.data]
    size = len(inside)
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts.offsets), np.int64))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    borders = texts.offsets[(texts.offsets > 0) & (texts.offsets < size)]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_hashes(LOWER[texts.data], starts, ends), starts, ends, np.searchsorted(starts, texts.offsets))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive entries (none if there are fewer)."""
    count = len(hashes) - length + 1
    if count <= 0:
        return hashes[:0]
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = mix(out * _BASE + hashes[k:k + count])
    return out


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct runs of ``length`` words; a shorter text has its whole sequence as the only one."""
    if not len(hashes):
        return hashes
    return np.unique(runs(hashes, min(length, len(hashes))) + np.uint64(min(length, len(hashes))))
