"""Vectorised views of a batch of texts: words, hashes and counts over one shared byte buffer.

A batch of texts arrives from Spark as an Arrow string column, whose bytes lie
end to end in one buffer.  Words, lines and windows are found by NumPy on that
buffer, so no Python object is made per word.  Batches are cut into pieces of a
few megabytes; a longer text is a piece of its own, and takes memory of a few
times its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
# Longer byte ranges are hashed one by one.
LONG_RANGE = 256
# The first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in any of the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words between ASCII white space, and words of ASCII letters, digits and anything beyond ASCII.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can index a table."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class TextBatch:
    """Texts as one byte buffer; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.rows = data, offsets, len(offsets) - 1

    def lowered(self) -> TextBatch:
        """The same texts with A-Z in lower case."""
        return TextBatch(LOWER_ASCII[self.data], self.offsets)

    def take(self, rows: np.ndarray) -> TextBatch:
        lengths = (self.offsets[1:] - self.offsets[:-1])[rows]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        parts = [self.data[self.offsets[r]:self.offsets[r + 1]] for r in rows]
        return TextBatch(np.concatenate(parts) if parts else self.data[:0], offsets)

    def runs(self, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each run of bytes of a class, and each text's first run (one more entry than texts)."""
        inside = in_word[self.data]
        n = len(inside)
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        before = np.zeros(n, bool)
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.zeros(n, bool)
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        return per_range(flags, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal ranges have equal hashes anywhere."""
        lengths = ends - starts
        found = mix(lengths.astype(np.uint64) + np.uint64(_BASE))
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        open_ = np.flatnonzero((lengths > 0) & (lengths <= LONG_RANGE))
        at, left = starts[open_], lengths[open_]
        while len(open_):
            found[open_] = mix(found[open_] ^ (eights[at] & _FIRST_BYTES[np.minimum(left, 8)])) * _MIX
            more = left > 8
            open_, at, left = open_[more], at[more] + 8, left[more] - 8
        for k in np.flatnonzero(lengths > LONG_RANGE).tolist():
            found[k] = int.from_bytes(blake2b(self.data[starts[k]:ends[k]], digest_size=8).digest())
        return found


def per_range(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values between consecutive bounds; empty ranges give 0."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive entries, one for each start (also those that cross texts)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """For each window start, whether the window lies in one text; ``first`` as from ``runs``."""
    n = max(int(first[-1]) - size + 1, 0)
    change = np.zeros(int(first[-1]) + 1, np.int32)
    room = first[1:] - first[:-1] >= size
    np.add.at(change, first[:-1][room], 1)
    np.add.at(change, first[1:][room] - size + 1, -1)
    return np.cumsum(change[:n]) > 0


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` entries lie in a window of ``size`` that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def pieces(column: pa.Array, most_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, TextBatch]]:
    """Cut a string column into row ranges of at most ``most_bytes`` (a longer text stands alone).

    Yields first row, row after the last, and their texts.  NULL counts as an
    empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("")
    _, where, raw = column.buffers()
    offsets = np.frombuffer(where, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1, row + 1)
        yield row, stop, TextBatch(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop
