"""Word hashing of whole texts with numpy, for use inside Arrow tasks.

A word is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return.  Words and word windows get 64-bit
Rabin-Karp hashes: prefix sums of byte (or word) codes times powers of an odd
base, so every window of a text costs one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            powers = []
            for base in (_BASE, pow(_BASE, -1, 2**64)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                powers.append(np.cumprod(steps))
            cls.up, cls.down = powers
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _windows(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair; equal runs give equal hashes."""
    up, down = _Powers.get(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield texts[start:]


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and offsets: text i has words offsets[i]:offsets[i + 1].

    ``lower`` maps A-Z to a-z first.  Texts are taken in chunks of about one
    megabyte, so memory beyond the result does not depend on their number.
    """
    hashes, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for part in _chunks(texts):
        joined = b"\n".join(part)
        data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = ~_SPACE[data]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        hashes.append(_windows(_BYTE_CODES[data], starts, ends))
        text_ends = np.cumsum([len(t) + 1 for t in part])
        counts.append(np.diff(np.searchsorted(starts, text_ends), prepend=0))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def window_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window of ``width`` words that lies within one text."""
    last = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(words)) + width <= last)
    out, step = np.empty(len(starts), dtype=np.uint64), CHUNK_BYTES
    for i in range(0, len(starts), step):
        own = starts[i:i + step]
        low = own[0]
        out[i:i + step] = _windows(words[low:own[-1] + width], own - low, own - low + width)
    return starts, out


def text_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """A binary Arrow column as a list, with nulls as empty texts."""
    return [x or b"" for x in column.to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work whose memory is many times that of the texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Index of the first element of every run of equal values."""
    if not len(sorted_values):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate(([True], sorted_values[1:] != sorted_values[:-1])))


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values without the leading bytes that none of them needs."""
    if not len(values):
        return b""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    return np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes, count: int) -> np.ndarray:
    """The values that ``pack`` was given."""
    out = np.zeros((count, 8), dtype=np.uint8)
    if count:
        out[:, :len(data) // count] = np.frombuffer(data, dtype=np.uint8).reshape(count, -1)
    return out.reshape(-1).view("<u8")
