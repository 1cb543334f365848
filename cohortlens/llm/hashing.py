"""Words and word shingles of whole Arrow batches as 64-bit hashes.

Everything works on the UTF-8 bytes of a string column at once, so a task spends its time in
numpy and not in a loop over words. Two different words or shingles get the same hash with a
probability of 2**-64, so sets of hashes stand for sets of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
#: Byte classes: bytes of class 0 separate words, and a word holds bytes of one class only.
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0
MARKS = WORDS.copy()
MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits; different values stay different."""
    x = x + _MIX[0]
    x ^= x >> np.uint64(30)
    x *= _MIX[1]
    x ^= x >> np.uint64(27)
    x *= _MIX[2]
    x ^= x >> np.uint64(31)
    return x


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, and where each begins (one more entry for the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of consecutive rows: byte ranges in ``data``, hashes, and each row's first word."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = ends - starts
    hashes = mix(length.astype(np.uint64) ^ (eight[starts] & _KEEP[np.minimum(length, 8)]))
    done, rest = 8, np.flatnonzero(length > 8)
    while len(rest):
        left = np.minimum(length[rest] - done, 8)
        hashes[rest] = mix(hashes[rest] ^ (eight[starts[rest] + done] & _KEEP[left]))
        done += 8
        rest = rest[length[rest] > done]
    return hashes


def split_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS) -> Words:
    """Lower-case A-Z and cut every row at spaces, tabs and line breaks; with ``MARKS``, also around punctuation."""
    data = LOWER[data]
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = classes[data]
    here = kind[1:-1]
    begins, stops = (here > 0) & (here != kind[:-2]), (here > 0) & (here != kind[2:])
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= here[edges] > 0
    stops[edges - 1] |= here[edges - 1] > 0
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, word_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def pieces(batch: pa.RecordBatch, text: str = "text", size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole rows with about ``size`` bytes of text each, so that memory follows the piece, not the batch."""
    data, offsets = column_bytes(batch.column(text))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, batch.num_rows)
        yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive entries."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width, np.uint64)
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for j in range(width):
            factor = np.uint64(int(factor) * int(_MIX[1]) % (1 << 64))
            total += hashes[j : j + n] * factor
    return mix(total)


def shingle_sets(words: Words, width: int = 5) -> list[np.ndarray]:
    """Each row's distinct shingles, ascending; a row with fewer words has its whole sequence as one."""
    every, sets = windows(words.hashes, width), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(distinct(every[a : b - width + 1]))
        else:
            sets.append(windows(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets
