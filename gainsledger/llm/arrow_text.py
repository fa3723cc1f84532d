"""Whole-batch text arithmetic: words and their hashes from Arrow string arrays.

An Arrow string array keeps its texts end to end in one buffer. The functions
here work on that buffer with numpy, so that a task handles millions of words
without a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone.
BLOCK_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([32, *range(9, 14)])


def byte_codes(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """A 64-bit code for each byte value, 0 for separators; ASCII letters of either case share one when folded."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def powers(direction: str, n: int) -> np.ndarray:
    """The first n powers of the hash multiplier ("up") or of its inverse ("down"), modulo 2**64."""
    if len(_powers[direction]) < n:
        steps = np.full(n + n // 4, _MULTIPLIER if direction == "up" else _INVERSE)
        steps[0] = 1
        _powers[direction] = np.multiply.accumulate(steps)
    return _powers[direction][:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and their n + 1 offsets; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """utf8() of consecutive slices of about `size` bytes; none for an empty array."""
    data, offsets = utf8(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words(NamedTuple):
    """Words in order: 64-bit hash, the text each is in, its bytes from start to end; and running sums for hashes."""

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> Words:
    """The maximal runs of bytes whose code is not 0; none crosses a text's end."""
    coded = codes[data]
    inside = coded != 0
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(coded * powers("up", len(data)), out=sums[1:])
    return Words(_hashes(sums, starts, ends), np.searchsorted(offsets, starts, "right") - 1, starts, ends, sums)


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers("down", len(sums))[starts])


def beginnings(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first `length` bytes of the longer words, and the text each is in."""
    longer = np.flatnonzero(found.ends - found.starts > length)
    starts = found.starts[longer]
    return mix(_hashes(found.sums, starts, starts + length)), found.texts[longer]


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words of one text, and the index of each one's first word."""
    count = max(0, len(found.hashes) - n + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(n):
        hashes = mix(hashes * _MULTIPLIER + found.hashes[k : k + count])
    first = np.flatnonzero(found.texts[:count] == found.texts[n - 1 : n - 1 + count])
    return hashes[first], first


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-byte array within each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
