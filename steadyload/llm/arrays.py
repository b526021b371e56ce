"""Words and shingles of many texts as numpy arrays, without a Python loop per word.

Texts arrive as an Arrow column and are worked through in blocks of about a
megabyte, so memory follows the block and not the partition. One text longer
than a block is a block of its own: texts are never cut.

A word's hash is a polynomial over its bytes modulo 2**64. All words of a
block come from one running sum: the part between a word's two ends, divided
by the power at its start (the base is odd, so it has an inverse).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def fold_case() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


class Block(NamedTuple):
    """Consecutive texts: the first one's row number, all bytes, and where each text starts."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Hash, start and end byte of each word; ``first[i]`` is the first word of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in UTF-8, block by block; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the 0, 1, 2, ... modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def running_hash(data: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Sums whose differences, times :func:`unshift` at the start, hash any stretch of bytes."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))
    values = values if table is None else values[table]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def unshift(count: int) -> np.ndarray:
    return powers(pow(BASE, -1, 1 << 64), count)


def split_words(block: Block, table: np.ndarray | None = None, separators: np.ndarray | None = None) -> Words:
    """Words of every text; ``table`` maps bytes before hashing, ``separators`` marks bytes between words."""
    if separators is None:
        separators = np.isin(np.arange(256), WHITESPACE)
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], closes[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    sums = running_hash(data, table)
    hashes = mix((sums[ends] - sums[starts]) * unshift(len(data))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def word_hashes(words: list[str]) -> np.ndarray:
    """The hashes :func:`split_words` gives these words, each one word without separators."""
    if not words:
        return np.zeros(0, np.uint64)
    block = next(text_blocks(pa.array(words), 1 << 40))
    return split_words(block, separators=np.zeros(256, bool)).hashes


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs start.

    A text with fewer words, but at least one, gives its whole sequence as one run.
    """
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    step = np.uint64(STEP)
    length = max(len(hashes) - size + 1, 0)
    runs = np.zeros(length, np.uint64)
    for j in range(size):
        runs = runs * step + hashes[j : j + length]
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(length) + size <= first[1:][text[:length]]
    short = np.flatnonzero((counts > 0) & (counts < size))
    brief = counts[short].astype(np.uint64)
    for j in range(size - 1):
        more = j < counts[short]
        brief[more] = brief[more] * step + hashes[first[:-1][short[more]] + j]
    found = np.concatenate([runs[whole], brief])
    owner = np.concatenate([text[:length][whole], short])
    if len(short):
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return mix(found), np.searchsorted(owner, np.arange(len(counts) + 1))


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's stretch, where texts start at ``first``."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]
