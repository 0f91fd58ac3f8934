"""Texts as flat byte arrays, with hashes of many words, lines or shingles at once.

Arrow keeps the texts of a batch in one buffer of UTF-8 bytes. These helpers cut that buffer
into blocks of whole texts, find the runs of bytes between separators, and hash all runs of a
block with a handful of numpy operations. Separators and ASCII letters are single bytes that
never occur inside a longer UTF-8 sequence, so working on bytes gives the same words as working
on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
WHITE = b" \t\n\x0b\x0c\r"

_RANDOM = np.random.default_rng(20250301)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


IS_WHITE = byte_set(WHITE)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTables:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    size = 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            self.size = max(n, BLOCK_BYTES + 1)
            self.up, self.down = _powers(_BASE, self.size), _powers(_BASE_INVERSE, self.size)
        return self.up, self.down


_TABLES = _PowerTables()


@dataclass
class Block:
    """Whole texts in one array: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES,
                most_texts: int = 1 << 13) -> Iterator[Block]:
    """Cut a string column into blocks of about ``block_bytes`` and at most ``most_texts`` texts.

    Nulls read as empty texts. A text longer than a block makes a block of its own, so no text is ever cut.
    """
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + most_texts, n)
        yield Block(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def runs(block: Block, is_separator: np.ndarray = IS_WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of bytes that are not separators."""
    inside = np.zeros(len(block.data) + 2, dtype=np.int8)
    inside[1:-1] = ~is_separator[block.data]
    edges = np.diff(inside)
    # A run also ends where its text ends, even if the next text begins without a separator.
    borders = block.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(block.data))]
    borders = np.unique(borders[(inside[borders] == 1) & (inside[borders + 1] == 1)])
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if len(borders):
        starts, ends = np.sort(np.r_[starts, borders]), np.sort(np.r_[ends, borders])
    owner = np.searchsorted(block.offsets, starts, side="right") - 1
    return starts, ends, owner


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xCA9B0C7EBA1DA115)
    values ^= values >> np.uint64(32)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold_case: bool = True) -> np.ndarray:
    """64-bit hash of each span ``data[start:end]``; ``fold_case`` treats A-Z as a-z."""
    up, down = _TABLES.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = (_LOWER_VALUES if fold_case else _BYTE_VALUES)[data]
    values *= up[:len(data)]
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of one text, and the text each belongs to.

    A text with fewer words, but at least one, gives its whole sequence as one shingle.
    """
    n = len(words)
    if n == 0:
        return words, owner
    factors = _powers(_BASE ^ 0xA5A5A5A5A5A5A5A4, width + 1)
    hashes = np.zeros(max(n - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        hashes += words[k:n - width + 1 + k] * factors[k] if len(hashes) else hashes
    whole = owner[:len(hashes)] == owner[width - 1:] if len(hashes) else np.zeros(0, bool)
    hashes, owners = mix(hashes[whole]), owner[:len(hashes)][whole]
    # Texts of fewer words than a shingle: fold the whole sequence, marked by its length.
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    length = np.diff(np.r_[first, n])
    for short in range(1, width):
        at = first[length == short]
        if len(at):
            value = np.full(len(at), short, dtype=np.uint64)
            for k in range(short):
                value += words[at + k] * factors[k]
            hashes, owners = np.r_[hashes, mix(value)], np.r_[owners, owner[at]]
    return hashes, owners
