"""Array operations on whole columns of text, shared by the operators that work inside Arrow batches.

A block is a run of rows whose UTF-8 bytes lie next to each other. Words, their hashes and n-gram hashes are
found for a whole block at once, so the cost per word is a few array operations instead of Python calls. Rows
are never cut: a text longer than the block size is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Letters and digits of ASCII, and every byte of a character outside ASCII.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A fixed random 64-bit value for each byte.
_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


@dataclass
class Block:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch: their bytes and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: byte positions, and for each row the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    row_starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.row_starts)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row_starts) - 1), self.counts())


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The column with nulls as empty texts."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(name)).cast(pa.large_string()), "")


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's rows in blocks of about ``size`` bytes."""
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(block: Block, kind: np.ndarray = ALNUM) -> Words:
    """Maximal runs of bytes of ``kind`` (a table of 256 booleans) inside each row."""
    mask = kind[block.data]
    n = len(mask)
    before = np.zeros(n + 1, bool)
    before[1:] = mask
    before[block.offsets] = False
    starts = np.flatnonzero(mask & ~before[:n])
    after = np.zeros(n + 1, bool)
    after[:n] = mask
    after[block.offsets] = False
    ends = np.flatnonzero(mask & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(kind)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * BLOCK_BYTES:
            _powers[kind] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(block: Block, words: Words, kind: np.ndarray = ALNUM, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands; ``fold`` ignores the case of A to Z."""
    if len(words.starts) == 0:
        return np.zeros(0, np.uint64)
    values = np.where(kind, _VALUES[LOWER] if fold else _VALUES, np.uint64(0))
    terms = values[block.data] * _power("up", _BASE, len(block.data))
    sums = np.add.reduceat(terms, words.starts)
    return mix(sums * _power("down", _INVERSE, len(block.data))[words.starts])


def hash_one(word: str) -> int:
    """The hash that ``hash_words`` gives a single folded word."""
    block = next(blocks(pa.array([word], pa.large_string())))
    return int(hash_words(block, find_words(block))[0])


def ngram_starts(words: Words, n: int) -> np.ndarray:
    """Indexes of the words at which ``n`` words of one row begin."""
    count = words.counts()
    room = np.repeat(words.row_starts[1:], count) - np.arange(len(words.starts))
    return np.flatnonzero(room >= n)


def hash_ngrams(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` words from each index in ``at``."""
    out = np.full(len(at), n, np.uint64)
    for k in range(n):
        out = mix(out * _BASE + hashes[at + k])
    return out


def word_beginnings(block: Block, words: Words, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``sizes``, hashes of the words' first bytes and the words that have as many; 0 is the whole word.

    Each size has hashes of its own.
    """
    if len(words.starts) == 0:
        return
    sums = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum(_VALUES[LOWER][block.data] * _power("up", _BASE, len(block.data)), out=sums[1:])
    back = _power("down", _INVERSE, len(block.data))[words.starts]
    lengths = words.ends - words.starts
    for size in sizes:
        at = np.flatnonzero(lengths >= size) if size else np.arange(len(lengths))
        ends = words.starts[at] + size if size else words.ends
        yield mix((sums[ends] - sums[words.starts[at]]) * back[at] + np.uint64(size)), at
