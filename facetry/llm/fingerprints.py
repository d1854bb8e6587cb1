"""SimHash fingerprints of texts: 64 bits that differ little where the word sequences differ little."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from facetry.llm.text import LOWER, SPACE, Block, blocks, find_words, text_column

SEED = 42
_AT_ONCE = 200_000


def _shingle_hashes(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of a block and, for each row, how many it has.

    A shingle is ``size`` lower-cased words joined by blanks; a row of fewer words is one shingle.
    """
    words = find_words(block, ~SPACE)
    lengths = words.ends - words.starts
    joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    kept = np.flatnonzero(~SPACE[block.data])
    joined[np.arange(len(kept)) + np.repeat(np.arange(len(lengths)), lengths)] = LOWER[block.data[kept]]
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    in_row = words.counts()
    shingles = np.where(in_row > 0, np.maximum(in_row - size + 1, 1), 0)
    first = np.repeat(words.row_starts[:-1] - np.cumsum(shingles) + shingles, shingles) + np.arange(shingles.sum())
    last = first + np.minimum(np.repeat(in_row, shingles), size) - 1
    text = joined.tobytes()
    hashes = (xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True))
    return np.fromiter(hashes, np.uint64, len(first)), shingles


def simhash_block(block: Block, size: int) -> np.ndarray:
    """A fingerprint per row: each bit is set if it is set in over half of the row's shingle hashes."""
    hashes, shingles = _shingle_hashes(block, size)
    rows = np.repeat(np.arange(block.rows), shingles)
    ones = np.zeros((block.rows, 64), np.int64)
    for k in range(0, len(hashes), _AT_ONCE):
        bits = np.unpackbits(hashes[k : k + _AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        part = rows[k : k + _AT_ONCE]
        begins = np.flatnonzero(np.diff(part, prepend=-1))
        ones[part[begins]] += np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _fingerprint_batches(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch)):
                yield pa.record_batch({"doc_id": batch.column(0).slice(block.first, block.rows),
                                       "fingerprint": simhash_block(block, size).view(np.int64)})
    return run


def fingerprint_documents(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long); a text without words has fingerprint 0."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _fingerprint_batches(shingle_words), f"doc_id {kind}, fingerprint long")
