"""Passages of a text that repeat themselves over and over, found whatever the length of the repeated part.

A run is a stretch of consecutive words that a shift by its period maps onto itself and that no neighbouring word
extends. Two places of a text whose suffixes share l words, and that are d <= l words apart, begin such a stretch of
d + l words. All of them are found like the edges of a minimum spanning tree:

1. sort the suffixes, and find how many words each shares with the next one;
2. go through these numbers from the largest to the smallest, uniting the classes of the two suffixes. A class keeps
   its places in order, and the smaller class is put into the larger one;
3. places that become neighbours in a class, and are close enough for the words they share, begin a run unless the
   words before them are equal too. No place between them shares as many words, so their distance is the smallest period.

A word sequence inside a run occurs again one period later. Words outside such sequences can't lie in a run, so the
suffixes of ordinary prose are never sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from facetry.llm.text import SPACE, Block, Words, blocks, find_words, hash_ngrams, hash_words, ngram_starts, text_column

BLOCK_BYTES = 4 << 20
_NOT_SPACE = ~SPACE


def _gram_size(min_repeats: int, min_words: int) -> int:
    """The longest word sequence, of up to four, that occurs twice wherever it begins in any run."""
    return max(n for n in (1, 2, 3, 4) if n == 1 or all(
        max(min_words, min_repeats * q) - n + 1 >= 2 * q for q in range(1, min_words + 4)))


def _repeating_words(block: Block, words: Words, min_repeats: int, min_words: int) -> np.ndarray:
    """Indexes of the words that may lie in runs: stretches in which every short word sequence occurs twice in its row."""
    n = _gram_size(min_repeats, min_words)
    at = ngram_starts(words, n)
    grams = hash_ngrams(hash_words(block, words, _NOT_SPACE, fold=False), at, n) + words.rows()[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    size = 1 << (8 * len(at)).bit_length()
    slots = (grams & np.uint64(size - 1)).astype(np.int64)
    often = np.zeros(len(words.starts) + n + 1, np.int8)
    often[at] = np.bincount(slots, minlength=size)[slots] > 1
    change = np.diff(often, prepend=0)
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    long = last - first >= min_words - n + 1
    within = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(within, first[long], 1)
    np.add.at(within, last[long] + n - 1, -1)
    return np.flatnonzero(np.cumsum(within)[:-1])


def _sorted_suffixes(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes of ``names``, and how many elements each shares with the next; the last name is unique."""
    ranks = [np.unique(names, return_inverse=True)[1]]
    while ranks[-1].max() < len(names) - 1:
        step = 1 << (len(ranks) - 1)
        after = np.zeros(len(names), np.int64)
        after[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (len(names) + 1) + after, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    shared = np.zeros(len(order) - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        shared[ranks[level][order[:-1] + shared] == ranks[level][order[1:] + shared]] += 1 << level
    return order, shared


def _close_neighbours(order: np.ndarray, shared: np.ndarray, min_repeats: int, min_words: int) -> list[tuple[int, int, int]]:
    """``(place, next place, words shared)`` for neighbours in a class that are near enough to begin a long run."""
    least = max(min_words - min_words // min_repeats, min_repeats - 1)
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    above, members = list(range(len(order))), [[place] for place in order.tolist()]

    def find(k: int) -> int:
        while above[k] != k:
            above[k] = k = above[above[k]]
        return k

    found = []
    for k, n in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        a, b = find(k), find(k + 1)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        above[b], large, small, members[b] = a, members[a], members[b], []
        for place in small:
            insort(large, place)
        new = set(small)
        for place in small:
            at = bisect_left(large, place)
            for x, y in zip(large[max(at - 1, 0) : at + 1], large[max(at, 1) : at + 2], strict=False):
                if (y - x) * (min_repeats - 1) <= n and y - x + n >= min_words and not (x in new and y in new):
                    found.append((x, y, n))
    return found


def find_runs(block: Block, words: Words, min_repeats: int, min_words: int) -> np.ndarray:
    """First word in the block, length and period of every run, as three rows of an array, by first word and period."""
    at = _repeating_words(block, words, min_repeats, min_words)
    if len(at) == 0:
        return np.zeros((3, 0), np.int64)
    data = block.data.tobytes()
    texts = pa.array([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)], pa.binary())
    names = texts.dictionary_encode().indices.to_numpy().astype(np.int64)
    names += words.rows()[at] * (len(at) + 1)  # rows have no words in common
    # A name of its own stands after each stretch, so that no shared words reach beyond it.
    ends = np.append(np.flatnonzero(np.diff(at) > 1) + 1, len(at))
    names = np.insert(names, ends, -1 - np.arange(len(ends)))
    place = np.insert(at, ends, -1)
    found = np.array(_close_neighbours(*_sorted_suffixes(names), min_repeats, min_words), np.int64).reshape(-1, 3)
    x, y, shared = found[(found[:, 0] == 0) | (names[found[:, 0] - 1] != names[found[:, 1] - 1])].T
    runs = np.array([place[x], y - x + shared, y - x])
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapse(block: Block, words: Words, runs: np.ndarray) -> pa.Array:
    """The rows' words joined by blanks, with only the first period of each run."""
    inside = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(inside, runs[0] + runs[2], 1)
    np.add.at(inside, runs[0] + runs[1], -1)
    kept = np.cumsum(inside)[:-1] == 0
    sizes = np.where(kept, words.ends - words.starts + 1, 0)  # with the blank after it
    filled = words.counts() > 0
    # The last word that stays in a row has no blank after it.
    last = np.maximum.accumulate(np.where(kept, np.arange(len(kept)), 0))[words.row_starts[1:][filled] - 1]
    sizes[last] -= 1
    ends = np.cumsum(sizes)
    data = np.full(int(sizes.sum()), 32, np.uint8)
    lengths = np.where(kept, words.ends - words.starts, 0)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    data[np.repeat(ends - sizes, lengths) + within] = block.data[np.repeat(words.starts, lengths) + within]
    offsets = np.append(0, ends)[words.row_starts].astype(np.int32)
    return pa.StringArray.from_buffers(block.rows, pa.py_buffer(offsets), pa.py_buffer(data))


def _run_batches(min_repeats: int, min_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch), BLOCK_BYTES):
                words = find_words(block, _NOT_SPACE)
                runs = find_runs(block, words, min_repeats, min_words)
                rows = np.searchsorted(words.row_starts, runs[0], side="right") - 1
                fields = pa.StructArray.from_arrays([runs[0] - words.row_starts[rows], runs[1], runs[2]], ["start", "length", "period"])
                offsets = np.searchsorted(rows, np.arange(block.rows + 1)).astype(np.int32)
                yield pa.record_batch({"doc_id": batch.column(0).slice(block.first, block.rows),
                                       "runs": pa.ListArray.from_arrays(offsets, fields), "text": _collapse(block, words, runs)})
    return run


def collapse_repetitions(documents: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """``doc_id, runs, text`` for every row: all runs in the whole text, and the text without their repetitions.

    ``runs`` holds ``start`` (a word number from 0), ``length`` and ``period`` in words, by start and period, for every run
    of at least ``min_repeats`` (2 or more) periods and ``min_words`` words. Words are what white space of ASCII parts. In
    ``text`` they are joined by single blanks, and those after the first period of a run are left out. A text without
    words, null included, has no runs and an empty text. Repeated rows and null ids stay; other columns are ignored.
    """
    if min_repeats < 2 or min_words < 1:
        raise ValueError("a run has at least two periods and one word")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _run_batches(min_repeats, min_words), f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, text string")
