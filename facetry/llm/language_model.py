"""Stupid-backoff language-model scores of documents, computed with joins.

The model predicts each word of the folded text from the two before it. Words are runs of letters and digits, runs of
signs, and single characters of scripts that put no blanks between words, so every language has words.

An n-gram seen fewer than ``min_count`` times scores as the next shorter one times ``alpha``. Both shorter n-grams
inside an n-gram are seen at least as often as it is, which keeps the tables small:

1. count the n-grams of each order, leaving out those with a rare n-gram inside;
2. give each n-gram that is left its gain, by which its log score exceeds that of falling back to the shorter one;
3. add up the gains of all n-grams of each document. Frequent ones are broadcast, the others joined by a shuffle.

An n-gram is kept as a 64-bit hash of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.functions.storage import materialise
from facetry.llm.text import ALNUM, LOWER, SPACE, Block, Words, blocks, hash_ngrams, hash_words, text_column

ORDER = 3
#: An n-gram with at least this share of the corpus is frequent; there are at most 2^20 such n-grams of each order.
FREQUENT_SHARE = 2.0**-20
#: Bits of the sieve that tells most rare n-grams; others that pass it find no partner in the joins.
SIEVE_BITS = 27
#: N-grams counted in a task before they are handed on.
HELD = 500_000
#: Bytes of text whose n-grams are made at once.
BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
_FOLD = np.where((_BYTES >= 48) & (_BYTES <= 57), 48, LOWER).astype(np.uint8)
_KIND = np.where(SPACE, 0, np.where(ALNUM, 1, 2)).astype(np.uint8)
#: First two bytes of characters that are words by themselves: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
_ALONE = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF0A0, 0xF0B3)):
    _ALONE[_first : _last + 1] = True
#: Stand before the first word of a text, so that it has a context too.
_MARKS = np.arange(1, ORDER, dtype=np.uint64)
_MARK_GRAMS = hash_ngrams(_MARKS, np.arange(ORDER - 1), 1).view(np.int64).tolist()


def _find_words(block: Block) -> Words:
    data, kind = block.data, _KIND[block.data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    alone = np.flatnonzero(_ALONE[data[:-1].astype(np.uint16) << 8 | data[1:]])
    after = alone + np.where(data[alone] >= 0xF0, 4, 3)
    begins[alone] = True
    begins[after[after < len(data)]] = True
    begins[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    starts = np.flatnonzero(begins & (kind > 0))
    return Words(starts, np.append(starts, len(data))[1:], np.searchsorted(starts, block.offsets))


def _row_grams(block: Block, orders: range = range(1, ORDER + 1)) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each word, marks included: its row, its place there, and the n-gram of each of ``orders`` that ends with it."""
    words = _find_words(block)
    hashes = hash_words(Block(block.first, _FOLD[block.data], block.offsets), words, ~SPACE)
    filled = np.flatnonzero(words.counts())
    hashes = np.insert(hashes, np.repeat(words.row_starts[filled], ORDER - 1), np.tile(_MARKS, len(filled)))
    sizes = words.counts()[filled] + ORDER - 1
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = []
    for order in orders:
        ends = np.flatnonzero(place >= order - 1)
        grams.append(np.zeros(len(hashes), np.int64))
        grams[-1][ends] = hash_ngrams(hashes, ends - order + 1, order).view(np.int64)
    return np.repeat(filled, sizes), place, grams


def _passes(sieve: np.ndarray, grams: np.ndarray) -> np.ndarray:
    at = grams & ((1 << SIEVE_BITS) - 1)
    return (sieve[at >> 6] >> (at & 63)) & 1 == 1


def _sieve(grams: DataFrame) -> np.ndarray:
    """A bit for each value of the lowest bits of ``gram``: at most 2^21 numbers, whatever the size of the corpus."""
    at = F.col("gram").bitwiseAND((1 << SIEVE_BITS) - 1)
    found = grams.select(F.shiftright(at, 6).alias("at"), F.expr("shiftleft(1L, cast(gram & 63 as int))").alias("bit")).groupBy(
        "at").agg(F.bit_or("bit").alias("bits")).toArrow()
    sieve = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    sieve[found["at"].to_numpy()] = found["bits"].to_numpy()
    return sieve


def _count_batches(order: int, sieve: np.ndarray | None) -> Callable:
    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        gram, context, shorter, n = map(np.concatenate, zip(*parts, strict=True))
        names, first, at = np.unique(gram, return_index=True, return_inverse=True)
        return names, context[first], shorter[first], np.bincount(at, n, len(names)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for block in blocks(text_column(batch), BLOCK_BYTES):
                _, place, grams = _row_grams(block, range(max(order - 1, 1), order + 1))
                ends = np.flatnonzero(place >= order - 1)
                context = shorter = np.zeros(len(ends), np.int64)
                if order > 1:
                    context, shorter = grams[0][ends - 1], grams[0][ends]
                    often = _passes(sieve, context) & _passes(sieve, shorter)
                    ends, context, shorter = ends[often], context[often], shorter[often]
                parts.append(merged([(grams[-1][ends], context, shorter, np.ones(len(ends), np.int64))]))
                if sum(len(p[0]) for p in parts) > HELD:
                    parts = [merged(parts)]
                    if len(parts[0][0]) > HELD // 2:
                        yield pa.record_batch(dict(zip(("gram", "context", "shorter", "n"), parts.pop(), strict=True)))
        if parts:
            yield pa.record_batch(dict(zip(("gram", "context", "shorter", "n"), merged(parts), strict=True)))
    return run


def gram_gains(documents: DataFrame, alpha: float = 0.4, min_count: int = 3) -> tuple[list[DataFrame], list[np.ndarray]]:
    """For each order a table ``gram, n, log_score, gain`` and the sieve of its n-grams seen ``min_count`` times.

    Scores are base-10 logarithms. Single words are all there; longer n-grams only if seen ``min_count`` times.
    """
    tables: list[DataFrame] = []
    sieves: list[np.ndarray] = []
    for order in range(1, ORDER + 1):
        counts = documents.select("text").mapInArrow(
            _count_batches(order, sieves[-1] if sieves else None), "gram long, context long, shorter long, n long").groupBy(
            "gram").agg(F.sum("n").alias("n"), F.first("context").alias("context"), F.first("shorter").alias("shorter"))
        if order == 1:
            counts = materialise(counts.select("gram", "n"), "word-counts")
            total = counts.where(~F.col("gram").isin(_MARK_GRAMS)).agg(F.sum("n")).first()[0] or 1
            score = F.log10(F.col("n") / F.lit(total))
            tables.append(counts.select("gram", "n", score.alias("log_score"), score.alias("gain")))
        else:
            context = tables[-1].select(F.col("gram").alias("context"), F.col("n").alias("context_n"))
            shorter = tables[-1].select(F.col("gram").alias("shorter"), F.col("log_score").alias("shorter_score"))
            score = F.log10(F.col("n") / F.col("context_n"))
            tables.append(materialise(counts.where(F.col("n") >= min_count).join(context, "context").join(shorter, "shorter").select(
                "gram", "n", score.alias("log_score"),
                (score - float(np.log10(alpha)) - F.col("shorter_score")).alias("gain")), "gram-gains"))
        sieves.append(_sieve(tables[-1].where(F.col("n") >= min_count)))
    return tables, sieves


def _document_batches(sieves: list[np.ndarray], names: np.ndarray, gains: np.ndarray, fallback: float) -> Callable:
    """A row for each document with its words and the gains of frequent n-grams, and one for each other n-gram in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(text_column(batch), BLOCK_BYTES):
                rows, place, grams = _row_grams(block)
                words = np.flatnonzero(place >= ORDER - 1)
                n_words = np.bincount(rows[words], minlength=block.rows)
                sums, rare = n_words * fallback, []
                for order, found in enumerate(grams):
                    at = words[_passes(sieves[order], found[words])] if order else words
                    place_in = np.minimum(np.searchsorted(names, found[at]), max(len(names) - 1, 0))
                    head = names[place_in] == found[at] if len(names) else np.zeros(len(at), bool)
                    sums += np.bincount(rows[at[head]], gains[place_in[head]], block.rows)
                    rare.append((rows[at[~head]], found[at[~head]]))
                row, gram = map(np.concatenate, zip(*rare, strict=True))
                by_row = np.lexsort((gram, row))
                row, gram = row[by_row], gram[by_row]
                new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (gram[1:] != gram[:-1]))[: len(row)])
                owner = np.concatenate([np.arange(block.rows), row[new]])
                none = np.zeros(len(new))
                # Rows without an n-gram get different keys, so that they spread over the tasks; n is 0 there.
                yield pa.record_batch({
                    "doc_id": ids.take(pa.array(block.first + owner)),
                    "gram": np.concatenate([np.arange(block.rows), gram[new]]),
                    "n": np.concatenate([np.zeros(block.rows, np.int64), np.diff(np.append(new, len(row)))]),
                    "n_words": np.concatenate([n_words, none.astype(np.int64)]), "s": np.concatenate([sums, none])})
    return run


def score_documents(documents: DataFrame, alpha: float = 0.4, min_count: int = 3) -> DataFrame:
    """One row per document: ``doc_id, n_words, log_score, mean_log_score, perplexity``.

    ``log_score`` is the base-10 logarithm of the product of the scores of all words; the mean and the
    perplexity are per word. A text without words has ``n_words`` 0, ``log_score`` 0 and no mean or perplexity.
    Rows that share a ``doc_id``, null included, are scored as one document. Other columns are ignored.
    """
    tables, sieves = gram_gains(documents, alpha, min_count)
    scores = reduce(DataFrame.union, [t.select("gram", "n", "gain") for t in tables])
    size = tables[0].agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = F.col("n") >= max(1.0, size * FREQUENT_SHARE)
    head = scores.where(frequent).select("gram", "gain").toArrow().sort_by("gram")
    tail = scores.where(~frequent).select("gram", "gain")
    parts = documents.select("doc_id", "text").mapInArrow(
        _document_batches(sieves, head["gram"].to_numpy(), head["gain"].to_numpy(), (ORDER - 1) * float(np.log10(alpha))),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, gram long, n long, n_words long, s double")
    sums = parts.join(tail, "gram", "left").groupBy("doc_id").agg(
        F.sum("n_words").alias("n"), F.sum(F.col("s") + F.col("n") * F.coalesce("gain", F.lit(0.0))).alias("s"))
    mean = F.col("s") / F.when(F.col("n") > 0, F.col("n"))
    return sums.select("doc_id", F.col("n").alias("n_words"), F.col("s").alias("log_score"),
                       mean.alias("mean_log_score"), F.pow(F.lit(10.0), -mean).alias("perplexity"))
