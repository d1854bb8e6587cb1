"""Benchmark decontamination: find the words of documents that lie in passages shared with benchmark items.

Winnowing keeps the smallest k-gram hash of every window of w k-grams. Two texts that share w + k - 1 words in a row
choose the same k-gram there, so a join of the chosen hashes finds every shared passage of that length. Each match is
then extended word by word along its alignment.

Items shorter than a full span are matched whole; their documents' fingerprints are taken for that length too, so the
guarantee holds for them as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.functions.storage import materialise
from facetry.llm.text import Words, blocks, find_words, hash_ngrams, hash_words, mix, ngram_starts, text_column

#: Benchmark fingerprints that may be broadcast (about 50 MB); more of them are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _winnow(words: Words, hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes and keys of the k-grams chosen so that any ``span`` shared words share one."""
    k = (span + 1) // 2
    grams = np.zeros(len(hashes), np.uint64)
    at = ngram_starts(words, k)
    grams[at] = hash_ngrams(hashes, at, k)
    window = ngram_starts(words, span)
    best = window
    for step in range(1, span - k + 1):
        best = np.where(grams[window + step] <= grams[best], window + step, best)
    chosen = np.unique(best)
    return chosen, mix(grams[chosen] + np.uint64(span)).view(np.int64)


def _fingerprint_batches(name: str, spans: list[int], own_length: bool) -> Callable:
    """Rows of key, id, word index and span; with ``own_length`` a row has only the span of its own length (or the full one)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch)):
                words = find_words(block)
                hashes, rows, counts = hash_words(block, words), words.rows(), words.counts()
                for span in spans:
                    chosen, keys = _winnow(words, hashes, span)
                    row = rows[chosen]
                    if own_length:
                        mine = np.minimum(counts[row], spans[-1]) == span
                        chosen, keys, row = chosen[mine], keys[mine], row[mine]
                    yield pa.record_batch({"key": keys, name: batch.column(0).take(pa.array(block.first + row)),
                                           ("item_at" if own_length else "at"): chosen - words.row_starts[row],
                                           "span": np.full(len(keys), span)})
    return run


def _extend_batches(span: int) -> Callable:
    def word_hashes(text: str) -> np.ndarray:
        block = next(blocks(pa.array([text], pa.large_string())))
        return hash_words(block, find_words(block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2)
            for block in blocks(text_column(batch)):
                words = find_words(block)
                counts, hashes = words.counts(), None
                hits, items, spans = np.zeros(block.rows, np.int64), [[] for _ in counts], [[] for _ in counts]
                for k in np.flatnonzero(found.slice(block.first, block.rows).is_valid().to_numpy(zero_copy_only=False)):
                    hashes = hash_words(block, words) if hashes is None else hashes
                    mine = hashes[words.row_starts[k] : words.row_starts[k + 1]]
                    hit = np.zeros(len(mine) + 2, bool)
                    for candidate in found[block.first + int(k)].as_py():
                        item, occurs = word_hashes(candidate["text"]), False
                        for shift in candidate["shifts"]:
                            low = max(shift, 0)
                            # Documents without an id, or with the same one, share their shifts; some lie outside this one.
                            high = max(low, min(shift + len(item), len(mine)))
                            same = np.zeros(max(high - low, 0) + 2, bool)
                            same[1:-1] = mine[low:high] == item[low - shift : high - shift]
                            edges = np.flatnonzero(same[1:] != same[:-1])
                            for a, b in zip(edges[::2], edges[1::2], strict=True):
                                if b - a >= min(span, len(item)):
                                    hit[1 + low + a : 1 + low + b] = True
                                    occurs = True
                        if occurs and candidate["item_id"] not in items[k]:
                            items[k].append(candidate["item_id"])
                    edges = np.flatnonzero(hit[1:] != hit[:-1])
                    hits[k] = hit.sum()
                    spans[k] = [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(block.first, block.rows), "n_words": counts, "n_hit": hits,
                    "item_ids": pa.array(items, pa.list_(found.type.value_type.field("item_id").type)),
                    "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))})
    return run


def find_contamination(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, spans`` for every document.

    A word is hit if it lies in ``span`` consecutive words that an item of ``benchmark`` (``item_id, text``) has too;
    an item of fewer words must occur whole. Words are runs of letters and digits, without regard to the case of A to
    Z. ``item_ids`` are the items found, ``spans`` the first and last word of each stretch of hits. Null and empty
    texts have no words and no hits, in either table; repeated rows give repeated results. Items without an
    id, and other columns, are ignored.
    """
    doc_kind = documents.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text")
    item_prints = materialise(items.mapInArrow(
        _fingerprint_batches("item_id", list(range(1, span + 1)), own_length=True),
        f"key long, item_id {item_kind}, item_at long, span long"), "item-prints")
    # At most `span` different lengths.
    spans = sorted(r[0] for r in item_prints.select("span").distinct().collect())
    size = item_prints.count()
    prints = documents.select("doc_id", "text").mapInArrow(
        _fingerprint_batches("doc_id", spans, own_length=False), f"key long, doc_id {doc_kind}, at long, span long")
    matches = prints.join(F.broadcast(item_prints) if size <= BROADCAST_ROWS else item_prints, "key")
    found = matches.groupBy("doc_id", "item_id").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts")).join(
        items, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "text", "shifts")).alias("found"))
    found = found.withColumnRenamed("doc_id", "found_id")
    return documents.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", "text", "found").mapInArrow(
        _extend_batches(span), f"doc_id {doc_kind}, n_words long, n_hit long, item_ids array<{item_kind}>, "
        "spans array<struct<first: long, last: long>>")
