"""Toxicity of documents, judged on text whose disguised words have been restored.

A character model is counted over the whole corpus and used to restore words written to evade filters. The words of
labelled documents, restored ones included, then show which words and word beginnings are found in toxic documents;
beginnings also cover forms of a word that no labelled document has. A document scores as its most telling word, less so
the likelier as many such words are to stand in a clean document of its length by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.disguised_words import SYMBOL, SYMBOLS, Restorer, suspicious_pieces
from facetry.functions.storage import materialise
from facetry.llm.text import (
    ALNUM, Block, blocks, find_words, hash_ngrams, hash_words, mix, ngram_starts, text_column, word_beginnings,
)

#: Word beginnings looked at, in bytes; 0 stands for the whole word.
BEGINNINGS = (0, 4, 5, 6)
#: Standard errors by which a word's share of toxic documents must lie above ``least_share``.
CERTAINTY = 2.0
_SIEVE = 1 << 20


def _trigram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS**3, np.int64)
    for batch in batches:
        for block in blocks(text_column(batch)):
            s = SYMBOL[block.data]
            if len(s) > 2:
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.record_batch({"trigram": seen, "n": total[seen]})


def character_model(documents: DataFrame) -> np.ndarray:
    """Trigram counts of the letters of all documents: at most 21,952 numbers, whatever the size of the corpus."""
    counts = np.zeros(SYMBOLS**3)
    for row in documents.select("text").mapInArrow(_trigram_batches, "trigram long, n long").groupBy("trigram").agg(
            F.sum("n").alias("n")).collect():
        counts[row["trigram"]] = row["n"]
    return counts


def _names(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and 44-bit name of each word and word beginning."""
    words = find_words(block, ALNUM)
    rows = words.rows()
    for hashes, at in word_beginnings(block, words, BEGINNINGS):
        yield rows[at], (mix(hashes + np.uint64(1)) & np.uint64((1 << 44) - 1)).astype(np.int64)


def _features(block: Block, restorer: Restorer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``_names`` of a block's words, as written and as restored."""
    yield from _names(block)
    owner, pieces = suspicious_pieces(block)
    if pieces:
        for hidden in blocks(pa.array([restorer.readings(p) for p in pieces], pa.large_string())):
            for rows, names in _names(hidden):
                yield owner[hidden.first + rows], names


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add two smallest hashes of three words in a row, which near copies of a text mostly share.

    Texts of fewer words are copies only if all their words are the same.
    """
    for batch in batches:
        for block in blocks(text_column(batch)):
            words = find_words(block)
            hashes, count = hash_words(block, words), words.counts()
            signatures = []
            for seed in (np.uint64(0), np.uint64(1)):
                least = np.full(block.rows, np.iinfo(np.int64).max)
                for size in (1, 2, 3):
                    at = ngram_starts(words, size)
                    at = at[np.minimum(count, 3)[words.rows()[at]] == size]
                    np.minimum.at(least, words.rows()[at], mix(hash_ngrams(hashes, at, size) + seed).view(np.int64))
                signatures.append(least)
            rows = batch.slice(block.first, block.rows)
            yield pa.record_batch({"toxic": rows.column(0), "text": rows.column(1), "first": signatures[0], "second": signatures[1]})


def _evidence_batches(counts: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(counts)
        for batch in batches:
            toxic = batch.column(1).to_numpy().astype(np.int64)
            for block in blocks(text_column(batch)):
                pairs = [np.unique(names | rows << 44) for rows, names in _features(block, restorer)]
                keys = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
                labels = toxic[block.first + (keys >> 44)]
                names, at = np.unique(keys & ((1 << 44) - 1), return_inverse=True)
                yield pa.record_batch({"feature": names, "n": np.bincount(at, minlength=len(names)),
                                       "toxic": np.bincount(at, labels, len(names)).astype(np.int64)})
    return run


def _score_batches(counts: np.ndarray, features: np.ndarray, weights: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(counts)
        sieve = np.zeros(_SIEVE, bool)
        sieve[features & (_SIEVE - 1)] = True
        for batch in batches:
            for block in blocks(text_column(batch)):
                scores, hits = np.zeros(block.rows), np.zeros(block.rows, np.int64)
                for rows, names in _features(block, restorer):
                    maybe = np.flatnonzero(sieve[names & (_SIEVE - 1)])
                    at = np.searchsorted(features, names[maybe])
                    hit = features[np.minimum(at, len(features) - 1)] == names[maybe] if len(features) else at < 0
                    np.maximum.at(scores, rows[maybe[hit]], weights[at[hit]])
                    hits = np.maximum(hits, np.bincount(rows[maybe[hit]], minlength=block.rows))
                yield pa.record_batch({"doc_id": batch.column(0).slice(block.first, block.rows), "weight": scores,
                                       "hits": hits, "words": find_words(block, ALNUM).counts()})
    return run


def score_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, least_share: float = 0.5) -> DataFrame:
    """``doc_id, score`` for every row of ``documents``: the likelihood, from 0 to 1, that it is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored). At most ``max_labelled`` labelled documents,
    chosen by a hash of their ids, are learnt from, and near copies count once. A word or beginning is evidence if surely
    more than ``least_share`` of the documents that have it are toxic. Texts without evidence, null and empty ones
    included, get the rate of toxic documents among all such; without labels that is 0. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = character_model(documents)
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # Many copies of one toxic text would make all its words look toxic, so near copies count once.
    known = materialise(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("toxic").cast("long").alias("toxic"), "text").mapInArrow(
        _signature_batches, "toxic long, text string, first long, second long").groupBy("first", "second").agg(
        F.max("toxic").alias("toxic"), F.max_by("text", F.struct("toxic", "text")).alias("text")).select(
        F.lit(0).alias("doc_id"), "toxic", "text"), "labelled")
    evidence = known.mapInArrow(_evidence_batches(counts), "feature long, n long, toxic long").groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    z, share = CERTAINTY**2, F.col("toxic") / F.col("n")
    surely = (share + z / (2 * F.col("n")) - CERTAINTY * F.sqrt(
        share * (1 - share) / F.col("n") + z / (4 * F.col("n") * F.col("n")))) / (1 + z / F.col("n"))
    # Far fewer words pass than the bounded sample has documents.
    rows = evidence.where(surely > least_share).select("feature", ((F.col("toxic") + 0.1) / (F.col("n") + 0.2)).alias("w")).orderBy(
        "feature").collect()
    features = np.array([r["feature"] for r in rows], np.int64)
    weights = np.array([r["w"] for r in rows], float)

    def judged(rows: DataFrame, id_type: str) -> DataFrame:
        return rows.select("doc_id", "text").mapInArrow(
            _score_batches(counts, features, weights), f"doc_id {id_type}, weight double, hits long, words long")

    # Here the label stands in the place of the id.
    rate, silent, chance_hits, clean_words = judged(known.select(F.col("toxic").alias("doc_id"), "text"), "long").agg(
        F.avg("doc_id"), F.avg(F.when(F.col("hits") == 0, F.col("doc_id"))), F.sum(F.when(F.col("doc_id") == 0, F.col("hits"))),
        F.sum(F.when(F.col("doc_id") == 0, F.col("words")))).first()
    # Telling words were chosen for being rare in these clean documents, so each counts as found there once more.
    expected = F.col("words") * (((chance_hits or 0) + len(features)) / max(clean_words or 0, 1))
    by_chance = F.least(F.lit(1.0), F.pow(expected, "hits") / F.factorial(F.least("hits", F.lit(20)).cast("int")))
    toxic = F.lit(rate or 0.0)
    score = F.col("weight") * toxic / (toxic + (1 - toxic) * by_chance)
    return judged(documents, kind).select("doc_id", F.when(F.col("hits") > 0, F.greatest(score, F.lit(silent or 0.0))).otherwise(
        F.lit(silent or 0.0)).alias("score"))
