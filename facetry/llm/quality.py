"""Document quality by attention over passages, learnt from labels of whole documents.

Only some passages of a poor document may be junk, and no label says which. Every passage is encoded by itself;
gated attention gives each a weight, and the weighted mean of the encodings decides. Training passes the label of a
document back through the weights, so the model learns which passages matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.text import SPACE, Block, blocks, find_words, hash_words, text_column

PASSAGE_WORDS = 64
HIDDEN = 16

_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", "\t\r\v\f", ".", ",", "!", "?",
           "|", "#$%&*", "'\"()[]{}", "<>/\\=", ":;-_+@~^`"]
#: The kind of each byte: its place in the groups above, or the last kind for letters outside ASCII and controls.
_KIND = np.full(256, len(_GROUPS))
for _k, _group in enumerate(_GROUPS):
    _KIND[[ord(c) for c in _group]] = _k
_KINDS = len(_GROUPS) + 1
FEATURES = _KINDS + 5


def passage_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the row of the block it belongs to.

    Shares of each kind of byte, word length, repeated words and passage size. A text without words is one passage of
    zeros.
    """
    words = find_words(block, ~SPACE)
    counts = words.counts()
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    owner = np.repeat(np.arange(block.rows), passages)
    out = np.zeros((len(owner), FEATURES))
    if len(words.starts) == 0:
        return out, owner
    rows = words.rows()
    first = np.cumsum(passages) - passages
    place = np.arange(len(rows)) - words.row_starts[rows]
    of_word = first[rows] + place // PASSAGE_WORDS
    begins = words.starts[place % PASSAGE_WORDS == 0]
    of_begin = of_word[place % PASSAGE_WORDS == 0]
    sizes = np.diff(np.append(begins, len(block.data)))
    kinds = np.bincount(np.repeat(of_begin, sizes) * _KINDS + _KIND[block.data[begins[0]:]], minlength=len(owner) * _KINDS)
    kinds = kinds.reshape(-1, _KINDS)
    n = np.maximum(np.bincount(of_word, minlength=len(owner)), 1)
    hashes = hash_words(block, words, ~SPACE)
    seen = np.lexsort((hashes, of_word))
    again = (hashes[seen][1:] == hashes[seen][:-1]) & (of_word[seen][1:] == of_word[seen][:-1])
    next_same = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    lengths = (words.ends - words.starts).astype(float)
    out[:, :_KINDS] = np.sqrt(kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1))
    out[:, _KINDS] = np.log1p(np.bincount(of_word, lengths, len(owner)) / n)
    out[:, _KINDS + 1] = np.bincount(of_word[seen][1:][again], minlength=len(owner)) / n
    out[:, _KINDS + 2] = np.bincount(of_word[1:][next_same], minlength=len(owner)) / n
    out[:, _KINDS + 3] = np.log1p(n) / np.log1p(PASSAGE_WORDS)
    out[:, _KINDS + 4] = np.bincount(of_word, lengths > 20, len(owner)) / n
    return out, owner


class PassageAttention:
    """The model: passage encoder, gated attention and a logistic output on the weighted mean."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = [
            draw.normal(0, 0.3, (FEATURES, HIDDEN)), np.zeros(HIDDEN),  # encoder
            draw.normal(0, 0.3, (HIDDEN, HIDDEN)), draw.normal(0, 0.3, (HIDDEN, HIDDEN)), draw.normal(0, 0.3, HIDDEN),  # attention
            draw.normal(0, 0.3, HIDDEN), np.zeros(1),  # output
        ]

    def _forward(self, x: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> tuple:
        w, b, v, u, a, c, d = self.weights
        h = np.tanh(np.einsum("pf,fh->ph", x, w) + b)
        t, g = np.tanh(np.einsum("ph,hk->pk", h, v)), 1 / (1 + np.exp(-np.einsum("ph,hk->pk", h, u)))
        e = (t * g * a).sum(axis=1)
        e = np.exp(e - np.maximum.reduceat(e, starts)[owner])
        s = e / np.add.reduceat(e, starts)[owner]
        z = np.add.reduceat(h * s[:, None], starts, axis=0)
        return h, t, g, s, z, 1 / (1 + np.exp(-((z * c).sum(axis=1) + d)))

    def _gradients(self, x: np.ndarray, starts: np.ndarray, owner: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w, b, v, u, a, c, d = self.weights
        h, t, g, s, z, p = self._forward(x, starts, owner)
        out = (p - y) / len(y)
        to_z = out[:, None] * c
        to_s = (h * to_z[owner]).sum(axis=1)
        to_e = s * (to_s - np.add.reduceat(s * to_s, starts)[owner])
        to_t = to_e[:, None] * a * g * (1 - t * t)
        to_g = to_e[:, None] * a * t * g * (1 - g)
        to_h = s[:, None] * to_z[owner] + np.einsum("pk,hk->ph", to_t, v) + np.einsum("pk,hk->ph", to_g, u)
        to_h *= 1 - h * h
        return [np.einsum("pf,ph->fh", x, to_h), to_h.sum(axis=0), np.einsum("ph,pk->hk", h, to_t),
                np.einsum("ph,pk->hk", h, to_g), (to_e[:, None] * t * g).sum(axis=0), (out[:, None] * z).sum(axis=0),
                np.array([out.sum()])]

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Learn from one array of passage features per document and the documents' labels."""
        every = np.concatenate(documents)
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 1e-3
        documents = [(d - self.mean) / self.scale for d in documents]
        draw, step = np.random.default_rng(1), 0
        m, q = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for _ in range(epochs):
            order = draw.permutation(len(documents))
            for k in range(0, len(order), batch):
                chosen = order[k : k + batch]
                sizes = np.array([len(documents[i]) for i in chosen])
                found = self._gradients(np.concatenate([documents[i] for i in chosen]), np.cumsum(sizes) - sizes,
                                        np.repeat(np.arange(len(chosen)), sizes), labels[chosen])
                step += 1
                for i, gradient in enumerate(found):
                    m[i] = 0.9 * m[i] + 0.1 * gradient
                    q[i] = 0.999 * q[i] + 0.001 * gradient**2
                    self.weights[i] = self.weights[i] - rate * (m[i] / (1 - 0.9**step)) / (np.sqrt(q[i] / (1 - 0.999**step)) + 1e-8)

    def score(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each document; ``owner`` names the document of each passage, in order."""
        return self._forward((features - self.mean) / self.scale, np.flatnonzero(np.diff(owner, prepend=-1)), owner)[5]


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(text_column(batch)):
            features, owner = passage_features(block)
            sizes = np.bincount(owner, minlength=block.rows)
            offsets = np.concatenate([[0], np.cumsum(sizes) * FEATURES * 4]).astype(np.int32)
            yield pa.record_batch({
                "label": batch.column(0).slice(block.first, block.rows),
                "features": pa.BinaryArray.from_buffers(
                    pa.binary(), block.rows, [None, pa.py_buffer(offsets), pa.py_buffer(features.astype(np.float32))])})


def _score_batches(model: PassageAttention) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch)):
                yield pa.record_batch({"doc_id": batch.column(0).slice(block.first, block.rows),
                                       "score": model.score(*passage_features(block))})
    return run


def train_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = 6_000) -> PassageAttention | None:
    """A model fitted to at most ``max_labelled`` documents, chosen by a hash of their ids; None without labels.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are ignored). Equal texts count once.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(
        F.max("quality").cast("long").alias("label")).select("label", "text").mapInArrow(
        _feature_batches, "label long, features binary").orderBy(F.xxhash64("features"), "label").collect()
    if not rows:
        return None
    model = PassageAttention()
    model.fit([np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES).astype(float) for r in rows],
              np.array([r["label"] for r in rows], float))
    return model


def score_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = 6_000) -> DataFrame:
    """``doc_id, score`` for every row of ``documents``: the likelihood, from 0 to 1, that its quality label is 1.

    See ``train_quality`` for ``labels``. Null and empty texts are scored as one passage without words; without any
    labels every score is 0.5. Other columns are ignored.
    """
    model = train_quality(documents, labels, max_labelled)
    if model is None:
        return documents.select("doc_id", F.lit(0.5).alias("score"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_score_batches(model), f"doc_id {kind}, score double")


def _keep_batches(model: PassageAttention, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch)):
                yield batch.slice(block.first, block.rows).filter(pa.array(model.score(*passage_features(block)) >= least))
    return run


def keep_good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.3, max_labelled: int = 6_000) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose quality score is at least ``least``.

    Scores are those of ``score_quality``; without any labels every row stays.
    """
    model = train_quality(documents, labels, max_labelled)
    return documents if model is None else documents.mapInArrow(_keep_batches(model, least), documents.schema)
