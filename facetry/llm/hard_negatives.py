"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Closeness is the inner product of vectors that were scaled and rounded to integers, so all scores are exact. Rows are
dealt by length into parts, and anchors into blocks; each pair of part and block is searched by one task.

Within a part, vectors of similar length form a bucket, which holds a sorted list for each coordinate. To reach a score
with an anchor, a vector must lie within a certain angle of it, which bounds each of its coordinates. The ranges of the
anchor's largest coordinates are looked up in the lists; where they are narrow, only vectors in all of them are scored.
Where they hold much of a bucket, the whole bucket is scored by one matrix product. The score to reach rises as better
rows are found.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetry.functions.storage import materialise

#: Bytes of vectors in one part of the rows, and in one block of anchors, about.
PART_BYTES, BLOCK_BYTES = 32 << 20, 32 << 20
#: Rows that are worth a task of their own.
LEAST_ROWS = 1000
#: Vectors in a bucket, and anchors searched at once.
BUCKET, TILE = 4096, 512
#: Coordinates of an anchor that are looked up.
FOCUS = 4
#: Ranges with less than this share of a bucket are intersected.
NARROW = 0.1
#: A hundredfold product of longer vectors could exceed 64 bits.
LONGEST = 2.0**28
_ALL = np.iinfo(np.int64)


class _Best:
    """The best ``k`` rows found so far for each slot, by score and then by smaller id."""

    def __init__(self, slots: int, k: int):
        self.k, self.least = k, np.full(slots, _ALL.min)
        self.slot, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        touched = np.zeros(len(self.least), bool)
        touched[slot] = True
        old = touched[self.slot]
        slot, score, row = (np.concatenate([a[old], b]) for a, b in ((self.slot, slot), (self.score, score), (self.row, row)))
        by = np.lexsort((row, -score, slot))
        slot, score, row = slot[by], score[by], row[by]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        self.least[slot[rank == self.k - 1]] = score[rank == self.k - 1]
        top = rank < self.k
        self.slot, self.score, self.row = (
            np.concatenate([a[~old], b[top]]) for a, b in ((self.slot, slot), (self.score, score), (self.row, row)))


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """The vectors as rows of integers; shorter ones are filled with zeros."""
    vectors = column.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


class _Bucket:
    """Vectors of similar length: scaled to length one, and a sorted list for each coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, rows: np.ndarray, number: type):
        self.vectors, self.rows, self.longest = vectors[rows].astype(number), rows, lengths[rows].max()
        self.units = vectors[rows] / np.maximum(lengths[rows], 1)[:, None]
        orders = np.argsort(self.units, axis=0)
        # The lists lie behind one another, each shifted by four, so that one search finds places in any of them.
        self.values = (np.take_along_axis(self.units, orders, 0) + 4 * np.arange(vectors.shape[1])).T.ravel()
        self.orders = orders.T.ravel().astype(np.int32)

    def candidates(self, anchors: np.ndarray, norms: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Which anchors need the whole bucket, and for the others pairs ``(anchor, vector)`` that can reach ``least``."""
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(least > 0, least / (norms * self.longest), -1.0)
        possible = cosine <= 1 + 1e-9
        focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
        own = np.take_along_axis(anchors, focus, 1) / np.maximum(norms, 1)[:, None]
        angle, reach = np.arccos(np.clip(own, -1, 1)), np.arccos(np.clip(cosine, -1, 1))[:, None]
        low = np.cos(np.minimum(angle + reach, np.pi)) - 1e-6
        high = np.cos(np.maximum(angle - reach, 0)) + 1e-6
        first = np.searchsorted(self.values, low + 4 * focus)
        size = np.searchsorted(self.values, high + 4 * focus, side="right") - first
        at, shortest = np.arange(len(anchors)), np.argmin(size, axis=1)
        size, first = size[at, shortest], first[at, shortest]
        whole = possible & ((least <= 0) | (size > NARROW * len(self.rows)))
        size = np.where(possible & ~whole, size, 0)
        anchor = np.repeat(at, size)
        vector = self.orders[np.repeat(first - np.cumsum(size) + size, size) + np.arange(len(anchor))]
        for k in range(focus.shape[1]):
            value = self.units[vector, focus[anchor, k]]
            inside = (value >= low[anchor, k]) & (value <= high[anchor, k])
            anchor, vector = anchor[inside], vector[inside]
        return whole, anchor, vector


def _search(same_label: bool, k: int) -> Callable:
    """Search one part of the rows for one block of anchors."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        queries = _matrix(anchors["vector"])
        vectors = _matrix(rows["row_vector"], queries.shape[1])
        queries = np.pad(queries, ((0, 0), (0, vectors.shape[1] - queries.shape[1])))
        lengths, norms = _lengths(vectors), _lengths(queries)
        # Doubles hold every sum of products exactly while it is below 2^53.
        number = np.float64 if lengths.max(initial=0) * norms.max(initial=0) < 2.0**52 else np.int64
        by_length = np.argsort(-lengths, kind="stable")
        buckets = [_Bucket(vectors, lengths, by_length[n : n + BUCKET], number) for n in range(0, len(by_length), BUCKET)]
        ids, labels = rows["row_id"].to_numpy(), rows["row_label"].to_numpy()
        anchor_ids, anchor_labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
        lows, highs = _matrix(anchors["lows"]), _matrix(anchors["highs"])
        wanted, found = lows.shape[1], []
        for start in range(0, len(queries) if vectors.shape[1] else 0, TILE):
            tile = slice(start, start + TILE)
            own, least, most = queries[tile], lows[tile], highs[tile]
            best = _Best(len(own) * wanted, k)
            for bucket in buckets:
                floor = np.maximum(least, best.least.reshape(-1, wanted))
                whole, anchor, vector = bucket.candidates(own, norms[tile], floor.min(1))
                scores = own[whole].astype(number) @ bucket.vectors.T
                x, y = np.nonzero(scores >= floor.min(1)[whole, None])
                score = np.append(scores[x, y], np.einsum("ij,ij->i", own[anchor], bucket.vectors[vector])).astype(np.int64)
                anchor, row = np.append(np.flatnonzero(whole)[x], anchor), bucket.rows[np.append(y, vector)]
                fits = ((labels[row] == anchor_labels[tile][anchor]) == same_label) & (ids[row] != anchor_ids[tile][anchor])
                anchor, row, score = anchor[fits], row[fits], score[fits]
                n, place = np.nonzero((score[:, None] >= floor[anchor]) & (score[:, None] <= most[anchor]))
                best.add(anchor[n] * wanted + place, score[n], ids[row[n]])
            found.append((anchor_ids[tile][best.slot // wanted], best.slot % wanted, best.row, best.score))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "place", "row_id", "score"), columns, strict=True)))
    return run


def _nearest(anchors: DataFrame, rows: DataFrame, parts: int, blocks: int, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, place, row_id, score, rank``: the best ``k`` rows for each place in the anchors' ``lows`` and ``highs``."""
    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = anchors.withColumn("block", F.expr(f"cast(pmod(xxhash64(anchor_id), {blocks}) as int)")).withColumn("part", each(parts))
    found = left.groupBy("part", "block").cogroup(rows.withColumn("block", each(blocks)).groupBy("part", "block")).applyInArrow(
        _search(same_label, k), "anchor_id long, place long, row_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _hundredth(x: Column) -> Column:
    """A whole number divided by 100 and rounded down, without fractions that could round it."""
    return ((x - F.pmod(x, F.lit(100))) / 100).cast("long")


def _usable_rows(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """``row_id, label, vector, anchor, length`` of the rows that take part, one for each id."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    chosen = rows.groupBy(F.col("vec_id").cast("long").alias("row_id")).agg(F.min(F.struct(
        F.col("label").cast("long").alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))).alias("row"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return chosen.select("row_id", "row.*").withColumn("length", length).where(F.col("length") < LONGEST)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, label, embedding``.

    Components are multiplied by ``scale`` and rounded down. Each row for which ``is_anchor`` holds is an anchor. Its
    positives are the best ``positives`` other rows of its label. For each of them, the best ``negatives`` rows of other
    labels are returned whose score is from ``low_percent`` to ``high_percent`` of the positive's. Higher scores come
    first, and the smaller ``vec_id`` among equals. An anchor without such rows has none in the result.

    Rows with a null id, label or vector, with a null or non-finite component, or with a scaled length of 2^28 or more take
    no part. Of rows that share a ``vec_id``, that with the smallest label and vector counts. Vectors of fewer components
    count as if filled with zeros. Other columns are ignored.
    """
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    usable = materialise(_usable_rows(embeddings, is_anchor, scale), "vectors")
    n, n_anchors, width = usable.agg(
        F.count(F.lit(1)), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    parts = max(1, -(-n * width * 8 // PART_BYTES), min(cores, n // LEAST_ROWS))
    blocks = max(1, -(-n_anchors * width * 8 // BLOCK_BYTES))
    # Equal lengths are parted by id. The parts are written, as a repeated task could draw their bounds elsewhere.
    rows = materialise(usable.repartitionByRange(parts, F.desc("length"), "row_id").select(
        "row_id", "label", "vector", "anchor", F.spark_partition_id().alias("part")), "vectors-by-length")
    parts = (rows.agg(F.max("part")).first()[0] or 0) + 1
    anchors = rows.where("anchor").select(F.col("row_id").alias("anchor_id"), "label", "vector")
    # New names keep Spark from mixing up the two sides, which come from one table.
    rows = rows.select("part", "row_id", F.col("label").alias("row_label"), F.col("vector").alias("row_vector"))
    any_score = [F.array(F.lit(int(bound))).alias(name) for name, bound in (("lows", _ALL.min), ("highs", _ALL.max))]
    near = materialise(_nearest(anchors.select("*", *any_score), rows, parts, blocks, True, positives).select(
        "anchor_id", F.col("rank").alias("place"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    ranges = near.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("near")).select(
        "anchor_id", F.transform("near", lambda p: -_hundredth(-p["positive_score"] * low_percent)).alias("lows"),
        F.transform("near", lambda p: _hundredth(p["positive_score"] * high_percent)).alias("highs"))
    far = _nearest(anchors.join(ranges, "anchor_id"), rows, parts, blocks, False, negatives)
    return far.withColumn("place", F.col("place") + 1).join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
