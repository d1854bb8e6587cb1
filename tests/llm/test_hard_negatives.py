"""Hard negatives against scoring all pairs, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from facetry.llm import hard_negatives
from facetry.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, vector string, part string"


def plain(rows) -> set[tuple]:
    ids = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            ids.setdefault(i, []).append((label, [math.floor(256 * x) for x in vector]))
    ids = {i: min(found) for i, found in ids.items()}
    width = max((len(v) for _, v in ids.values()), default=0)
    names = np.array(sorted(ids), np.int64)
    vectors = np.array([ids[i][1] + [0] * (width - len(ids[i][1])) for i in names.tolist()], np.int64)
    out = set()
    for k in np.flatnonzero(names % 5 == 0):
        scores = vectors @ vectors[k]
        order = np.lexsort((names, -scores))
        same = np.array([ids[names[j]][0] == ids[names[k]][0] for j in order])
        for p in [j for j in order[same] if j != k][:5]:
            far = [j for j in order[~same] if 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            out |= {(names[k], names[p], r, names[j], scores[p], scores[j]) for r, j in enumerate(far, 1)}
    return out


def made_up(kind: str) -> list[tuple]:
    """Vectors in clusters, in all directions, or of copies; with ids, labels and components missing."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    rows = []
    for k in range(400):
        vector = centres[k % 6] + rng.normal(size=12) * 0.2 if kind == "clusters" else rng.normal(size=12) * rng.exponential()
        vector = centres[k % 2] if kind == "copies" else vector
        rows.append((k, [float(x) for x in vector], int(rng.integers(0, 3)), "a", "b"))
    odd = [(None, [1.0], 1), (1000, None, 1), (1005, [1.0] * 12, None), (1010, [math.nan] * 12, 1), (1015, [1.0, None], 1),
           (1020, [math.inf, 1.0], 1), (1025, [], 2), (1030, [0.0] * 12, 1), (1035, [2.0, 1.0], 0), (5, [9.0] * 12, 2), (10, *rows[10][1:3])]
    return rows + [(*row, "a", "b") for row in odd]


@pytest.mark.parametrize("kind", ["clusters", "everywhere", "copies"])
def test_same_as_scoring_all_pairs(spark, kind):
    rows = made_up(kind)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain(rows)
    assert found


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_coordinate_ranges_keep_every_good_row(monkeypatch):
    """Small buckets of clustered vectors, most of which are looked up by coordinates and not scored as a whole."""
    monkeypatch.setattr(hard_negatives, "BUCKET", 200)
    looked_up = []
    candidates = hard_negatives._Bucket.candidates
    monkeypatch.setattr(hard_negatives._Bucket, "candidates", lambda *args: looked_up.append(found := candidates(*args)) or found)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8))
    vectors = np.floor(256 * (centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 8)) * 0.05)).astype(np.int64)
    least = 230 * 230 * 7
    def table(ids, name, rows, prefix):
        return pa.table({name: ids, f"{prefix}label": np.zeros(len(ids), np.int64), f"{prefix}vector": pa.array(rows.tolist(), pa.list_(pa.int64()))})
    anchors = table(np.arange(100), "anchor_id", vectors[:100], "").append_column("lows", pa.array([[least]] * 100)).append_column(
        "highs", pa.array([[2**62]] * 100))
    found = hard_negatives._search(True, 4)(anchors, table(np.arange(3000), "row_id", vectors, "row_")).to_pylist()
    scores = vectors[:100] @ vectors.T
    want = set()
    for k in range(100):
        best = [j for j in np.lexsort((np.arange(3000), -scores[k])) if j != k and scores[k, j] >= least][:4]
        want |= {(k, j, scores[k, j]) for j in best}
    assert {(r["anchor_id"], r["row_id"], r["score"]) for r in found} == want
    assert sum(len(anchor) for _, anchor, _ in looked_up) > 100
