"""The whole pipeline over a few documents with nulls, empty texts, copies and clashing column names."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from facetry.llm.line_spread import drop_widespread_lines

WORDS = [f"{a}{b}" for a in ("ba", "ke", "li", "mo", "nu", "ra") for b in ("den", "fit", "gor", "lan", "sip", "tum", "vex")]
SHARED = "Write to us and get our weekly letter"
SCHEMA = "doc_id long, text string, source string, n_chars long, component_id string, lines_dropped string, places string, drop_id string"


def _text(seed: int, n: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _documents(spark):
    texts = {1: _text(1), 2: _text(1), **{i: f"{_text(i)}\n{SHARED}" for i in range(3, 8)}, 8: _text(8) + " " + _text(99, 20), 9: None, 10: "",
             11: _text(11, 20_000)}
    return spark.createDataFrame([(i, t, f"site{i}", len(t or ""), "c", "l", "p", "d") for i, t in texts.items()], SCHEMA)


def test_each_stage_takes_effect(spark, tmp_path):
    _documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, None)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", _text(99, 20))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} == {1, 3, 4, 5, 6, 7, 9, 11}


def test_lines_go_whatever_the_other_columns_are_called(spark):
    table = _documents(spark)
    kept = {r["doc_id"]: r for r in drop_widespread_lines(table).collect()}
    assert {i for i, r in kept.items() if SHARED in (r["text"] or "")} == {3}
    assert [kept[i]["lines_dropped"] for i in (3, 4, 9)] == [0, 1, 0] and kept[4]["places"] == "p" and len(kept) == 11
    stage = corpus_pipeline.drop_boilerplate(spark, table, "")
    assert stage.columns == table.columns
