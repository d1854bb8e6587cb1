"""Runs of repeated words against a search by hand for every period, on texts made up for these tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from facetry.llm.jobs import repetition_report
from facetry.llm.repetitions import collapse_repetitions

SCHEMA = "doc_id long, text string, runs string, most string"


def plain(text: str | None, min_repeats: int, min_words: int):
    """Every run by trying all periods, and the words outside repetitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, taken = [], set()
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end - start >= period and (start, end) not in taken and not any(
                    words[start : start + length - p] == words[start + p : start + length] for p in range(1, period)):
                runs.append((start, length, period))
            start = max(end, start + 1)
    runs = sorted((r for r in runs if r[1] >= max(min_words, min_repeats * r[2])), key=lambda r: (r[0], r[2]))
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in dropped)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    texts = [None, "", " \n\t", "one", "x x x x x", "x x x x x x", " a\nA a A  a A a A", "é é é é é é 漢 漢", "go " * 5000,
             " ".join(f"w{k % 700}" for k in range(3000)), "x x x x x x", "x x x x x x"]
    for _ in range(300):
        words = ["abcde"[k] for k in rng.integers(0, rng.integers(1, 6), rng.integers(0, 40))]
        part = int(rng.integers(1, 6))
        texts.append(" ".join(words[:part] * int(rng.integers(1, 9)) + words))
    return [(k, text, "a", "b") for k, text in enumerate(texts)]


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (2, 1), (3, 5)])
def test_runs_and_collapsed_texts(spark, rows, min_repeats, min_words):
    short = [r for r in rows if len(r[1] or "") < 2000 or min_repeats == 4]
    found = collapse_repetitions(spark.createDataFrame(short, SCHEMA).repartition(2), min_repeats, min_words).collect()
    got = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["text"]) for r in found}
    assert len(found) == len(short)
    for doc_id, text, *_ in short:
        if len(text or "") < 2000:
            assert got[doc_id] == plain(text, min_repeats, min_words), text
    if min_repeats == 4:
        assert got[8] == ([(0, 5000, 1)], "go")
        assert got[9] == ([(0, 3000, 700)], " ".join(f"w{k}" for k in range(700)))


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(None, "b b b b b b", "", ""), (1, "b b b b b b", "", ""), (1, "c", "", "")]
    found = collapse_repetitions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), len(r["runs"]), r["text"]) for r in found) == [("1", 0, "c"), ("1", 1, "b"), ("None", 1, "b")]
    assert collapse_repetitions(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        collapse_repetitions(spark.createDataFrame([], SCHEMA), min_repeats=1)


def test_report_names_the_run_with_most_periods(spark):
    # 4.5 periods of two words, then 8 of one; then two runs with equally many periods, of which the first counts.
    rows = [(1, "a b a b a b a b a x y y y y y y y y", "", ""), (2, "a b " * 4 + "c d " * 4, "", ""), (3, "none here", "", "")]
    found = {r["doc_id"]: r for r in repetition_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    values = {k: tuple(r[c] for c in ("n_runs", "start", "length", "period", "exponent_milli")) for k, r in found.items()}
    assert values == {1: (2, 10, 8, 1, 8000), 2: (2, 0, 8, 2, 4000), 3: (0, None, None, None, None)}
