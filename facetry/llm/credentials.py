"""Credentials in documents: by known patterns, and by formats learnt from what the patterns find.

The patterns label credentials with their kind. One automaton per kind is learnt from a bounded sample of them, and
every other long string of credential characters is scored by all automata, so that a key without its usual
surroundings is found as well. Where a name or a path is attached to a key, as in ``NAME=value``, its parts are scored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetry.llm.formats import Format
from facetry.llm.text import text_column

#: Assignments need a value of 6 characters, access keys 20 characters and hexadecimal strings 24.
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
#: Other strings worth scoring: at least 16 credential characters in a row.
SHORTEST = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
#: How a string that is no credential as a whole is taken apart, step by step: at equals signs other than padding at the
#: end, at slashes, after a leading name, and at the signs that join names.
PARTS = tuple(map(re.compile, (r"([^=]+(?:=+$)?)", r"([^/]+)", r"(?:[A-Za-z]+[_-]+)*(.+)", r"([^_-]+)")))

_SPANS = "array<struct<kind: string, start: long, end: long>>"


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the patterns' matches, by start and then by kind; positions count characters."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _value(text: str, kind: str, start: int, end: int) -> str:
    return ASSIGN.match(text, start, end)[2] if kind == "assign" else text[start:end]


def _matching_parts(text: str, start: int, end: int, known: list[tuple[str, int, int]], formats: dict[str, Format],
                    step: int = 0) -> Iterator[tuple[str, int, int]]:
    """The largest parts of a candidate that a format produces and that lie outside ``known``."""
    value = text[start:end]
    if len(value) < SHORTEST or value.isalpha() or value.isdigit():
        return
    if not any(s < end and e > start for _, s, e in known):
        kinds = [(f.log_likelihood(value), kind) for kind, f in formats.items() if f.matches(value)]
        if kinds:
            yield f"like_{max(kinds)[1]}", start, end
            return
    for k in range(step, len(PARTS)):
        parts = [m.span(1) for m in PARTS[k].finditer(text, start, end)]
        if parts != [(start, end)]:
            for a, b in parts:
                yield from _matching_parts(text, a, b, known, formats, k + 1)
            return


def learnt_spans(text: str, known: list[tuple[str, int, int]], formats: dict[str, Format]) -> list[tuple[str, int, int]]:
    """Strings outside ``known`` that a learnt format produces; they hold letters and digits."""
    found, taken = [], 0
    for m in CANDIDATE.finditer(text):
        while taken < len(known) and known[taken][2] <= m.start():
            taken += 1
        near = list(takewhile(lambda s: s[1] < m.end(), known[taken:]))
        found += _matching_parts(text, *m.span(), near, formats)
    return found


def _example_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {(kind, _value(text, kind, a, b)) for text in text_column(batch).to_pylist() for kind, a, b in known_spans(text)}
        yield pa.record_batch({"kind": pa.array([k for k, _ in rows], pa.string()), "value": pa.array([v for _, v in rows], pa.string())})


def _scan_batches(formats: dict[str, Format]) -> Callable:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, more = [], []
            for text in text_column(batch).to_pylist():
                known = known_spans(text)
                base.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in known])
                more.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in learnt_spans(text, known, formats)])
            yield pa.record_batch({"doc_id": batch.column(0), "known": pa.array(base, pa.list_(span)),
                                   "learnt": pa.array(more, pa.list_(span))})
    return run


def learn_formats(documents: DataFrame, max_examples: int = 400) -> dict[str, Format]:
    """One format per kind of known credential, from at most ``max_examples`` different values chosen by their hash."""
    values = documents.select("text").mapInArrow(_example_batches, "kind string, value string").distinct()
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    examples: dict[str, list[str]] = {}
    for row in values.withColumn("rank", rank).where(F.col("rank") <= max_examples).orderBy("kind", "rank").collect():
        examples.setdefault(row["kind"], []).append(row["value"])
    return {kind: Format(found) for kind, found in examples.items()}


def find_credentials(documents: DataFrame, max_examples: int = 400) -> DataFrame:
    """``doc_id, known, learnt`` for every document: two lists of ``kind, start, end``, in order of ``start``.

    ``known`` are the patterns' matches (kinds assign, access and hex), ``learnt`` further strings in a format learnt
    from those (kinds like_assign and so on). Positions count characters from 0, the end excluded. Null and empty
    texts have none; repeated rows give repeated results; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _scan_batches(learn_formats(documents, max_examples)), f"doc_id {kind}, known {_SPANS}, learnt {_SPANS}")
