"""Packing of documents into training sequences of a fixed length with almost no padding.

Each document is tokenized once and cut into full sequences and one shorter piece. The shorter pieces are packed
by cutting-stock patterns planned from the histogram of their lengths; a piece finds its place from its rank among
the pieces of its length, so no task ever sees the whole corpus. The few pieces that the rounded patterns leave over
are laid end to end and cut where sequences end; the last stretch is cut at powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetry.llm.cutting_stock import plan_patterns
from facetry.functions.storage import materialise
from facetry.llm.text import text_column
from facetry.llm.token_ids import encode_column

#: Rows of the table of ranks that may be broadcast (about 100 MB); a larger one is joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def _cut_batches(tokenizer: str, capacity: int, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            for first, ids, bounds in encode_column(tokenizer, text_column(batch)):
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                tokens = np.diff(bounds) + 1
                pieces = -(-tokens // capacity)
                row = np.repeat(np.arange(len(tokens)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                length = np.minimum(tokens[row] - start, capacity)
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                nth += seen[length]
                seen += counts
                offsets = np.concatenate([[0], np.cumsum(length * 4)])
                # Pieces lie one after another, so the column needs no copy of the ids.
                for a in range(0, len(row), 50_000):
                    b = min(a + 50_000, len(row))
                    yield pa.record_batch({
                        "doc_id": batch.column(0).take(pa.array(first + row[a:b])),
                        "start": start[a:b], "length": length[a:b], "doc_tokens": tokens[row[a:b]],
                        "ids": pa.BinaryArray.from_buffers(
                            pa.binary(), b - a,
                            [None, pa.py_buffer((offsets[a : b + 1] - offsets[a]).astype(np.int32)),
                             pa.py_buffer(ids[offsets[a] // 4 : offsets[b] // 4])]),
                        "task": np.full(b - a, task, np.int64), "nth": nth[a:b],
                    })
    return run


def _places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Which ranks of each length go where: ``(length, from_rank, to_rank, times, first_sequence, first_offset)``."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length, count in pattern.items():
            rank = used.get(length, 0)
            rows.append((length, rank, rank + count * times, times, sequence, offset))
            used[length] = rank + count * times
            offset += count * length
        sequence += times
    return rows


def _laid_end_to_end(left: DataFrame, capacity: int, first_sequence: int, total: int) -> DataFrame:
    """Cut the pieces left over where sequences end. Fewer rows than the patterns hold, so one task orders them."""
    full, rest = divmod(total, capacity)
    ends = [capacity * (k + 1) for k in range(full)]
    for bit in reversed(range(capacity.bit_length())):
        if rest >> bit & 1:
            ends.append((ends[-1] if ends else 0) + (1 << bit))
    starts = [0, *ends[:-1]]
    spark = left.sparkSession
    sequences = spark.createDataFrame(
        [(first_sequence + k, a, b) for k, (a, b) in enumerate(zip(starts, ends, strict=True))],
        "sequence_id long, seq_from long, seq_to long")
    placed = left.withColumn("to", F.sum("length").over(Window.orderBy("length", "rank")))
    placed = placed.withColumn("from", F.col("to") - F.col("length"))
    begin = F.greatest("from", "seq_from")
    size = F.least("to", "seq_to") - begin
    skipped = begin - F.col("from")
    return placed.join(F.broadcast(sequences), (F.col("from") < F.col("seq_to")) & (F.col("to") > F.col("seq_from"))).select(
        "doc_id", (F.col("start") + skipped).alias("start"), size.alias("length"), "doc_tokens", "sequence_id",
        (begin - F.col("seq_from")).alias("offset"),
        F.expr("substring(ids, cast(greatest(`from`, seq_from) - `from` as int) * 4 + 1, "
               "cast(least(`to`, seq_to) - greatest(`from`, seq_from) as int) * 4)").alias("ids"))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers; every document ends with
    ``end_id``. ``start`` counts from the document's first token and ``offset`` from the sequence's; sequences have
    no gaps. A null or empty text is the end id alone. Repeated rows are packed each. An empty table gives no rows.
    ``tokenizer`` is a tokenizer file that every executor can read. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    pieces = materialise(documents.select("doc_id", "text").mapInArrow(
        _cut_batches(tokenizer, capacity, end_id),
        f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, task long, nth long"), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    # One row for each length: at most `capacity` rows reach the driver.
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_patterns({n: c for n, c in histogram.items() if n < capacity}, capacity)
    if histogram.get(capacity):
        plan.insert(0, ({capacity: 1}, histogram[capacity]))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if ranks.count() <= BROADCAST_ROWS:
        ranks = F.broadcast(ranks)
    ranked = pieces.join(ranks, ["task", "length"]).withColumn("rank", F.col("before") + F.col("nth"))

    spark = documents.sparkSession
    places = spark.createDataFrame(
        _places(plan), "at_length long, from_rank long, to_rank long, times long, first_sequence long, first_offset long")
    # A plan has at most one pattern for each length, so its places are few.
    found = ranked.join(F.broadcast(places), (F.col("length") == F.col("at_length")) & (F.col("rank") >= F.col("from_rank"))
                        & (F.col("rank") < F.col("to_rank")))
    turn = F.col("rank") - F.col("from_rank")
    packed = found.select(
        "doc_id", "start", "length", "doc_tokens", (F.col("first_sequence") + turn % F.col("times")).alias("sequence_id"),
        (F.col("first_offset") + F.floor(turn / F.col("times")) * F.col("length")).alias("offset"), "ids")
    taken: dict[int, int] = {}
    for pattern, times in plan:
        for length, count in pattern.items():
            taken[length] = taken.get(length, 0) + count * times
    over = {n: c - taken.get(n, 0) for n, c in histogram.items() if c > taken.get(n, 0)}
    if not over:
        return packed
    limits = spark.createDataFrame([(n, taken.get(n, 0)) for n in over], "at_length long, planned long")
    left = ranked.join(F.broadcast(limits), (F.col("length") == F.col("at_length")) & (F.col("rank") >= F.col("planned")))
    return packed.unionByName(_laid_end_to_end(
        left, capacity, sum(times for _, times in plan), sum(n * c for n, c in over.items())))
