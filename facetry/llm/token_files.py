"""Token files: the ids of a corpus in document order, stored as compressed bit planes.

Ids are cut into blocks of a fixed size. A block is transposed, so that all lowest bits (or bytes) lie together, then
all next ones, and each plane is compressed with zstandard; the high planes of token ids are nearly empty. A chunk is
a row of a Parquet file: whole documents, their ids and sizes, and the planes of their blocks. The columns beside the
planes are the chunk index, and can be read without them. Files are written by Spark's own writer, so they work on any
store, and a repeated task leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetry.llm.text import text_column
from facetry.llm.token_ids import encode_column

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18


def pack_planes(ids: np.ndarray, unit: str = "bit", level: int = 3) -> list[bytes]:
    """Planes of each block of ``BLOCK_IDS`` ids, lowest first: as many planes as the largest id needs."""
    packer = zstandard.ZstdCompressor(level=level)
    top = int(ids.max()).bit_length() if len(ids) else 0
    planes = []
    for k in range(0, len(ids), BLOCK_IDS):
        block = ids[k : k + BLOCK_IDS].astype("<u4")
        if unit == "byte":
            parts = block.view(np.uint8).reshape(-1, 4).T[: -(-top // 8)]
        else:
            parts = [np.packbits((block >> np.uint32(bit)).astype(np.uint8) & 1) for bit in range(top)]
        planes += [packer.compress(np.ascontiguousarray(part).tobytes()) for part in parts]
    return planes


def unpack_planes(planes: list[bytes], n: int, unit: str = "bit") -> np.ndarray:
    """The ``n`` ids that ``pack_planes`` was given."""
    ids = np.zeros(n, "<u4")
    blocks = -(-n // BLOCK_IDS)
    each = len(planes) // blocks if blocks else 0
    unpacker = zstandard.ZstdDecompressor()
    for b in range(blocks):
        block = ids[b * BLOCK_IDS : (b + 1) * BLOCK_IDS]
        for k, plane in enumerate(planes[b * each : (b + 1) * each]):
            part = np.frombuffer(unpacker.decompress(plane), np.uint8)
            if unit == "byte":
                block |= part.astype(np.uint32) << np.uint32(8 * k)
            else:
                block |= np.unpackbits(part, count=len(block)).astype(np.uint32) << np.uint32(k)
    return ids


def _chunk_batches(tokenizer: str, end_id: int, unit: str, id_type: pa.DataType) -> Callable:
    def row(chunk: int, first: int, docs: list[pa.Array], sizes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        flat, size = np.concatenate(ids), np.concatenate(sizes)
        return pa.record_batch({
            "shard": pa.array([TaskContext.get().partitionId()], pa.int64()), "chunk": pa.array([chunk], pa.int64()),
            "first": pa.array([first], pa.int64()), "n_ids": pa.array([len(flat)], pa.int64()),
            "doc_ids": pa.ListArray.from_arrays([0, len(size)], pa.concat_arrays(docs).cast(id_type)),
            "doc_sizes": pa.array([size], pa.list_(pa.int64())), "unit": pa.array([unit]),
            "planes": pa.array([pack_planes(flat, unit)], pa.list_(pa.binary())),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, first, docs, sizes, ids, held = 0, 0, [], [], [], 0
        for batch in batches:
            for at, found, bounds in encode_column(tokenizer, text_column(batch)):
                found, size = np.insert(found, bounds[1:], end_id), np.diff(bounds) + 1
                ends, low = np.cumsum(size), 0
                while low < len(size):
                    begin = ends[low] - size[low]
                    high = min(int(np.searchsorted(ends, begin + CHUNK_IDS - held)) + 1, len(size))
                    docs.append(batch.column(0).slice(at + low, high - low))
                    sizes.append(size[low:high])
                    ids.append(found[begin : ends[high - 1]])
                    held += int(ends[high - 1] - begin)
                    low = high
                    if held >= CHUNK_IDS:
                        yield row(chunk, first, docs, sizes, ids)
                        chunk, first, docs, sizes, ids, held = chunk + 1, first + held, [], [], [], 0
        if sizes:
            yield row(chunk, first, docs, sizes, ids)
    return run


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, unit: str = "bit") -> None:
    """Write the token ids of ``documents`` to a new folder ``path`` in ascending order of ``doc_id``.

    Each document's ids are followed by ``end_id``; a null or empty text has the end id alone. Repeated rows are
    written each, null ids come first, an empty table gives an empty folder. ``unit`` is "bit" or "byte".
    """
    kind = documents.schema["doc_id"].dataType
    ordered = documents.select("doc_id", "text").repartitionByRange(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id").sortWithinPartitions("doc_id")
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.simpleString()]
    ordered.mapInArrow(
        _chunk_batches(tokenizer, end_id, unit, id_type),
        f"shard long, chunk long, first long, n_ids long, doc_ids array<{kind.simpleString()}>, doc_sizes array<long>, "
        "unit string, planes array<binary>",
    ).write.option("compression", "uncompressed").parquet(path)


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            at = {name: batch.column(i)[k] for i, name in enumerate(batch.schema.names)}
            ids = unpack_planes(at["planes"].as_py(), at["n_ids"].as_py(), at["unit"].as_py())
            sizes = at["doc_sizes"].values.to_numpy()
            ends = np.cumsum(sizes)
            offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": at["doc_ids"].values, "start": at["first"].as_py() + ends - sizes, "n_tokens": sizes,
                "ids": pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
            })


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document; ``start`` counts the ids of all documents before it.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    chunks = spark.read.parquet(path)
    # One row for each file: the chunk index says how many ids lie before each.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return chunks.join(F.broadcast(before), "shard").select(
        (F.col("first") + F.col("before")).alias("first"), "n_ids", "doc_ids", "doc_sizes", "unit", "planes",
    ).mapInArrow(_read_batches, f"doc_id {kind}, start long, n_tokens long, ids binary")
