"""Byte-level BPE token ids from a file of ranks, and the texts that ids stand for.

The vocabulary is written as a sentencepiece BPE model: each token is a piece whose characters stand for single bytes,
and its score is the negative rank, so that pieces merge in the order of the ranks. Nothing is normalised. A text is
split by the pattern of its vocabulary, and each part is encoded by itself; ids are decoded by the inverse mapping.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from facetry.llm.text import Block, blocks, text_column
from facetry.llm.token_ids import PieceEncoder

#: The parts that merges never cross.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces remembered per worker process before it starts afresh.
REMEMBERED = 200_000
#: Bytes of decoded texts in one Arrow batch, at least one row each.
BATCH_BYTES = 16 << 20

#: The character for each byte: any that sentencepiece takes as ordinary letters.
_LETTERS = [chr(0x100 + byte) for byte in range(256)]
_TO_LETTERS = str.maketrans({byte: letter for byte, letter in enumerate(_LETTERS)})


def _spell(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_LETTERS)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (a line for each: base64 of its bytes, and its rank) in the order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path} leaves out ranks")
    return [ranks[rank] for rank in range(len(ranks))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model with ``tokens`` as its pieces; a piece's id is its rank, and unknown is the id after them."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_spell(token), score=-rank)
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class BytePairs(PieceEncoder):
    """Encodes blocks of text with the ranks in ``path``, each distinct piece once."""

    def __init__(self, path: str):
        self.added: list[bytes] = []
        self._forget()
        tokens = read_ranks(path)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.find_parts = regex.compile(PATTERN).findall

    def _forget(self) -> None:
        self.known, self.ids, self.ends = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after another, and how many each has."""
        parts = [self.find_parts(piece) for piece in pieces]
        data = [part.encode() for part in chain.from_iterable(parts)]
        # A part that is a token by itself is never merged from smaller ones.
        merged = iter(self.model.encode([_spell(part) for part in data if part not in self.ranks], num_threads=1))
        found = [[self.ranks[part]] if part in self.ranks else next(merged) for part in data]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        sizes = np.diff(np.append(0, ends)[np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))], prepend=0)
        return np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1])), sizes

    _encode_words = _encode_others = encode_pieces

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        found = super().encode(block)
        if len(self.known) > REMEMBERED:
            self._forget()
        return found


#: The codecs of this worker process, which its next tasks find again.
_encoders: dict[str, BytePairs] = {}
_tokens: dict[str, list[bytes]] = {}


def _encode_batches(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:
            _encoders[path] = BytePairs(path)
        for batch in batches:
            for block in blocks(text_column(batch), 2 << 20):
                ids, bounds = _encoders[path].encode(block)
                buffers = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                yield pa.record_batch({"doc_id": batch.column(0).slice(block.first, block.rows),
                                       "ids": pa.Array.from_buffers(pa.binary(), block.rows, buffers)})
    return run


def _decode_batches(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokens:
            _tokens[path] = read_ranks(path)
        token = _tokens[path].__getitem__
        for batch in batches:
            first, texts, size = 0, [], 0
            for row, ids in enumerate(batch.column(1), 1):
                texts.append(b"".join(map(token, np.frombuffer(ids.as_py(), "<u4").tolist())) if ids.is_valid else None)
                size += len(texts[-1] or b"")
                if size > BATCH_BYTES or row == batch.num_rows:
                    part = batch.slice(first, row - first)
                    yield pa.record_batch({"doc_id": part.column(0), "ids": part.column(1), "data": pa.array(texts, pa.binary())})
                    first, texts, size = row, [], 0
    return run


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` for every row: the token ids of its whole text as little-endian unsigned 32-bit integers.

    ``path`` is a rank file that every executor can read. No special tokens are added or looked for. A null or empty text
    has no ids. Repeated rows and null ids of documents stay as they are; other columns are ignored.
    """
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(_encode_batches(path), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with ``data``, the bytes that the ids stand for.

    A whole text comes back byte by byte. Ids cut in the middle of a character give bytes that aren't UTF-8, hence no text
    column. Null ids give null.
    """
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(_decode_batches(path), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, data binary")
