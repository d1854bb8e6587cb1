"""Token ids of whole columns of text, encoding each distinct piece of text once.

A byte-pair tokenizer first splits a text by a pattern and then encodes every part by itself. Cutting the text
only where that pattern must end a part therefore leaves the ids unchanged, and a distinct piece needs to be
encoded once per worker instead of once per occurrence.

Cuts: before white space that follows something else; on both sides of white space other than a blank that comes
right before something else, as it joins neither; and between an ASCII letter and ASCII punctuation. Both tokenizer families this module is
used with (byte-level parts with a leading blank, and lower-cased parts without white space) split there.

A tokenizer takes its added tokens, such as an end-of-text mark, out of a text before anything else. Each is a piece
here, and the text between two of them is cut like a text of its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from facetry.llm.text import SPACE, Block, blocks

#: Pieces remembered per worker process; those met later are encoded each time.
REMEMBERED = 1_000_000

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SOLID = (_BYTES > 32) & (_BYTES < 127)
#: One bit for each kind of byte: ASCII letter, ASCII punctuation, any other than white space in ASCII, white
#: space, white space other than a blank, and first byte of a two-byte character none of which is white space.
_KINDS = (_LETTER * 1 | (_SOLID & ~_LETTER & ~_DIGIT) * 2 | _SOLID * 4 | SPACE * 8 | (SPACE & (_BYTES != 32)) * 16
          | ((_BYTES >= 0xC3) & (_BYTES <= 0xDF)) * 32).astype(np.uint8)


def _cuts(block: Block) -> np.ndarray:
    """Byte positions at which a new piece begins, each row's first byte included."""
    kinds = _KINDS[block.data]
    if len(kinds) == 0:
        return np.zeros(0, np.int64)
    before, here = kinds[:-1], kinds[1:]
    ended = before & 4
    ended[1:] |= kinds[:-2] & 32
    alone = ((before & 16) != 0) & ((here & 4) != 0)
    alone[block.offsets[(block.offsets > 0) & (block.offsets < len(kinds))] - 1] = False
    cut = np.zeros(len(kinds), bool)
    cut[1:] = alone | (ended != 0) & ((here & 8) != 0) | ((before & 1) != 0) & ((here & 2) != 0)
    cut[:-1] |= alone
    cut[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes columns with the tokenizer in ``path``; added tokens in a text get their own ids, as the tokenizer does."""

    #: Stands between words encoded in one call. It never joins letters, and is one id in any vocabulary.
    MARK = " |"

    def __init__(self, path: str):
        # Spark runs one task per core, and threads started in a forked worker would wait for ever.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.normalized or t.single_word or t.lstrip or t.rstrip for t in added):
            raise ValueError(f"{path} has added tokens that are not matched exactly as written")
        #: The longest of the added tokens that begin at one place counts.
        self.added = sorted((t.content.encode() for t in added), key=len, reverse=True)
        self.find_added = re.compile(b"|".join(map(re.escape, self.added)))
        (self.mark,) = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of pieces that are letters with at most one blank before them."""
        texts = [self.MARK + self.MARK.join(words[k : k + 1000]) for k in range(0, len(words), 1000)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.concatenate([*found, np.zeros(0, np.uint32)])
        marks = flat == self.mark
        return flat[~marks], np.diff(np.append(np.flatnonzero(marks), len(flat))) - 1

    def _encode_others(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def _places(self, pieces: list[str]) -> np.ndarray:
        """For each piece its place in the store, encoding those not yet there."""
        known = self.known
        missing = [p for p in pieces if p not in known]
        words = [p for p in missing if (p[1:] if p[0] == " " else p).isalpha()]
        others = [p for p in missing if not (p[1:] if p[0] == " " else p).isalpha()]
        for new, encode in ((words, self._encode_words), (others, self._encode_others)):
            if new:
                flat, sizes = encode(new)
                known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new)), strict=True))
                self.ids = np.concatenate([self.ids, flat])
                self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        places = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
        if len(known) > REMEMBERED:
            for p in missing:
                del known[p]
        return places

    def _piece_starts(self, block: Block) -> np.ndarray:
        """Byte positions at which a new piece begins, with each added token as one piece."""
        data = block.data.tobytes()
        if not any(token in data for token in self.added):
            return _cuts(block)
        spans = np.array([at for a, b in pairwise(block.offsets.tolist())
                          for found in self.find_added.finditer(data, a, b) for at in found.span()], np.int64)
        cuts = _cuts(Block(block.first, block.data, np.union1d(block.offsets, spans)))
        before = np.searchsorted(spans, cuts, side="right")
        inside = before % 2 == 1
        inside[inside] = spans[before[inside] - 1] < cuts[inside]
        return cuts[~inside]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows one after another, and where each row begins among them."""
        cuts = self._piece_starts(block)
        if len(cuts) == 0:
            return np.zeros(0, np.uint32), np.zeros(block.rows + 1, np.int64)
        offsets = pa.py_buffer(np.append(cuts, len(block.data)).astype(np.int64))
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts), offsets, pa.py_buffer(np.ascontiguousarray(block.data))).dictionary_encode()
        place = self._places(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        first = self.ends[place]
        sizes = self.ends[place + 1] - first
        ends = np.cumsum(sizes)
        within = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
        ids = self.ids[np.repeat(first, sizes) + within]
        if len(self.ends) > 2 * REMEMBERED:  # pieces no longer known take most of the store
            self.known, self.ids, self.ends = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)
        bounds = np.concatenate([[0], ends])[np.searchsorted(cuts, block.offsets)]
        return ids, bounds


_encoders: dict[str, PieceEncoder] = {}


def encode_column(path: str, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, ids, bounds)`` for each block of the column; the encoder stays for the worker's next task."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    for block in blocks(column, 8 << 20):
        yield block.first, *_encoders[path].encode(block)
