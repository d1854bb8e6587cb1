"""Words written to evade filters, such as ``1d10t``, ``s t u p i d`` or ``looooser``, restored by Viterbi decoding.

Each character of a suspicious piece offers the letters it may stand for, and each repetition one letter or two. The
path through this lattice that a character trigram model finds likeliest is the restored word. Between letters set apart
the path may also begin a new word, so that ``a l o s e r`` is two words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from facetry.llm.text import SPACE, Block, find_words

#: What a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "l", "+": "t", "*": "aeiou"}
SEPARATORS = ".-_ "
_EDGE = SEPARATORS + ",?#%&;:()\"'"
#: Longer pieces seldom come again, so what they restore to isn't remembered.
REMEMBERED = 32

_BYTES = np.arange(256)
LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_SIGN = np.isin(_BYTES, [ord(c) for c in STANDS_FOR])
#: Signs that may end a disguised word; the others mostly end a sentence or a note.
_LAST = np.isin(_BYTES, [ord(c) for c in STANDS_FOR if c not in "!|+*"])
_BETWEEN = np.isin(_BYTES, [ord(c) for c in SEPARATORS.strip()])

#: Symbols of the character model: 0 for anything but a letter, 1 to 26 for a to z, 27 for letters outside ASCII.
SYMBOLS = 28
SYMBOL = np.where(_BYTES >= 128, 27, np.where(LETTER, (_BYTES | 32) - 96, 0)).astype(np.int64)


def suspicious_pieces(block: Block) -> tuple[np.ndarray, list[str]]:
    """Row and text of each piece that may hide a word: signs beside letters, triple letters, letters set apart."""
    data, pieces = block.data, find_words(block, ~SPACE)
    if len(data) < 3 or len(pieces.starts) == 0:
        return np.zeros(0, np.int64), []
    letter, sign = LETTER[data], _SIGN[data]
    marked = np.zeros(len(data), bool)
    marked[:-1] = sign[:-1] & letter[1:] | letter[:-1] & _LAST[data[1:]]
    marked[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    apart = letter[:-2] & _BETWEEN[data[1:-1]] & letter[2:]
    marked[:-4] |= apart[:-2] & apart[2:]
    at = np.unique(np.searchsorted(pieces.starts, np.flatnonzero(marked), side="right") - 1)
    lengths = pieces.ends - pieces.starts
    at = at[lengths[at] > 2]
    # Runs of three or more single characters of one row are one piece.
    single = (lengths == 1) & (letter | sign)[pieces.starts]
    rows = pieces.rows()
    new_run = np.ones(len(single), bool)
    new_run[1:] = ~single[1:] | ~single[:-1] | (rows[1:] != rows[:-1])
    begins = np.flatnonzero(new_run)
    sizes = np.diff(np.append(begins, len(single)))
    begins, sizes = begins[sizes >= 3], sizes[sizes >= 3]
    first = np.concatenate([pieces.starts[at], pieces.starts[begins]])
    last = np.concatenate([pieces.ends[at], pieces.ends[begins + sizes - 1]])
    text = data.tobytes()
    found = [text[a:b].decode("utf-8", "replace") for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    return np.concatenate([rows[at], rows[begins]]), found


def _symbol(c: str) -> int:
    return 0 if not c.isalpha() else ord(c) - 96 if "a" <= c <= "z" else 27


class Restorer:
    """Restores words under the trigram counts of a corpus (``SYMBOLS`` cubed, by first, second and third symbol)."""

    def __init__(self, counts: np.ndarray):
        cube = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
        self.score = np.log(cube / cube.sum(axis=2, keepdims=True)).tolist()
        self._remembered = lru_cache(200_000)(self._readings)

    def restore(self, piece: str) -> str:
        """The piece as one word."""
        return self._likeliest(piece, as_written=False)

    def readings(self, piece: str) -> str:
        """The piece as one word and, if that differs, as words with the double letters that it has."""
        return self._remembered(piece) if len(piece) <= REMEMBERED else self._readings(piece)

    def _readings(self, piece: str) -> str:
        return " ".join(dict.fromkeys((self.restore(piece), self._likeliest(piece, as_written=True))))

    def _likeliest(self, piece: str, as_written: bool) -> str:
        # Each run is a character, how often it stands there, and whether it and its repetitions are set apart.
        runs: list[tuple[str, int, bool, bool]] = []
        last, apart = "", False
        for c in piece.lower().lstrip(_EDGE).rstrip(_EDGE + "!|+*"):
            if c in SEPARATORS or c.isspace():
                apart = True
                continue
            if c.isalpha() or c in STANDS_FOR:
                if c == last:
                    runs[-1] = (c, runs[-1][1] + 1, runs[-1][2], runs[-1][3] or apart)
                else:
                    runs.append((c, 1, apart and bool(runs), False))
            last, apart = c, False
        # A path is its score and a chain of the options taken, the last first.
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for c, times, before, between in runs:
            options = []
            for o in STANDS_FOR.get(c, c):
                options += [o] if times == 1 else [o * 2] if times == 2 and as_written else [o, o * 2]
                if as_written and between:
                    options.append(f"{o} {o}")
            if as_written and before:
                options += [" " + option for option in options]
            following: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (total, taken) in paths.items():
                for option in options:
                    p, q, value = a, b, total
                    for letter in option:
                        s = _symbol(letter)
                        value += self.score[p][q][s]
                        p, q = q, s
                    if (p, q) not in following or value > following[p, q][0]:
                        following[p, q] = (value, (option, taken))
            paths = following
        a, b = max(paths, key=lambda state: paths[state][0] + self.score[state[0]][state[1]][0])
        taken, found = paths[a, b][1], []
        while taken:
            option, taken = taken
            found.append(option)
        return "".join(reversed(found))
