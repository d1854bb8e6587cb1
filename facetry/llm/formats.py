"""Formats of credentials, learnt as probabilistic automata from examples.

The examples form a prefix tree of character kinds. Working outward from its root, each state is merged into an
earlier one whose counts are statistically compatible (a Hoeffding bound on endings and on every transition, also in
what follows), which folds repetitions into loops. The automaton then says how likely any string is under the format.
"""

from __future__ import annotations

import math
from collections import Counter

_KINDS = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ"]
#: Kind of a character, and how many characters share it; a sign is a kind of its own.
KIND = {c: (str(k), len(group)) for k, group in enumerate(_KINDS) for c in group}


class Format:
    """A probabilistic automaton learnt from ``examples``; ``confidence`` is the error allowed in each comparison."""

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self.total, self.ends, self.next = [0], [0], [{}]
        for example, times in Counter(examples).items():
            state = 0
            self.total[0] += times
            for c in example:
                kind = KIND.get(c, (c, 1))[0]
                if kind not in self.next[state]:
                    self.next[state][kind] = len(self.total)
                    self.total.append(0)
                    self.ends.append(0)
                    self.next.append({})
                state = self.next[state][kind]
                self.total[state] += times
            self.ends[state] += times
        self._passed = {(s, k): self.total[t] for s, edges in enumerate(self.next) for k, t in edges.items()}
        self._merge_states()
        # The least likely example, per character, is the limit for new strings.
        self.limit = min((self.log_likelihood(e) / len(e) for e in set(examples) if e), default=math.inf)

    def _differ(self, n: int, of: int, m: int, other: int) -> bool:
        return abs(n / of - m / other) > self.bound * (of**-0.5 + other**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if a == b or not self.total[a] or not self.total[b]:
                continue
            if self._differ(self.ends[a], self.total[a], self.ends[b], self.total[b]):
                return False
            for kind in self.next[a].keys() | self.next[b].keys():
                if self._differ(self._passed.get((a, kind), 0), self.total[a], self._passed.get((b, kind), 0), self.total[b]):
                    return False
                if kind in self.next[a] and kind in self.next[b] and self.next[b][kind] != b:
                    pairs.append((self.next[a][kind], self.next[b][kind]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add state ``b``, the root of a tree, and all that follows it to ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.total[a] += self.total[b]
            self.ends[a] += self.ends[b]
            for kind, target in self.next[b].items():
                self._passed[a, kind] = self._passed.get((a, kind), 0) + self._passed[b, kind]
                if kind in self.next[a]:
                    pairs.append((self.next[a][kind], target))
                else:
                    self.next[a][kind] = target

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            border = [(s, k, t) for s in settled for k, t in self.next[s].items() if t not in settled]
            if not border:
                return
            state, kind, target = max(border, key=lambda x: self.total[x[2]])
            match = next((s for s in settled if self._compatible(s, target)), None)
            if match is None:
                settled.append(target)
            else:
                self.next[state][kind] = match
                self._fold(match, target)

    def log_likelihood(self, text: str) -> float:
        """The natural logarithm of the probability of ``text``; minus infinity if the format can't produce it."""
        state, value = 0, 0.0
        for c in text:
            kind, size = KIND.get(c, (c, 1))
            if kind not in self.next[state]:
                return -math.inf
            value += math.log(self._passed[state, kind] / self.total[state] / size)
            state = self.next[state][kind]
        return value + math.log(self.ends[state] / self.total[state]) if self.ends[state] else -math.inf

    def matches(self, text: str) -> bool:
        """Whether ``text`` is, per character, at least as likely as the least likely example."""
        return self.log_likelihood(text) >= self.limit * len(text)
