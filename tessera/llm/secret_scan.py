"""Secrets in texts, found by one automaton for all rules.

The rules are regular expressions over ASCII. All of them, read backwards,
are compiled into a single deterministic automaton by subset construction,
which is then minimised and laid out as one transition array. One pass over
the bytes of a text, from its end, so gives every place where a match of any
rule starts. Only from those places a rule's own small automaton runs forward
to find where its longest match ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_parser

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import code_point_places, map_texts, table


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched leftmost, longest and without overlaps; a match
    counts only if it also is a match of ``keep`` (by default it always is)."""

    kind: str
    pattern: str
    keep: str | None = None


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
#: The kinds that every scan reports.
BASE_RULES = (
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{6,}"),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats of well-known services and files.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", r"gh[pousr]_[A-Za-z0-9]{30,}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]+", r"xox[abeprs]-[A-Za-z0-9-]{20,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


class Nfa:
    """States with byte sets on their edges, built from parsed expressions."""

    def __init__(self, backwards: bool = False):
        self.backwards = backwards
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []  # steps that read nothing

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, pattern: str, start: int) -> int:
        """Append a pattern behind ``start``; the state where it has matched."""
        return self._sequence(regex_parser.parse(pattern), start, False)

    def _sequence(self, items: Iterable, at: int, any_case: bool) -> int:
        for op, value in reversed(list(items)) if self.backwards else items:
            at = self._item(str(op), value, at, any_case)
        return at

    def _item(self, op: str, value, at: int, any_case: bool) -> int:
        if op == "SUBPATTERN":
            _, on, _, inner = value
            return self._sequence(inner, at, any_case or bool(on & re.IGNORECASE))
        end = self.state()
        if op == "BRANCH":
            for branch in value[1]:
                self.free[self._sequence(branch, at, any_case)].append(end)
        elif op == "MAX_REPEAT":
            least, most, inner = value
            for _ in range(least):
                at = self._sequence(inner, at, any_case)
            if most == regex_parser.MAXREPEAT:
                again = self.state()
                self.free[at].append(again)
                self.free[self._sequence(inner, again, any_case)].append(again)
                at = again
            else:
                for _ in range(most - least):
                    self.free[at].append(end)
                    at = self._sequence(inner, at, any_case)
            self.free[at].append(end)
        else:
            self.edges[at].append((self._bytes(op, value, any_case), end))
        return end

    @staticmethod
    def _bytes(op: str, value, any_case: bool) -> frozenset[int]:
        found = set()
        for kind, v in value if op == "IN" else [(op, value)]:
            if str(kind) == "LITERAL":
                found.add(v)
            elif str(kind) == "RANGE":
                found.update(range(v[0], v[1] + 1))
            else:
                raise ValueError(f"rules can't use {kind}")
        if any_case:
            found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
        if max(found) > 127:
            raise ValueError("rules are for ASCII only")
        return frozenset(found)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        reached, todo = set(states), list(states)
        while todo:
            new = [t for t in self.free[todo.pop()] if t not in reached]
            reached.update(new)
            todo += new
        return frozenset(reached)


class Automaton:
    """A minimal deterministic automaton over several patterns.

    ``table[state + byte_class]`` is the next state, where states are
    multiples of the number of byte classes; those from ``accepting`` on have
    ``labels``: the numbers of the patterns that match there.
    """

    def __init__(self, patterns: list[str], anywhere: bool = False, backwards: bool = False):
        nfa = Nfa(backwards)
        start = nfa.state()
        ends = {nfa.add(p, start): i for i, p in enumerate(patterns)}
        sets = sorted({s for edges in nfa.edges for s, _ in edges}, key=sorted)
        kinds: dict[tuple[bool, ...], int] = {}
        self.classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
        sample = [self.classes.index(c) for c in range(len(kinds))]

        first = nfa.closure([start])
        number, todo, steps, labels = {first: 0}, [first], [], []
        for states in todo:  # grows while new sets of states turn up
            labels.append(frozenset(ends[s] for s in states if s in ends))
            row = []
            for byte in sample:
                after = nfa.closure({t for s in states for chars, t in nfa.edges[s] if byte in chars})
                after = after | first if anywhere else after
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                row.append(number[after])
            steps.append(row)
        self._minimise(np.array(steps), labels, number.get(frozenset(), -1))

    def _minimise(self, steps: np.ndarray, labels: list[frozenset[int]], dead: int) -> None:
        """Merge states that no input can tell apart, accepting ones last."""
        names = sorted(set(labels), key=lambda x: (len(x), sorted(x)))
        group = np.array([names.index(x) for x in labels])
        while True:
            _, finer = np.unique(np.column_stack([group, group[steps]]), axis=0, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == group.max():
                break
            group = finer
        _, sample = np.unique(finer, return_index=True)
        order = sorted(range(len(sample)), key=lambda g: len(labels[sample[g]]) > 0)
        place = np.argsort(order)
        width = steps.shape[1]
        self.start = int(place[finer[0]]) * width
        self.dead = int(place[finer[dead]]) * width if dead >= 0 else -1
        self.table = [int(place[finer[t]]) * width for g in order for t in steps[sample[g]]]
        self.labels = {n * width: labels[sample[g]] for n, g in enumerate(order) if labels[sample[g]]}
        self.accepting = min(self.labels, default=len(self.table))

    def longest(self, text: bytes, start: int) -> tuple[int, frozenset[int]]:
        """The last end of a match that begins at ``start``, and what matches there."""
        state, end, found = self.start, start, frozenset()
        for at in range(start, len(text)):
            state = self.table[state + self.classes[text[at]]]
            if state == self.dead:
                break
            if state >= self.accepting:
                end, found = at + 1, self.labels[state]
        return end, found


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.starts = Automaton([r.pattern for r in rules], anywhere=True, backwards=True)
        self.ends = [Automaton([r.pattern, *([r.keep] if r.keep else [])]) for r in rules]

    def scan(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule number) of all matches in code points, by start, then rule."""
        step, accepting, state = self.starts.table, self.starts.accepting, self.starts.start
        hits = [(at, state) for at, kind in enumerate(text[::-1].translate(self.starts.classes), 1)
                if (state := step[state + kind]) >= accepting]
        free, found = [0] * len(self.rules), []
        for at, state in reversed(hits):
            start = len(text) - at
            for rule in self.starts.labels[state]:
                if start >= free[rule]:
                    free[rule], matched = self.ends[rule].longest(text, start)
                    if len(matched) == 1 + (self.rules[rule].keep is not None):
                        found.append((start, free[rule], rule))
        found.sort(key=lambda x: (x[0], x[2]))
        if found and not text.isascii():
            chars = code_point_places(text, (start for start, _, _ in found))
            found = [(chars[start], chars[start] + end - start, rule) for start, end, rule in found]
        return found


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """``doc_id, secrets`` for every row.

    ``secrets`` lists kind, start and end (code points, end exclusive) of each
    match by start, then in the order of the rules; it is empty for clean,
    empty and null texts. Matches of different kinds may overlap.
    """
    scanner = Scanner(rules)

    def start():
        return lambda texts: [([{"kind": rules[r].kind, "start": a, "end": b} for a, b, r in scanner.scan(t)],)
                              for t in texts]

    return map_texts(docs, ["doc_id"], "text", start, "secrets array<struct<kind:string,start:long,end:long>>")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each base kind, and where all of them are."""
    found = secrets(table(spark, folder, "documents"))
    base = [r.kind for r in BASE_RULES]
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
