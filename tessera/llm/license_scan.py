"""Licence notices in texts, found by patience alignment.

A stretch of text and a licence notice are aligned the way patience diff
aligns two files: words that occur once in both are anchors, the longest
chain of anchors in the same order on both sides is kept, and the gaps
between them are aligned in the same way. The share of the notice's words that
find a partner is its coverage, so notices with names filled in, words
changed or lines wrapped anew are still found.

Most notices lie in a stretch about as long as themselves, so those that hold
enough of the notice's words are aligned first. Into long notices much text may
have been inserted. They are looked for in ever longer stretches, up to the
whole text, where only words that stand together in both count: single words
of a notice turn up in any long text. Texts that lack the words altogether are
passed by.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import code_point_places, map_texts, spaced, table, words_of
from .license_texts import NOTICES


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest chain of pairs, given by first number, whose second numbers rise."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before[i] = ends[pile - 1] if pile else -1
        if pile == len(tops):
            tops.append(b)
            ends.append(i)
        else:
            tops[pile], ends[pile] = b, i
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Places in ``a`` and ``b`` of the words that patience alignment pairs up."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:  # equal ends need no anchor
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        chain = _longest_rising([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place])
        found += chain
        if chain:
            edges = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
            todo += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:]) if u > x + 1 and v > y + 1]
    return sorted(found)


#: Notices of at least so many words are also found with any amount of text between their parts.
LONG = 30
#: Words in a row that count as standing together.
TOGETHER = 4


def in_runs(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pairs that continue each other on both sides for ``TOGETHER`` words or more."""
    edges = [i for i in range(1, len(pairs)) if pairs[i] != (pairs[i - 1][0] + 1, pairs[i - 1][1] + 1)]
    return [p for a, b in zip([0, *edges], [*edges, len(pairs)]) if b - a >= TOGETHER for p in pairs[a:b]]


class Notice:
    def __init__(self, license: str, needed: str, text: str, coverage: float):
        self.license, self.needed, self.words = license, set(needed.encode().split()), words_of(text.encode())
        self.distinct = set(self.words)
        self.least = coverage * len(self.words)
        #: Words of a stretch that is aligned: the notice with some room for additions.
        self.stretch = len(self.words) + len(self.words) // 4

    def find(self, words: list[bytes], seen: set[bytes]) -> list[tuple[int, int, int]]:
        """(words found, first word, last word) of each place in a text where the notice stands."""
        if len(self.distinct - seen) > len(self.words) - self.least or not self.needed <= seen:
            return []
        held = np.concatenate([[0], np.cumsum(np.fromiter(map(self.distinct.__contains__, words), np.int64, len(words)))])
        start = np.arange(len(words))
        inside = held[np.minimum(start + self.stretch, len(words))] - held[:-1]
        # A notice begins with one of its words.
        likely = start[(inside >= self.least) & (held[1:] > held[:-1])]
        found, free = [], 0
        for at in likely.tolist():
            if at < free:
                continue
            part = words[at:at + self.stretch]
            pairs = align(part, self.words)
            if len(pairs) >= self.least and pairs[0][0] == 0 and self.needed <= {part[i] for i, _ in pairs}:
                free = at + pairs[-1][0] + 1
                found.append((len(pairs), at, free - 1))
        return found + self._find_parted(words, held, found) if len(self.words) >= LONG else found

    def _find_parted(self, words: list[bytes], held: np.ndarray, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Places where other text stands between parts of the notice.

        Stretches overlap by half, so each place lies within one that is at most
        four times as long; every length costs one pass over the text.
        """
        parted, size = [], 2 * self.stretch
        while size < 4 * len(words):
            for at in range(0, len(words), size // 2):
                end = min(at + size, len(words))
                if held[end] - held[at] < self.least or any(a < end and b >= at for _, a, b in found + parted):
                    continue
                pairs = in_runs(align(words[at:end], self.words))
                if len(pairs) >= self.least and self.needed <= {words[at + i] for i, _ in pairs}:
                    parted.append((len(pairs), at + pairs[0][0], at + pairs[-1][0]))
            size *= 2
        return parted


def find_notices(text: bytes, notices: list[Notice]) -> list[dict]:
    """Notices in a text by place; of overlapping ones the one of which most words are found."""
    words = words_of(text)
    seen = set(words)
    found = [(n_found, n_found / len(n.words), -first, n.license, last) for n in notices for n_found, first, last in n.find(words, seen)]
    if not found:
        return []
    spans = [m.span() for m in re.finditer(rb"[^ ]+", spaced(text))]
    chosen: list[tuple[int, int, float, str]] = []
    for _, share, first, license, last in sorted(found, reverse=True):
        if all(last < a or -first > b for a, b, _, _ in chosen):
            chosen.append((-first, last, share, license))
    chars = code_point_places(text, (place for a, b, _, _ in chosen for place in (spans[a][0], spans[b][1])))
    return [{"license": license, "coverage": share, "start": chars[spans[a][0]], "end": chars[spans[b][1]]}
            for a, b, share, license in sorted(chosen)]


def licenses(docs: DataFrame, notices: tuple[tuple[str, str, str], ...] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """``doc_id, license, coverage, start, end``: one row for each notice found.

    ``start`` and ``end`` are code points. Case and punctuation don't count.
    Documents without a notice, empty and null texts have no row; repeated
    rows have theirs each.
    """
    def start():
        known = [Notice(*n, coverage) for n in notices]
        return lambda texts: [(find_notices(t, known),) for t in texts]

    found = map_texts(docs, ["doc_id"], "text", start,
                      "found array<struct<license:string,coverage:double,start:long,end:long>>")
    return found.select("doc_id", F.inline("found"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses(table(spark, folder, "documents"))
