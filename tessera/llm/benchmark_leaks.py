"""Benchmark passages that leaked into documents.

A sliding window as long as a benchmark item, in words, gets a SimHash
fingerprint, and an index over blocks of bits returns every item of that
length whose fingerprint differs in at most ``RADIUS`` bits: two fingerprints
that close agree on at least one of ``RADIUS + 1`` blocks. The candidates are
then compared exactly, by the weighted Jaccard similarity of their five-word
shingles, where a shingle weighs as often as it occurs.

Most windows need no fingerprint. To reach the similarity a window must hold
enough shingles that occur in some item, and running counts of those rule out
nearly all places of a clean text without losing one that could pass.

The items are the query set: they travel to the tasks in parts of bounded
size, each part in one pass over the documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import ROWS_AT_A_TIME, code_point_places, keep_texts, reliable_checkpoint, spaced, table, text_bytes, words_of

SHINGLE = 5
#: Bits in which the fingerprints of a window and an item may differ.
RADIUS = 11
#: Characters of benchmark text that are searched for in one pass.
PART_CHARS = 32_000_000


def _mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of unsigned integers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class ItemIndex:
    """Benchmark items by their words, shingles and fingerprint blocks."""

    def __init__(self, items: list[tuple[object, str]], similarity: float):
        self.similarity = similarity
        words = [words_of(text.encode()) for _, text in items]
        known = [i for i, w in enumerate(words) if len(w) >= SHINGLE]
        self.names = [items[i][0] for i in known]
        self.vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for i in known for w in words[i]), 1)}
        self.items = [np.array([self.vocabulary[w] for w in words[i]], np.uint64) for i in known]
        hashes = _mixed(np.arange(len(self.vocabulary) + 1, dtype=np.uint64) + np.uint64(1 << 40))
        #: +1 or -1 for each bit of a word's hash; words that no item has weigh nothing.
        self.signs = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int8) * 2 - 1
        self.signs[0] = 0
        self.shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(self.shingle_hashes, self.items)]))
        self.sizes = np.array([len(w) for w in self.items], np.int64)
        self.distinct_sizes = np.unique(self.sizes)
        self.prints = self.fingerprints(np.concatenate([np.zeros(0, np.uint64), *self.items]).astype(np.int64),
                                        np.cumsum(self.sizes) - self.sizes, self.sizes)
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = []
        for low, high in zip(edges, edges[1:]):
            keys = self.block_keys(self.prints, self.sizes, low, high)
            order = np.argsort(keys, kind="stable")
            self.blocks.append((low, high, keys[order], order))

    @staticmethod
    def shingle_hashes(words: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
        """A hash of the shingle at each place, by default at all."""
        places = np.arange(len(words) - SHINGLE + 1) if places is None else places
        total = words[places]
        for i in range(1, SHINGLE):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[places + i]
        return total

    @staticmethod
    def block_keys(prints: np.ndarray, sizes: np.ndarray, low: int, high: int) -> np.ndarray:
        block = (prints >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
        return (sizes.astype(np.uint64) << np.uint64(16)) | block

    def fingerprints(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(words) + 1, 64), np.int32)
        np.cumsum(self.signs[words], axis=0, out=sums[1:])
        return np.packbits(sums[starts + sizes] > sums[starts], axis=1).view(np.uint64).ravel()

    def near(self, prints: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, item) of one length within the radius."""
        pairs = []
        for low, high, keys, order in self.blocks:
            wanted = self.block_keys(prints, sizes, low, high)
            first, last = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            count = last - first
            window = np.repeat(np.arange(len(prints)), count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
            item = order[place]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[close] * len(self.items) + item[close])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.items))

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and sizes of the item-sized windows that could reach the similarity."""
        known, room = words > 0, len(words) - SHINGLE + 1
        places = np.flatnonzero(np.logical_and.reduce([known[i:i + room] for i in range(SHINGLE)]))
        hashes = self.shingle_hashes(words, places)
        at = np.minimum(np.searchsorted(self.shingles, hashes), len(self.shingles) - 1)
        places = places[self.shingles[at] == hashes]
        starts, sizes = [places[:0]], [places[:0]]
        for size in self.distinct_sizes:
            inside = size - SHINGLE + 1
            if self.similarity * inside > len(places):
                break
            if len(places) * inside < len(words):
                # A window that could pass starts less than its own length before a shared shingle.
                begin = np.unique((places[:, None] - np.arange(inside)).ravel())
                begin = begin[(begin >= 0) & (begin + size <= len(words))]
            else:
                begin = np.arange(len(words) - size + 1)
            held = np.searchsorted(places, begin + inside) - np.searchsorted(places, begin)
            begin = begin[held >= self.similarity * inside]
            starts.append(begin)
            sizes.append(np.full(len(begin), size))
        return np.concatenate(starts), np.concatenate(sizes)

    def leaks(self, text: bytes) -> Iterator[tuple[object, float, int, int]]:
        """(item, similarity, start, end) for the best window of each item found."""
        found = words_of(text)
        if len(found) < SHINGLE or not self.items:
            return
        words = np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.uint64, len(found))
        starts, sizes = self.windows(words)
        if not len(starts):
            return
        # Only the words under some window are summed up.
        edge = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + sizes, minlength=len(words) + 1)
        covered = np.cumsum(edge[:-1]) > 0
        place = np.cumsum(covered) - 1
        prints = self.fingerprints(words[covered].astype(np.int64), place[starts], sizes)
        window, item = self.near(prints, sizes)
        order = np.lexsort((starts[window], item))
        found_items, first = np.unique(item[order], return_index=True)
        best = [(i, *self.best_window(words, starts[window[near]].tolist(), self.items[i]))
                for i, near in zip(found_items.tolist(), np.split(order, first[1:]))]
        best = [b for b in best if b[1] >= self.similarity]
        if best:
            spans = [m.span() for m in re.finditer(rb"[^ ]+", spaced(text))]
            ends = [(spans[start][0], spans[start + int(self.sizes[i]) - 1][1]) for i, _, start in best]
            chars = code_point_places(text, (place for pair in ends for place in pair))
            for (i, likeness, _), (begin, end) in zip(best, ends):
                yield self.names[i], likeness, chars[begin], chars[end]

    @staticmethod
    def best_window(words: np.ndarray, starts: list[int], item: np.ndarray) -> tuple[float, int]:
        """The likeness and start of the item-sized window most like the item, the first of several.

        Likeness is the sum of the smaller over the sum of the larger shingle
        counts. Windows that overlap share most shingles, so the counts slide
        from each to the next.
        """
        inside = len(item) - SHINGLE + 1
        wanted = Counter(zip(*(item.tolist()[i:] for i in range(SHINGLE))))
        held: Counter = Counter()
        common, low, high, best = 0, 0, 0, (0.0, 0)
        for start in starts:
            if start >= high:
                held.clear()
                common, low, high = 0, start, start
            for shingle in _shingles(words, low, start):
                if held[shingle] <= wanted[shingle]:
                    common -= 1
                held[shingle] -= 1
            for shingle in _shingles(words, high, start + inside):
                if held[shingle] < wanted[shingle]:
                    common += 1
                held[shingle] += 1
            low, high = start, start + inside
            best = max(best, (common / (2 * inside - common), -start))
        return best[0], -best[1]


def _shingles(words: np.ndarray, first: int, last: int) -> Iterator[tuple[int, ...]]:
    """The shingles that start at ``first`` and up to ``last``, exclusive."""
    part = words[first:last + SHINGLE - 1].tolist() if last > first else []
    return zip(*(part[i:] for i in range(SHINGLE)))


def leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, similarity, start, end``: items found in whole documents.

    One row for each document and item, for the window most like the item;
    ``start`` and ``end`` are code points. Words are compared without case or
    punctuation. Items of fewer than five words, and null texts, match
    nothing. Repeated documents or items give repeated rows.
    """
    source = docs.select("doc_id", text_bytes().alias("_text"))
    out = T.StructType([source.schema["doc_id"], items.schema["item_id"], T.StructField("similarity", T.DoubleType()),
                        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    parts, found = _parts(items), None
    for number in range(parts):
        one = source.mapInArrow(_search(_part(items, parts, number), similarity, out), out)
        if parts > 1:
            one = reliable_checkpoint(one)  # lets go of this part's items before the next are read
        found = one if found is None else found.union(one)
    return found


def _parts(items: DataFrame) -> int:
    """Number of parts of about PART_CHARS characters each, however many items there are."""
    return 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS


def _part(items: DataFrame, parts: int, number: int) -> list[tuple[object, str]]:
    stated = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    return [tuple(r) for r in stated.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).collect()]


def _search(items: list[tuple[object, str]], similarity: float, out: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, similarity)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME).to_pydict()
                rows = [(doc, *leak) for doc, text in zip(part["doc_id"], part["_text"])
                        for leak in index.leaks(text)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                     schema=schema)
    return run


def without_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, each judged by its own text."""
    parts = _parts(items)
    for number in range(parts):
        docs = keep_texts(docs, _clean(_part(items, parts, number), similarity))
        if parts > 1:
            docs = reliable_checkpoint(docs)
    return docs


def _clean(items: list[tuple[object, str]], similarity: float):
    def start():
        index = ItemIndex(items, similarity)
        return lambda texts: [next(index.leaks(t), None) is None for t in texts]
    return start


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, and where."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
