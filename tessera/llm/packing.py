"""Packing of tokenised documents into training sequences of one length.

What matters for packing is only how many pieces there are of each length,
and that histogram has one entry per length however large the corpus. So the
plan is made from it alone:

1. enumerate the patterns of two or three lengths that fill a sequence to the
   last token;
2. fit how often to repeat each pattern by non-negative least squares, so
   that together they use up the histogram as nearly as possible;
3. round the repeat counts down to what is there;
4. pack what is left over by best fit, the longest first.

Patterns can use up short pieces that long ones would have needed later. So
plans that repeat them less often, or not at all, are made as well, and the one
with the fewest sequences is taken.

The tasks then number the pieces of each length, and the plan says for every
number which sequence it goes to and where in it.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .common import map_texts, reliable_checkpoint, table

CAPACITY = 2048
#: Words that a task remembers the ids of before it starts afresh, and their longest length in bytes.
REMEMBERED, SHORT = 500_000, 64


class ByteSigns(dict):
    """Code point -> the signs that stand for its UTF-8 bytes in a byte-level vocabulary."""

    def __missing__(self, code: int) -> str:
        found = self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return found


class WordIds(dict):
    """Word -> its token ids as little-endian unsigned 32-bit integers.

    For byte-level tokenizers that drop white space and case and never merge
    across white space or between letters and signs. So a text's ids are the
    ids of its words in a row, and a plain word, with or without a sign behind
    it, can go to the merges at once, past the steps that normalise and split.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize
        self.signs = {sign: self.encoded(sign) for sign in ("", *".,;:!?")}
        self.byte_signs = ByteSigns()

    def encoded(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters, sign = (text[:-1], text[-1]) if text[-1] in self.signs else (text, "")
        # Latin-1 letters are single code points in every normal form, and so are their small forms.
        if letters.isalpha() and (letters.isascii() or max(letters) < "\u0100"):
            found = self.get(word[:-1]) if sign else None
            if found is None:
                letters = letters.lower()
                merged = self.merge(letters if letters.isascii() else letters.translate(self.byte_signs))
                found = array("I", [t.id for t in merged]).tobytes()
            found += self.signs[sign]
        else:
            found = self.encoded(text)
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def text(self, text: bytes) -> bytes:
        if b"<|" not in text:  # special tokens are told by their case
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's tokens and ``end_id``.

    Only documents longer than ``capacity`` are cut, into pieces of that many
    tokens and a last one with the rest. ``start`` counts the document's
    tokens before the piece; ``ids`` are little-endian unsigned 32-bit
    integers. Null and empty texts consist of ``end_id`` alone.
    """
    last, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def start():
        words = WordIds(tokenizer_file)

        def cut(texts: list[bytes]) -> list[tuple]:
            whole = [words.text(t) + last for t in texts]
            return [([ids[i:i + width] for i in range(0, len(ids), width)],) for ids in whole]
        return cut

    cut = map_texts(docs, ["doc_id"], "text", start, "pieces array<binary>")
    return cut.select("doc_id", F.posexplode("pieces").alias("piece", "ids")).select(
        "doc_id", "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def fill_patterns(lengths: list[int], capacity: int) -> list[tuple[int, ...]]:
    """All patterns of two or three of the ``lengths`` that add up to ``capacity``."""
    there = set(lengths)
    pairs = [(a, capacity - a) for a in lengths if 2 * a >= capacity and capacity - a in there]
    triples = [(a, b, capacity - a - b) for a in lengths if 3 * a >= capacity for b in lengths
               if a >= b >= capacity - a - b > 0 and capacity - a - b in there]
    return pairs + triples


def fit_repeats(patterns: list[tuple[int, ...]], histogram: dict[int, int], sweeps: int = 4) -> list[float]:
    """Repeat counts x >= 0 that minimise the squared gap between the pieces
    that the patterns use and the histogram, by coordinate descent."""
    gap = defaultdict(float, histogram)
    x = [0.0] * len(patterns)
    for _ in range(sweeps):
        for i, pattern in enumerate(patterns):
            uses = {n: pattern.count(n) for n in pattern} if len(set(pattern)) < len(pattern) else dict.fromkeys(pattern, 1)
            step = sum(k * gap[n] for n, k in uses.items()) / sum(k * k for k in uses.values())
            step = max(step, -x[i])
            if step:
                x[i] += step
                for n, k in uses.items():
                    gap[n] -= k * step
    return x


class Plan:
    """Places for the pieces of each length: rows (length, first number, first sequence, offset).

    The piece with number ``first number + i`` goes to ``first sequence + i``.
    ``repeats`` says how often to use each pattern, as far as there are pieces.
    """

    def __init__(self, histogram: dict[int, int], capacity: int, repeats: dict[tuple[int, ...], int]):
        self.capacity, self.sequences = capacity, 0
        self.left = dict(histogram)
        self.used: dict[int, int] = defaultdict(int)
        self.slots: list[tuple[int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, how many)
        for pattern, wanted in sorted(repeats.items(), key=lambda item: -item[1]):
            n = min(wanted, *(self.left[a] // pattern.count(a) for a in pattern))
            if n:
                self.place(self.sequences, n, 0, pattern)
                self.sequences += n
        for length in sorted(self.left, reverse=True):
            self.best_fit(length)

    def place(self, sequence: int, n: int, offset: int, lengths: tuple[int, ...]) -> None:
        """Put pieces of ``lengths``, one behind the other, into each of ``n`` sequences."""
        for length in lengths:
            self.slots.append((length, self.used[length], sequence, offset))
            self.used[length] += n
            self.left[length] -= n
            offset += length

    def best_fit(self, length: int) -> None:
        """Pack what is left of one length where the least room remains."""
        while self.left[length]:
            free = min((f for f, groups in self.room.items() if f >= length and groups), default=None)
            if free is None:
                free = self.capacity
                sequence, n = self.sequences, -(-self.left[length] // (free // length))
                self.sequences += n
            else:
                sequence, n = self.room[free].pop()
            each = min(free // length, self.left[length])  # pieces for each sequence of the group
            full = min(n, self.left[length] // each)
            self.place(sequence, full, self.capacity - free, (length,) * each)
            self.room[free - each * length].append((sequence, full))
            if full < n:
                self.room[free].append((sequence + full, n - full))


def best_plan(histogram: dict[int, int], capacity: int, shares: tuple[float, ...] = (1.0, 0.5, 0.0)) -> Plan:
    """The plan with the fewest sequences of those that repeat the patterns as
    often as fitted, or ``shares`` of that. None is worse than best fit alone."""
    patterns = fill_patterns(sorted(n for n in histogram if n < capacity), capacity)
    repeats = fit_repeats(patterns, histogram)
    plans = [Plan(histogram, capacity, {p: n for p, r in zip(patterns, repeats) if (n := int(r * share + 0.5))})
             for share in shares]
    return min(plans, key=lambda plan: plan.sequences)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The columns of ``pieces``, then ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` from 1 to ``capacity``. Pieces lie in their
    sequence without gaps from offset 0. Repeated rows are packed each.
    """
    # Reading the checkpoint gives every piece the same partition and row number each time.
    stored = reliable_checkpoint(pieces).withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    counts = reliable_checkpoint(stored.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")))
    # One row for each length: capacity rows at most.
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}
    plan = best_plan(histogram, capacity)
    slots = np.array(sorted(plan.slots) or np.zeros((0, 4)), np.int64)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("_row")
    numbered = stored.withColumn("_place", F.row_number().over(within)).join(offsets, ["length", "_part"]) \
        .select(*pieces.columns, (F.col("_before") + F.col("_place") - 1).alias("_number"))
    return numbered.mapInArrow(_look_up(slots, pieces.columns),
                               numbered.select(*pieces.columns, F.lit(0).cast("long").alias("sequence_id"),
                                               F.lit(0).cast("long").alias("offset")).schema)


def _look_up(slots: np.ndarray, columns: list[str]):
    """Give each numbered piece the sequence and offset that the plan has for it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = (slots[:, 0] << 48) + slots[:, 1]
        for batch in batches:
            number = batch.column("_number").to_numpy(zero_copy_only=False)
            length = batch.column("length").to_numpy(zero_copy_only=False)
            slot = slots[np.searchsorted(first, (length << 48) + number, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(slot[:, 2] + number - slot[:, 1]), pa.array(slot[:, 3])],
                [*columns, "sequence_id", "offset"])
    return run


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer_file).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)


def document_packing(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_documents(table(spark, folder, "documents"),
                            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
