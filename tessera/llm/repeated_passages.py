"""Removal of passages that repeat across documents.

Texts are cut into sentences, and every run of at least three consecutive
sentences, and twenty words, is hashed. A run that occurs more than once
anywhere keeps its first place, by document and position; every sentence under
one of its other places is removed. Since the runs overlap, a long shared
passage goes as a whole, wherever it starts in its documents.

Sentences of many words, and texts without full stops, are cut further, behind
words that a checksum picks, or after eight words without one. So the cuts
inside a shared passage soon are the same, whatever stands before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .common import ROWS_AT_A_TIME, mark_members, reliable_checkpoint, table, text_bytes

SENTENCE = re.compile(rb"(?:[^\s.!?]++[ \t]*+)++")
WORD = re.compile(rb"[^\s.!?]+")
#: Sentences of more words are cut behind one word in ``PART``, and into parts of so many words at most.
LONG, PART = 16, 8
#: A run has at least so many sentences, and so many words.
RUN, RUN_WORDS = 3, 20
#: Of the polynomial hash of a run; odd, so that it has an inverse.
FACTOR = 0x9E3779B97F4A7C15


def sentence_starts(text: bytes) -> list[int]:
    """Where each sentence starts, then the length of the text."""
    starts = []
    for m in SENTENCE.finditer(text):
        starts.append(m.start())
        if len(m[0].split()) > LONG:
            cut = 0
            for n, word in enumerate(WORD.finditer(text, *m.span())):
                if n and (picked or n - cut == PART):
                    starts.append(word.start())
                    cut = n
                picked = crc32(word[0].lower()) % PART == 0
    return [*starts, len(text)]


def run_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First sentence, number of sentences and hash of each run, without regard to case and spacing.

    From every sentence on, the run takes ``RUN`` sentences and as many more
    as it needs to have ``RUN_WORDS`` words.
    """
    starts = sentence_starts(text)
    sentences = [text[a:b].lower().split() for a, b in pairwise(starts)]
    n = len(sentences)
    one = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s)) for s in sentences), np.uint64, n)
    words = np.concatenate([[0], np.cumsum(np.fromiter(map(len, sentences), np.int64, n))])
    start = np.arange(n)
    end = np.maximum(np.searchsorted(words, words[:-1] + RUN_WORDS), start + RUN)
    start, end = start[end <= n], end[end <= n]
    # Differences of running sums give the polynomial hash of any stretch, times factor ** start.
    powers, inverse = (np.cumprod(np.full(n + 1, f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(one * powers[:n])])
    run = (sums[end] - sums[start]) * inverse[start]
    return start.astype(np.int32), (end - start).astype(np.int32), run.view(np.int64)


def sentence_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, place, size, run``: first sentence, length and hash of every run."""
    source = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text_bytes().alias("_text"))
    out = T.StructType([source.schema["doc_id"], T.StructField("place", T.IntegerType()),
                        T.StructField("size", T.IntegerType()), T.StructField("run", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                found = [run_hashes(t) for t in part.column("_text").to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                    out.names)

    return source.mapInArrow(run, out)


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """``doc_id, sentences, first_doc_ids``: numbers of the sentences to remove
    from each document, and the documents where their passages stay."""
    runs = sentence_runs(docs)
    repeated = reliable_checkpoint(runs.groupBy("run").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("doc_id", "place")).alias("_first")).where("_n > 1").drop("_n"))
    # Most runs are unique, and only the others have to meet their first place.
    again = mark_members(runs, repeated.select("run"), ["run"], "_seen").where("_seen").join(repeated, "run") \
        .where(F.struct("doc_id", "place") != F.col("_first"))
    covered = again.select("doc_id", F.explode(F.sequence("place", F.col("place") + F.col("size") - 1)).alias("sentence"),
                           F.col("_first.doc_id").alias("first"))
    return covered.groupBy("doc_id").agg(F.sort_array(F.collect_set("sentence")).alias("sentences"),
                                         F.sort_array(F.collect_set("first")).alias("first_doc_ids"))


def cut(text: bytes, sentences: list[int]) -> tuple[str, list[dict]]:
    """The text without the numbered sentences, and the spans taken out, in code points.

    The white space behind a sentence goes with it.
    """
    starts = sentence_starts(text)
    kept, spans, at, chars = [], [], 0, 0
    for n in sorted(sentences):
        before, inside = (text[a:b].decode("utf-8", "replace") for a, b in ((at, starts[n]), (starts[n], starts[n + 1])))
        if before or not spans:
            spans.append({"start": chars + len(before), "end": chars + len(before)})
        spans[-1]["end"] += len(inside)
        kept.append(before)
        chars += len(before) + len(inside)
        at = starts[n + 1]
    return "".join(kept) + text[at:].decode("utf-8", "replace"), spans


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, first_doc_ids, removed, text`` for each document that loses something.

    ``text`` is what remains, ``removed`` the spans taken out. Every other
    document stays as it is and has no row, as have documents without an id.
    Rows that repeat an id count as one document, so they don't repeat each
    other; each gets its row. Of texts that are equal as a whole, all but the
    first lose every run they have.
    """
    hit = docs.select("doc_id", text_bytes().alias("_text")).join(repeated_sentences(docs).hint("shuffle_hash"), "doc_id")
    out = T.StructType([hit.schema["doc_id"], hit.schema["first_doc_ids"],
                        *T._parse_datatype_string("removed array<struct<start:long,end:long>>, text string").fields])
    made = to_arrow_schema(T.StructType(out.fields[2:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                rows = [cut(t, s) for t, s in zip(part.column("_text").to_pylist(), part.column("sentences").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("first_doc_ids"),
                     pa.array([s for _, s in rows], made.field("removed").type), pa.array([t for t, _ in rows], pa.string())],
                    out.names)

    return hit.mapInArrow(run, out)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, and their texts without them."""
    return without_repeats(table(spark, folder, "documents"))
