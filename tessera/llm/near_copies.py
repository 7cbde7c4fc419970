"""Near duplicates by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit set if that bit is set in over half of
the hashes of its word shingles, so texts that share most shingles differ in
few bits. To find all pairs within a small radius r without comparing all
pairs, each fingerprint is looked at through 2^(r+1) - 1 bit masks. Every bit
position has a nonzero code of r + 1 bits, and mask v keeps the positions
whose code has an odd overlap with v. Any r positions leave some v that
overlaps evenly with all their codes, so whatever r bits two fingerprints
differ in, one mask hides all of them and both land in the same bucket: no
pair within the radius is missed.

Equal fingerprints are one from the start, and a bucket passes on only as
many links as keep its near fingerprints connected, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import components
from .common import first_rows, map_texts, reliable_checkpoint, table

BITS = 64
#: Buckets with more fingerprints than this are dealt out again by finer keys.
CROWDED = 20_000
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_digest = partial(xxhash.xxh64_digest, seed=42)


def simhash(text: bytes, shingle: int = 3, at_a_time: int = 100_000) -> int:
    """Fingerprint of a UTF-8 text, as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros((8, 8), np.int64)
    for start in range(0, n, at_a_time):
        part = words[start:start + at_a_time + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.frombuffer(b"".join(map(_digest, map(b" ".join, runs))), np.uint8).reshape(-1, 8)
        ones += np.stack([np.bincount(hashes[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(ones.ravel() * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, print`` for every row."""
    return map_texts(docs, ["doc_id"], "text", lambda: lambda texts: [(simhash(t, shingle),) for t in texts],
                     "print long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one hides any ``radius`` positions."""
    codes = [1 + i % ((2 << radius) - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, 2 << radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def connect(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints reachable in steps of ``radius`` bits.

    Every fingerprint is reached once and then leaves the ones still to
    compare, so a dense group costs little more than its size.
    """
    left, roots, found = np.unique(prints), [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= radius
            if near.any():
                queue.extend(left[near])
                found.append(left[near])
                roots.append(np.full(len(found[-1]), root))
                left = left[~near]
    empty = np.zeros(0, prints.dtype)
    return np.concatenate([empty, *roots]), np.concatenate([empty, *found])


def _links(rows: DataFrame, radius: int) -> DataFrame:
    """``a, b`` of rows ``bucket, print`` that lie sorted by bucket in their partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bucket, held = None, []  # the last bucket may go on in the next batch
        for batch in batches:
            bucket = batch.column("bucket").to_numpy(zero_copy_only=False)
            prints = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else []
            links = []
            for start, end in zip(starts, [*starts[1:], len(bucket)]):
                if bucket[start] != open_bucket:
                    if held:
                        links.append(connect(np.concatenate(held), radius))
                    open_bucket, held = bucket[start], []
                held.append(prints[start:end])
            if links:
                yield as_batch(links)
        if held:
            yield as_batch([connect(np.concatenate(held), radius)])

    def as_batch(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ends = [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*links)]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``a, b``: links that connect all of the distinct ``print`` values within ``radius`` bits."""
    masks = F.array(*(F.lit(m).cast("long") for m in covering_masks(radius)))
    keyed = prints.select("print", F.posexplode(masks).alias("mask_no", "mask")) \
        .select("print", F.xxhash64("mask_no", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"))
    counted = keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).where("n > 1")
    usual = counted.where(F.col("n") <= CROWDED)
    # Of radius + 1 blocks of bits, at least one is the same in both of a pair.
    width = BITS // (radius + 1)
    blocks = F.array(*(F.xxhash64("bucket", F.lit(i), F.shiftrightunsigned("print", i * width).bitwiseAND(
        F.lit((1 << width) - 1))) for i in range(radius + 1)))
    crowded = counted.where(F.col("n") > CROWDED).select("print", F.explode(blocks).alias("bucket"))
    # Counting has already dealt out and sorted the rows of usual buckets.
    return _links(usual.select("bucket", "print").sortWithinPartitions("bucket"), radius).union(
        _links(crowded.repartition("bucket").sortWithinPartitions("bucket"), radius))


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links,
    null where no row of the component has an id. Empty texts have
    fingerprint 0 and are linked like any others.
    """
    prints = reliable_checkpoint(fingerprints(docs, shingle))
    distinct = reliable_checkpoint(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    groups = components(near_links(distinct.select("print"), radius)).withColumnRenamed("node", "print")
    grouped = reliable_checkpoint(distinct.join(groups, "print", "left")
                                  .select("print", "first", F.coalesce("component", "print").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest, "component").select("print", "component_id")
    return prints.join(labels, "print").select("doc_id", "print", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id."""
    return first_rows(docs, lambda rows: near_copies(rows, shingle, radius), "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_copies(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
