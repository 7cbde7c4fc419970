"""Byte-level BPE: texts to token ids, and back.

A text is cut into pre-tokens, and the bytes of each are merged pair by pair,
always the leftmost pair of the lowest rank. To find that pair without looking
at all of them after every merge, a segment tree over the byte positions holds
the smallest (rank, position) of each stretch: its root is the next merge, and
a merge changes only the pairs on both sides of it, at the cost of the tree's
height. So even a pre-token of megabytes takes time in proportion to its
length, apart from that height.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import map_texts, table

#: How the vocabularies read here cut a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens of up to so many characters are remembered, and so many of them.
SHORT, REMEMBERED = 40, 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> id, from lines of a base64 token and its id. Lower ids merge first."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: In a segment tree: no pair begins here.
NONE = 1 << 62


def pair_tree(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Segment tree over the pairs of bytes of ``piece``, by where each begins.

    Half of its nodes are leaves, node 1 is the root, and the nodes below node
    i are 2i and 2i + 1. A pair's rank and position are one number, rank times
    the number of leaves plus position, so that the smallest is the leftmost
    pair of the lowest rank.
    """
    size = 1 << (len(piece) - 1).bit_length()
    found = [ranks.get(piece[i:i + 2]) for i in range(len(piece) - 1)]
    nodes = [NONE] * size + [NONE if r is None else r * size + i for i, r in enumerate(found)]
    nodes += [NONE] * (2 * size - len(nodes))
    for i in range(size - 1, 0, -1):
        left, right = nodes[2 * i], nodes[2 * i + 1]
        nodes[i] = left if left < right else right
    return nodes


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token. Every single byte must have a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of, nodes = len(piece), ranks.get, pair_tree(piece, ranks)
    size = len(nodes) // 2
    # Where the parts behind and before the one that begins at a position begin.
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while (node := nodes[1]) != NONE:
        at = node % size
        gone = after[at]
        end = after[at] = after[gone]
        # No pair begins inside the merged one. Its own value still is the smallest, so this can't reach the root.
        node, least = gone + size, NONE
        while nodes[node] != least:
            nodes[node] = least
            other = nodes[node ^ 1]
            least = other if other < least else least
            node >>= 1
        # The pair that begins with the merged one.
        rank = None
        if end < n:
            before[end] = at
            rank = rank_of(piece[at:after[end]])
        node, least = at + size, NONE if rank is None else rank * size + at
        nodes[node] = least
        while node > 1:
            other = nodes[node ^ 1]
            least = other if other < least else least
            node >>= 1
            nodes[node] = least
        # The pair that ends with it.
        if at:
            first = before[at]
            rank = rank_of(piece[first:end])
            node, least = first + size, NONE if rank is None else rank * size + first
            nodes[node] = least
            while node > 1:
                other = nodes[node ^ 1]
                least = other if other < least else least
                node >>= 1
                if nodes[node] == least:
                    break
                nodes[node] = least
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class Encoder(dict):
    """Pre-token -> its token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.pre_tokens = ranks, regex.compile(PRE_TOKEN).findall

    def __missing__(self, pre_token: str) -> list[int]:
        ids = merge(pre_token.encode(), self.ranks)
        if len(pre_token) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[pre_token] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, self.pre_tokens(text))), np.int32)


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, as ``array<int>``.

    ``ranks_file`` lies at the same path on every machine. Null and empty
    texts have no ids; special strings inside a text are ordinary text.
    Repeated rows are encoded each.
    """
    def start():
        encoder = Encoder(read_ranks(ranks_file))
        return lambda texts: [(encoder.encode(t.decode("utf-8", "replace")),) for t in texts]

    return map_texts(docs, ["doc_id"], "text", start, "ids array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The columns of ``encoded``, which has ``ids array<int>``, and ``bytes``, in the place of any column so named.

    A token may end inside a character, so the result is binary; cast it to
    a string where the ids are those of a whole text. Null ids give null, and
    so does a row that holds a null or an id the vocabulary lacks.
    """
    rows = encoded.drop("bytes")
    names = [*rows.columns, "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks_file).items()}
        for batch in batches:
            made = []
            for ids in batch.column("ids"):  # one text at a time, as ids take more room as Python objects
                try:
                    made.append(b"".join(map(tokens.__getitem__, ids.values.to_numpy(zero_copy_only=False).tolist())))
                except (AttributeError, KeyError):  # null ids, or one that is unknown
                    made.append(None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.binary())], names)

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("bytes", T.BinaryType())]))


def document_round_trips(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode(encode(table(spark, folder, "documents"), ranks_file), ranks_file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))
