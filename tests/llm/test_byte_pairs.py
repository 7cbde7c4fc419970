"""Byte-pair encoding against the tiktoken library, and back to the text."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from tessera.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PRE_TOKEN, mergeable_ranks=byte_pairs.read_ranks(ranks_file), special_tokens={})


def texts() -> list[str | None]:
    """Made-up texts: null, empty, repeated, special strings, other scripts, and long runs without a break."""
    rnd = random.Random(3)
    return [None, "", " \n\t ", "It's 10,000 naïve tests…  ok", "It's 10,000 naïve tests…  ok", "a<|endoftext|>b", "日本語のテキスト 🙂",
            "a" * 70_001, " " * 5000 + "x", "".join(rnd.choice("abcde") for _ in range(50_000)),
            *("".join(rnd.choice("aabcé日 \n'st1_-.") for _ in range(rnd.randrange(60))) for _ in range(300))]


def test_round_trip(spark, ranks_file, library):
    stated = texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(stated)] + [(None, "no id", "x", "y")],
                                 "doc_id long, text string, ids string, bytes string")
    encoded = byte_pairs.encode(docs, ranks_file)
    found = {r.doc_id: r for r in byte_pairs.decode(encoded, ranks_file).collect()}
    assert len(found) == len(stated) + 1
    for i, text in enumerate(stated):
        assert found[i].ids == library.encode_ordinary(text or ""), text
        assert bytes(found[i].bytes).decode() == (text or "")
    assert byte_pairs.encode(docs.limit(0), ranks_file).collect() == []


def test_decoding_odd_ids(spark, ranks_file):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [5, None]), (4, [5, 10 ** 9])], "doc_id int, ids array<int>")
    found = {r.doc_id: r.bytes for r in byte_pairs.decode(rows.withColumn("bytes", rows.doc_id), ranks_file).collect()}
    assert found == {1: None, 2: b"", 3: None, 4: None}


def test_merges_take_the_leftmost_lowest_pair():
    ranks = {bytes([b]): b for b in b"ab"} | {b"aa": 200, b"ab": 201, b"aab": 202}
    assert byte_pairs.merge(b"aaab", ranks) == [200, 201]
    assert byte_pairs.merge(b"aaaaa", ranks) == [200, 200, ord("a")]
