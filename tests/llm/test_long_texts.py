"""Long texts, clashing column names and rows that are judged where they are read."""

from __future__ import annotations

import random
import time
from collections import Counter

from tessera.llm import benchmark_leaks, exact_copies, near_copies, secret_scan, token_counts
from tessera.llm.benchmark_leaks import SHINGLE, ItemIndex
from tessera.llm.common import code_point_places, keep_texts


def _likeness(a: list[str], b: list[str]) -> float:
    one, other = (Counter(tuple(x[i:i + SHINGLE]) for i in range(len(x) - SHINGLE + 1)) for x in (a, b))
    return (one & other).total() / (one | other).total()


def test_leaks_equal_a_comparison_of_all_windows():
    chance = random.Random(5)
    for trial in range(30):
        known = [f"w{i}" for i in range(chance.choice((6, 40, 400)))]
        items = [[chance.choice(known) for _ in range(size)] for size in (20, 20, 45, 90)]
        words = [chance.choice(known + ["é"]) for _ in range(60)]
        for item in chance.sample(items, 3):
            part = list(item)
            part[chance.randrange(len(part))] = chance.choice(("changed", part[0]))
            words += part + [chance.choice(known) for _ in range(chance.randrange(30))]
        text = " ".join(words)
        starts = [0]
        for word in words:
            starts.append(starts[-1] + len(word) + 1)
        want = {}
        for n, item in enumerate(items):
            size = len(item)
            likeness, first = max((_likeness(words[at:at + size], item), -at) for at in range(len(words) - size + 1))
            if likeness >= 0.8:
                want[n] = (round(likeness, 9), starts[-first], starts[-first + size] - 1)
        index = ItemIndex([(n, " ".join(item)) for n, item in enumerate(items)], 0.8)
        assert {n: (round(p, 9), a, b) for n, p, a, b in index.leaks(text.encode())} == want, trial


def test_many_long_items_in_one_text_take_little_time():
    chance = random.Random(6)
    items = [(n, " ".join(f"w{chance.randrange(3000)}" for _ in range(1500))) for n in range(10)]
    index, text = ItemIndex(items, 0.8), " and ".join(t for _, t in items).encode()
    begun = time.process_time()
    assert [(n, p) for n, p, _, _ in index.leaks(text)] == [(n, 1.0) for n in range(10)]
    assert time.process_time() - begun < 5


def test_places_in_code_points():
    text = "añ→𝄞b".encode()
    assert code_point_places(text, [10, 0, 3, 1, 6, 3]) == {0: 0, 1: 1, 3: 2, 6: 3, 10: 4}
    # Made-up credentials.
    line = "é token=abc123def "
    found = secret_scan.Scanner(secret_scan.BASE_RULES).scan((line * 20_000).encode())
    assert [a for a, _, _ in found] == [2 + len(line) * i for i in range(20_000)]


def test_long_strings_are_counted_but_not_remembered(monkeypatch):
    counter = token_counts.TokenCounter.__new__(token_counts.TokenCounter)
    counter.whole = {}

    class Letters:
        def encode(self, text, add_special_tokens):
            return type("Encoding", (), {"ids": list(text)})

    counter.tokenizer = Letters()
    assert counter["a" * 1000] == 1000 and counter["abc"] == 3
    assert dict(counter) == {"abc": 3}


def test_columns_of_the_documents_may_have_any_name(spark):
    item = " ".join(f"item{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, "same  text", "a", 1, "x", 7), (2, "same text", "b", 2, "y", 8), (3, None, None, None, None, None), (4, item, "d", 4, "z", 9)],
        "doc_id long, text string, _row string, _key int, kept string, _norm long")
    found = {r.doc_id: r for r in exact_copies.copies(docs).collect()}
    assert {i: (r.keep_id, r.kept, r._row, r._key, r._norm) for i, r in found.items()} == {
        1: (1, True, "a", 1, 7), 2: (1, False, "b", 2, 8), 3: (3, True, None, None, None), 4: (4, True, "d", 4, 9)}
    rows = {tuple(r) for r in docs.collect()}
    second = next(r for r in rows if r[0] == 2)
    assert {tuple(r) for r in exact_copies.without_copies(docs).collect()} == rows - {second}
    assert {tuple(r) for r in near_copies.without_near_copies(docs).collect()} == rows - {second}
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in benchmark_leaks.without_leaks(docs, items).collect()} == {1, 2, 3}


def test_kept_rows_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, None, [1, None]), (None, "é", None), (3, "", [])], "doc_id long, text string, more array<int>")
    assert keep_texts(docs, lambda: lambda texts: [True] * len(texts)).collect() == docs.collect()
    assert [r.doc_id for r in keep_texts(docs, lambda: lambda texts: [t == b"" for t in texts]).collect()] == [1, 3]
    assert keep_texts(docs.limit(0), lambda: lambda texts: []).collect() == []
