"""Corpus operators on small made-up texts, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tessera.llm import (benchmark_leaks, exact_copies, license_scan, near_copies, packing, repeated_passages,
                         secret_scan, token_counts, toxicity, url_filter)

SCHEMA = "doc_id long, text string, length string, _text string, kept string"
WORDS = [f"{a}{b}" for a in "river stone cloud maple ember frost".split() for b in "ing er ly ness ful ward".split()]


def prose(seed: int, n: int) -> str:
    """Made-up sentences of eight words."""
    rnd = random.Random(seed)
    words = [rnd.choice(WORDS) for _ in range(n)]
    return " ".join(w + "." * (i % 8 == 7) for i, w in enumerate(words))


#: Odd rows: null and empty texts, only white space, a repeated row, a null id, one long text.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "Été, naïve 日本 text!"), (4, "Été, naïve 日本 text!"), (None, "no id"),
       (5, prose(5, 30_000)), (6, "a  b\nc"), (7, "a b c"), (8, "A b c")]


def frame(spark, rows):
    """Documents with further columns whose names the operators might use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_exact_copies(spark):
    found = exact_copies.copies(frame(spark, ODD).select("doc_id", "text"))
    assert rows(found, "doc_id", "keep_id", "group_size", "kept") == sorted(
        [(1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True), (4, 4, 2, True), (4, 4, 2, False), (None, None, 1, True),
         (5, 5, 1, True), (6, 6, 2, True), (7, 6, 2, False), (8, 8, 1, True)], key=repr)
    left = exact_copies.without_copies(frame(spark, ODD))
    assert left.columns == ["doc_id", "text", "length", "_text", "kept"]
    assert rows(left, "doc_id") == sorted([(1,), (3,), (4,), (None,), (5,), (6,), (8,)], key=repr)
    assert exact_copies.copies(frame(spark, []).select("doc_id", "text")).collect() == []


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_copies_match_all_pairs(spark):
    base = prose(1, 400)
    docs = [*ODD, *((20 + i, base + " " + prose(100 + i, i)) for i in range(12)), (50, prose(2, 400))]
    found = near_copies.near_copies(frame(spark, docs))
    prints = {i: slow_fingerprint(t) for i, t in docs}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and a is not None and b is not None:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.print & (1 << 64) - 1 for r in found.collect()} == prints
    assert {r.doc_id: r.component_id for r in found.collect()} == group
    assert near_copies.near_copies(frame(spark, [])).collect() == []


def test_masks_hide_any_three_bits():
    masks = near_copies.covering_masks(3)
    rnd = random.Random(0)
    for _ in range(3000):
        bits = sum(1 << b for b in rnd.sample(range(64), 3))
        assert any(m & bits == 0 for m in masks)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CROWDED", 3)
    rnd = random.Random(4)
    prints = {sum(1 << b for b in rnd.sample(range(63), rnd.randrange(4))) for _ in range(40)}
    links = near_copies.near_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    reached, todo = {0}, [0]
    near = [(r.a, r.b) for r in links.collect()]
    assert all((a ^ b).bit_count() <= 6 for a, b in near)
    while todo:
        x = todo.pop()
        new = {b if a == x else a for a, b in near if x in (a, b)} - reached
        reached |= new
        todo += new
    assert reached >= prints


def test_benchmark_leaks(spark):
    item, short = prose(7, 60), "too few words here"
    changed = item.replace(item.split()[30], "altered", 1)
    docs = [*ODD, (10, prose(8, 200) + " " + item.upper() + " " + prose(9, 50)), (11, prose(10, 90) + "\n" + changed),
            (12, prose(11, 500)), (13, item[:len(item) // 2])]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id int, text string")
    found = benchmark_leaks.leaks(frame(spark, docs), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(10, 1), (11, 1)]
    spans = {r.doc_id: dict(docs)[r.doc_id][r.start:r.end] for r in found}
    assert spans == {10: item.upper().rstrip("."), 11: changed.rstrip(".")}
    left = benchmark_leaks.without_leaks(frame(spark, docs), items)
    assert left.count() == len(docs) - 2
    assert benchmark_leaks.leaks(frame(spark, docs), items.limit(0)).collect() == []


def test_benchmark_parts_find_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(i, 40)) for i in range(8)], "item_id int, text string")
    docs = frame(spark, [(i, prose(50 + i, 80) + " " + prose(i, 40)) for i in range(8)])
    monkeypatch.setattr(benchmark_leaks, "PART_CHARS", 500)
    assert rows(benchmark_leaks.leaks(docs, items), "doc_id", "item_id") == [(i, i) for i in range(8)]


def test_packing_round_trip(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    docs = [*ODD, *((100 + i, prose(i, i * 7)) for i in range(200))]
    pieces = packing.token_pieces(frame(spark, docs), file)
    packed = packing.pack(pieces.where("doc_id IS NOT NULL AND doc_id <> 4")).collect()
    for doc, text in docs:
        if doc not in (None, 4):
            own = sorted((r for r in packed if r.doc_id == doc), key=lambda r: r.piece)
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
            assert b"".join(r.ids for r in own) == np.array(ids, "<u4").tobytes()
            assert [r.start for r in own] == list(range(0, len(ids), 2048))
    full = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == full.get(r.sequence_id, 0)
        full[r.sequence_id] = r.offset + r.length
    assert max(full.values()) <= 2048
    assert len(full) <= 1 + sum(full.values()) / 2048 * 1.02
    assert packing.packed_documents(frame(spark, []), file).collect() == []
    assert packing.packed_documents(frame(spark, docs), file).count() == len(packed) + 3


def test_token_counts_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    docs = [*ODD, (9, "it's <|endoftext|> 12  \n\n x"), (10, "<|endoftext|><|endoftext|>")]
    want = [(i, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in docs]
    assert rows(token_counts.token_counts(frame(spark, docs), file), "doc_id", "n_tokens") == sorted(want, key=repr)


def test_secrets(spark):
    # Invented credentials.
    docs = [*ODD, (9, "é Password: 'hunter22' token=abc secret=token:abcdefgh"), (10, "AKIA" + "Z9" * 8 + " " + "0af1" * 6),
            (11, "AKIA123 deadbeef passwd=12345")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.secrets(frame(spark, docs)).collect()}
    assert found.pop(9) == [("assign", 2, 21)]
    assert found.pop(10) == [("access", 0, 20), ("hex", 21, 45)]
    assert len(found) == len({i for i, _ in docs}) - 2 and not any(found.values())


def test_secrets_of_stored_documents(spark, sf0001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    patterns = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for r in secret_scan.document_secrets(spark, sf0001).collect():
        want = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, p) in enumerate(patterns.items())
                      for m in re.finditer(p, docs[r.doc_id]) if len(m[1]) >= least[kind])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(n == k for _, n, _ in want) for k in range(3)]
        assert r.base_sha256 == hashlib.sha256(",".join(s for *_, s in want).encode()).hexdigest()


def test_scanner_equals_regular_expressions():
    scanner = secret_scan.Scanner(secret_scan.BASE_RULES)
    keys = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rnd = random.Random(1)
    parts = ["token", "secret", "API_KEY", "AKIA", "=", ":", '"', " ", "a1b2c3d4e5f6", "ABCDEF123456", "é", ".", "\n"]
    for _ in range(5000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(14)))
        want = [(m.start(), m.end(), 0) for m in keys.finditer(text) if len(m[1]) >= 6]
        want += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert scanner.scan(text.encode()) == sorted(want, key=lambda x: (x[0], x[2]))


def test_url_verdicts(spark):
    urls = [(1, "http://A.Example.ORG/es/1?x"), (2, "https://x.com/fr/"), (3, "http://x.com/de/9#a"), (4, None), (5, "org/"),
            (6, "http://best-casino-pills.net/win"), (7, "https://garden-library.net/en/3"), (7, "http://notorg/")]
    model = url_filter.train(url_filter.labelled_examples(spark))
    found = url_filter.judge(spark.createDataFrame(urls, "page_id long, url string"), model)
    assert rows(found, "page_id", "host", "path", "rule", "verdict") == sorted([
        (1, "a.example.org", "/es/1", "example.org/es/", "block"), (2, "x.com", "/fr/", "com/fr/", "allow"),
        (3, "x.com", "/de/9", "com/de/", "block"), (4, "", "", None, "allow"), (5, "", "", None, "allow"),
        (6, "best-casino-pills.net", "/win", None, "block"), (7, "garden-library.net", "/en/3", None, "allow"),
        (7, "notorg", "/", None, "allow")], key=repr)


def test_toxicity_on_held_out_documents(spark):
    # Invented insults: inflected forms of two stems.
    def text(i):
        insult = f" you {('grobl', 'snark')[i % 2]}{WORDS[i % 36][:3]} fool{i}." if i % 4 == 0 else ""
        return prose(i, 60) + insult + " " + prose(-i, 20)

    docs = frame(spark, [*ODD, *((i, text(i)) for i in range(100, 1000))])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 1000)] + [(1, None), (None, 1)],
                                   "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.learn(docs, labels)).join(
        labels.where("doc_id >= 100"), "doc_id").where(toxicity.held_out()).collect()
    right = sum(r.predicted == r.toxic for r in found)
    assert len(found) > 200 and right > 0.97 * len(found)
    assert all("fool" in text(r.doc_id)[s.start:s.end] for r in found if r.toxic and r.predicted for s in r.offending)
    untaught = toxicity.score(docs, toxicity.learn(docs, labels.limit(0)))
    assert untaught.count() == docs.count() and not untaught.where("predicted = 1").count()


def test_length_alone_is_not_toxic(spark):
    # Invented insults.
    texts = [prose(i, 60) + " you snarking fool." * (i % 4 == 0) for i in range(600)]
    model = toxicity.fit(texts, [int(i % 4 == 0) for i in range(600)])
    long = prose(7, 240_000)
    docs = frame(spark, [(1, long), (2, long + " you snarking fool. " + long), (3, texts[4]), (4, texts[5])])
    assert rows(toxicity.score(docs, model), "doc_id", "predicted") == [(1, 0), (2, 1), (3, 1), (4, 0)]
    faint = toxicity.ToxicityModel(-8.0, {f"{w}$": 0.1 for w in WORDS})
    for untold in (faint, toxicity.fit([], [])):
        assert not toxicity.score(docs, untold).where("predicted = 1").count()


def test_licenses(spark):
    docs = [*ODD, (9, prose(3, 90) + "\nLicensed under the Apache License, Version 2.0.\n" + prose(4, 20)),
            (10, "permission is hereby granted to everyone"), (11, license_scan.NOTICES[2][2].replace("Software", "Library"))]
    found = license_scan.licenses(frame(spark, docs)).collect()
    assert [(r.doc_id, r.license) for r in sorted(found)] == [(9, "Apache-2.0"), (11, "MIT")]
    assert docs[10][1][sorted(found)[0].start:sorted(found)[0].end] == "Licensed under the Apache License, Version 2.0"


def test_alignment_skips_moved_words():
    assert license_scan.align(list("xabcyde"), list("abcdez")) == [(1, 0), (2, 1), (3, 2), (5, 3), (6, 4)]
    assert license_scan.align([], list("ab")) == []


def test_repeated_passages(spark):
    passage = prose(30, 64)
    docs = [(i, t) for i, t in ODD if i != 5] + [(20, prose(31, 40) + "\n" + passage + "\n" + prose(32, 40)),
                                                  (21, prose(33, 80) + "\n" + passage.upper()), (22, prose(34, 80)), (23, passage)]
    found = {r.doc_id: r for r in repeated_passages.without_repeats(frame(spark, docs)).collect()}
    assert sorted(found) == [21, 23]
    assert found[21].first_doc_ids == [20] and found[21].text == prose(33, 80) + "\n" and found[23].text == ""
    assert [tuple(s) for s in found[21].removed] == [(len(prose(33, 80)) + 1, len(dict(docs)[21]))]


def test_repeated_passages_without_full_stops(spark):
    """A shared stretch is found at any place of texts that are one long sentence."""
    def plain(seed, n):
        return prose(seed, n).replace(".", "")

    passage = plain(40, 90)
    docs = [(i, f"{plain(50 + i, 20 + 7 * i)} {passage} {plain(80 + i, 30)}") for i in range(9)]
    found = {r.doc_id: r for r in repeated_passages.without_repeats(frame(spark, docs)).collect()}
    assert sorted(found) == list(range(1, 9))
    for i, r in found.items():
        lost = len(docs[i][1].split()) - len(r.text.split())
        assert 40 < lost <= 90 and r.text.startswith(plain(50 + i, 20 + 7 * i))


def test_word_ids_equal_the_library():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(file), packing.WordIds(file)
    rnd = random.Random(6)
    parts = ["river", "ING", "É", "é", "e\u0301", "ß", "ª", "µ", "Σ", "İ", "日本", "'s", "'", ",", ".", "!?", "7", "42", "-",
             " ", "\n", "\u00a0", "\u2028", "<|endoftext|>", "ÿ", "×", "\x1c", "\x85"]
    for _ in range(5000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(9)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.text(text.encode()), "<u4").tolist() == want, text


def test_checksums_of_the_jobs(spark, sf0001):
    """The stored-table jobs give one row per document, with digests of the real text."""
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    digests = exact_copies.document_copies(spark, sf0001).collect()
    assert {r.doc_id: r.text_sha256 for r in digests} == {
        i: hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", t).encode()).hexdigest() for i, t in docs.items()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = {r.doc_id: r for r in packing.document_packing(spark, sf0001).where("piece = 0").collect()}
    for i, t in docs.items():
        ids = (tokenizer.encode(t, add_special_tokens=False).ids + [0])[:2048]
        assert packed[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
