"""Text jobs: checked against DuckDB SQL at sf0.01, and on small lines
built here (including empty, blank and non-Latin lines)."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators import text as T
from tessera.plans import text_jobs as J
from tessera.sources import tables
from tessera.sources.tables import Layout, save_table

from .compare import assert_same_bag, spark_bag
from .conftest import duck

SQL_JOBS = [
    "lower_word_count", "case_word_count", "char_count_as_written", "short_words", "word_routing",
    "line_lengths", "non_empty_lines", "tokenize_lines", "file_line_stats", "word_count_per_file",
    "top_words_per_file", "word_document_frequency", "book_lines_dedup", "approx_distinct_words_per_file",
    "word_bigram_counts", "word_search_index", "file_key_terms", "speaker_word_counts",
]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_text_job_matches_sql(spark, sf001, name):
    con = duck(sf001)
    assert_same_bag(getattr(J, name)(spark, sf001), con, getattr(J, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["lower_word_count", "tokenize_lines", "file_line_stats", "word_routing",
                                  "word_bigram_counts", "word_search_index", "file_key_terms", "speaker_word_counts"])
def test_text_job_on_odd_tables(spark, odd_dir, name):
    con = duck(odd_dir)
    assert_same_bag(getattr(J, name)(spark, odd_dir), con, getattr(J, name.upper() + "_SQL"))


FOX = "THE QUICK BROWN FOX JUMPS OVER THE LAZY DOG"


def _lines(spark, texts):
    return spark.createDataFrame([(i, "f.txt", i + 1, t) for i, t in enumerate(texts)],
                                 "line_id bigint, file_path string, line_no bigint, line string")


def test_fox_sentence(spark):
    lines = _lines(spark, [FOX])
    assert T.line_lengths(lines).first()["length"] == 43
    assert dict(T.word_count(lines, lower=True).collect()) == {
        "the": 2, "quick": 1, "brown": 1, "fox": 1, "jumps": 1, "over": 1, "lazy": 1, "dog": 1}
    chars = dict(T.char_count(lines).collect())
    assert len(chars) == 26 and sum(chars.values()) == 35 and chars["o"] == 4 and chars["e"] == 3
    words = T.tokenize(lines, token_col="word")
    assert T.length_filter(words, 2, 5).count() == 9
    routed = Counter(r["tag"] for r in T.route_words(words, 5, "O").collect())
    assert routed == {"Short_Words": 9, "Start_With": 1}


def test_token_edge_cases(spark):
    lines = _lines(spark, ["don't a_1 x² été a‿b", "", "   \t", "ΟΔΟΣ İstanbul 𝐀bc"])
    toks = [r["token"] for r in T.tokenize(lines, token_col="token", keep=["line_id"], position_col="pos")
            .orderBy("line_id", "pos").collect()]
    assert toks == ["don", "t", "a_1", "x²", "été", "a", "b", "ΟΔΟΣ", "İstanbul", "𝐀bc"]
    lowered = {r["word"] for r in T.lower_tokens(lines).collect()}
    assert "οδος" in lowered and "i̇stanbul" in lowered
    assert T.non_empty_lines(lines).count() == 3
    stats = T.file_line_stats(lines).first()
    assert (stats["n_lines"], stats["n_empty"], stats["n_blank"]) == (4, 1, 1)


def test_bigrams_small(spark):
    lines = _lines(spark, ["The cat, the CAT", "one", "", "A b a b"])
    got = {(r["first"], r["second"]): r["n"] for r in T.bigram_counts(lines).collect()}
    assert got == {("the", "cat"): 2, ("cat", "the"): 1, ("a", "b"): 2, ("b", "a"): 1}


def test_routing_overlaps(spark):
    words = spark.createDataFrame([("orange",), ("Oak",), ("pear",)], "word string")
    got = Counter((r["tag"], r["word"]) for r in T.route_words(words, 5, "o").collect())
    assert got == {("Start_With", "orange"): 1, ("Long_Words", "orange"): 1, ("Start_With", "Oak"): 1,
                   ("Short_Words", "Oak"): 1, ("Short_Words", "pear"): 1}


def test_tokens_match_python_regex(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/book_lines.parquet")
    want = Counter(t for (line,) in lines.select("line").collect() for t in re.findall(r"[^\W]+", line))
    got = spark_bag(T.tokenize(lines, token_col="t").select("t"))
    assert Counter({k[0]: v for k, v in got.items()}) == want


def test_approx_distinct_within_five_percent(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/book_lines.parquet")
    est = dict(T.approx_distinct_words_per_file(lines, rsd=0.01).collect())
    exact = dict(T.lower_tokens(lines, keep=["file_path"]).groupBy("file_path")
                 .agg(F.countDistinct("word")).collect())
    assert est.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n, (f, est[f], n)


def test_top_words_bounds(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/book_lines.parquet")
    exact = dict(T.word_count(lines).collect())
    got = dict(J.approx_top_words(spark, sf001).collect())
    assert len(got) == min(100, len(exact))
    hundredth = sorted(exact.values(), reverse=True)[99]
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.01 * exact[w] and exact[w] >= 0.98 * hundredth
    assert {w for w, n in exact.items() if n > 1.02 * hundredth} <= set(got)


def test_dedup_keeps_one_row_per_id(spark, odd_dir):
    out = J.book_lines_dedup(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/book_lines.parquet")
    assert out.count() == raw.select("line_id").distinct().count()


def test_word_index_look_up_reads_few_files(spark, tmp_path):
    """A plain index of made-up lines agrees, and a rare word lies in few of the stored files."""
    texts = [f"The {w}{i % 50} and the {w}{i % 7} river" for i, w in enumerate(["ash", "birch", "elm", "oak"] * 5000)]
    lines = _lines(spark, texts).union(_lines(spark, texts[:100]))  # some lines arrive twice
    plain = Counter((w.lower(), i) for i, text in enumerate(texts) for w in text.split())
    index = save_table(T.word_index(lines).repartition(16), "word_index_look_up", str(tmp_path / "index"),
                       Layout(cluster_by=("word",)))
    for word in ("THE", "birch3", "absent"):
        found = {(r["word"], r["line_id"]): r["n"] for r in T.find_word(index, word).collect()}
        assert found == {k: n for k, n in plain.items() if k[0] == word.lower()}
    assert index.count() == len(plain)
    files = list((tmp_path / "index").glob("*.parquet"))
    ranges = [pq.read_metadata(f).row_group(0).column(0).statistics for f in files]
    assert len(files) >= 4 and sum(r.min <= "birch3" <= r.max for r in ranges) <= 2
    assert "EqualTo(word,birch3)" in T.find_word(index, "Birch3")._jdf.queryExecution().executedPlan().toString()


def test_word_index_counts_within_the_line(spark):
    """No task gathers the words of many lines in order to count them."""
    texts = ["b a B a a", "", " - ", "c", "Z z", "a " * 3000 + "b"]
    index = T.word_index(_lines(spark, texts))
    want = {(w, i): n for i, text in enumerate(texts) for w, n in Counter(re.findall(r"\w+", text.lower())).items()}
    assert sorted(((r["word"], r["line_id"]), r["n"]) for r in index.collect()) == sorted(want.items())
    plan = index._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and plan.index("Generate") < plan.index("Aggregate")


def test_clustered_writes_get_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    rows = spark.range(5000).select((F.col("id") % 7).alias("k"), "id")
    spread = tables.distribute_for_write(rows, Layout(cluster_by=("k",)))
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and len(sizes) >= 40 and max(sizes) < 400


def test_key_terms_against_plain_python(spark):
    """Made-up files: one word in all of them, ties in the score, and a file without words."""
    files = {"a": "sun sun sea sky sky", "b": "sun sea moon", "c": "sun moon star rain wind", "d": " . "}
    lines = spark.createDataFrame([(f, w) for f, text in files.items() for w in text.split(" ")], "file_path string, line string")
    words = {f: Counter(re.findall(r"\w+", text)) for f, text in files.items() if re.search(r"\w", text)}
    want = []
    for f, counts in words.items():
        spread = {w: sum(w in other for other in words.values()) for w in counts}
        scored = sorted((-round(n * math.log(len(words) / spread[w]), 6), w) for w, n in counts.items() if spread[w] < len(words))
        want += [(f, rank, w, words[f][w], spread[w]) for rank, (_, w) in enumerate(scored[:3], 1)]
    got = T.key_terms(T.word_count_per_file(lines), k=3).drop("score")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_speeches_run_on_from_block_to_block(spark, monkeypatch):
    monkeypatch.setattr(T, "BLOCK_LINES", 2)
    texts = ["Act one", " FIRST LORD. ", "Good day, my", "good lord", "", "and again", "SECOND LORD.", "FIRST LORD.", "Farewell.", "ÉMILE 2.", "42."]
    lines = _lines(spark, texts)
    got = Counter((r.speaker, r.n_words) for r in T.speeches(lines.union(lines.limit(4))).collect())
    assert got == Counter([("FIRST LORD", 7), ("SECOND LORD", 0), ("FIRST LORD", 1), ("ÉMILE 2", 1)])
