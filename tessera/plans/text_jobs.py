"""Jobs over text lines (the ``book_lines`` table: line_id, file_path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import text as T
from ..session import new_workspace, read_table
from ..sources.tables import Layout, save_table
from ..sources.text import materialize, read_lines, read_tagged_lines, write_lines

# DuckDB spelling of the tokens and of the full lower-case mapping: DuckDB's
# lower() maps a capital dotted I to a plain i and has no final-sigma rule,
# so both are applied before lower().
_TOKENS_SQL = r"unnest(regexp_extract_all(line, '[\p{L}\p{N}_]+'))"
_LOWER_SQL = (r"lower(regexp_replace(replace({x}, 'İ', 'i̇'), "
              r"'([\p{{Lu}}\p{{Ll}}\p{{Lt}}])Σ([^\p{{L}}]|$)', '\1ς\2', 'g'))")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the stored books."""
    return read_table(spark, folder, "book_lines")


def lower_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count job: tokens, lower-cased, counted, written as ``('word', n)`` lines."""
    ws = new_workspace(spark, "lower_word_count")
    counts = materialize(T.word_count(_lines(spark, folder), lower=True), ws.path("counts"))
    write_lines(counts, ws.path("text"), T.format_pair("word", "n"))
    return counts


LOWER_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT {_LOWER_SQL.format(x='t')} AS word
      FROM (SELECT {_TOKENS_SQL} AS t FROM book_lines))
GROUP BY word
"""


def count_words(lines: DataFrame) -> DataFrame:
    """Composite transform: extract words and count each, case kept.

    Use it as ``lines.transform(count_words)``.
    """
    return T.word_count(lines, lower=False)


def case_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive word counts through the reusable composite transform."""
    ws = new_workspace(spark, "case_word_count")
    counts = materialize(_lines(spark, folder).transform(count_words), ws.path("counts"))
    write_lines(counts, ws.path("text"), T.format_pair("word", "n"))
    return counts


CASE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT {_TOKENS_SQL} AS word FROM book_lines) GROUP BY word
"""


def char_count_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Character counts of the lower-cased tokens, written as text."""
    ws = new_workspace(spark, "char_count")
    counts = materialize(T.char_count(_lines(spark, folder)), ws.path("counts"))
    write_lines(counts, ws.path("text"), T.format_pair("ch", "n"))
    return counts


CHAR_COUNT_AS_WRITTEN_SQL = f"""
SELECT ch, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(w, '.')) AS ch
      FROM (SELECT {_LOWER_SQL.format(x='t')} AS w
            FROM (SELECT {_TOKENS_SQL} AS t FROM book_lines)))
GROUP BY ch
"""


def short_words(spark: SparkSession, folder: str, lower: int = 2, upper: int = 5) -> DataFrame:
    """Word occurrences of ``lower`` to ``upper`` code points, one text line each.

    The text output holds exactly one word per line, so the result is read
    back from it rather than recomputed.
    """
    ws = new_workspace(spark, "short_words")
    words = T.tokenize(_lines(spark, folder), token_col="word")
    write_lines(T.length_filter(words, lower, upper), ws.path("text"), "word")
    return spark.read.text(ws.path("text")).select(F.col("value").alias("word"))


SHORT_WORDS_SQL = f"""
SELECT word FROM (SELECT {_TOKENS_SQL} AS word FROM book_lines) WHERE length(word) BETWEEN 2 AND 5
"""


def word_routing(spark: SparkSession, folder: str, bound: int = 5, prefix: str = "O") -> DataFrame:
    """Route tokens to Start_With, Short_Words and Long_Words, one folder per tag."""
    ws = new_workspace(spark, "word_routing")
    words = T.tokenize(_lines(spark, folder), token_col="word")
    routed = T.route_words(words, bound, prefix)
    routed.write.mode("overwrite").partitionBy("tag").text(ws.path("text"))
    back = read_tagged_lines(spark, ws.path("text"))
    return back.select("tag", F.col("value").alias("word"))


WORD_ROUTING_SQL = f"""
WITH w AS (SELECT {_TOKENS_SQL} AS word FROM book_lines)
SELECT 'Start_With' AS tag, word FROM w WHERE starts_with({_LOWER_SQL.format(x='word')}, 'o')
UNION ALL
SELECT CASE WHEN length(word) <= 5 THEN 'Short_Words' ELSE 'Long_Words' END AS tag, word FROM w
"""


def line_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length in code points of every line."""
    return T.line_lengths(_lines(spark, folder))


LINE_LENGTHS_SQL = """
SELECT line_id, file_path, line_no, CAST(length(line) AS INTEGER) AS length FROM book_lines
"""


def non_empty_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with at least one code point; white-space-only lines are kept."""
    return T.non_empty_lines(_lines(spark, folder)).select("line_id", "file_path", "line_no", "line")


NON_EMPTY_LINES_SQL = """
SELECT line_id, file_path, line_no, line FROM book_lines WHERE length(line) > 0
"""


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    return T.tokenize(_lines(spark, folder), keep=["line_id"], token_col="token", position_col="pos")


TOKENIZE_LINES_SQL = r"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, toks[pos] AS token
FROM (SELECT line_id, regexp_extract_all(line, '[\p{L}\p{N}_]+') AS toks FROM book_lines),
     LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos)
"""


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file ingest report: lines, empty and blank lines, tokens, longest line."""
    return T.file_line_stats(_lines(spark, folder))


FILE_LINE_STATS_SQL = r"""
SELECT file_path,
       count(*) AS n_lines,
       count(*) FILTER (WHERE length(line) = 0) AS n_empty,
       count(*) FILTER (WHERE length(line) > 0
                        AND regexp_matches(line, '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$')) AS n_blank,
       CAST(sum(len(regexp_extract_all(line, '[\p{L}\p{N}_]+'))) AS BIGINT) AS n_tokens,
       CAST(max(length(line)) AS INTEGER) AS max_length
FROM book_lines GROUP BY file_path
"""


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word counts within each file."""
    return T.word_count_per_file(_lines(spark, folder))


WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_path, word, count(*) AS n
FROM (SELECT file_path, {_LOWER_SQL.format(x='t')} AS word
      FROM (SELECT file_path, {_TOKENS_SQL} AS t FROM book_lines))
GROUP BY file_path, word
"""


def top_words_per_file(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most frequent lower-cased words of each file."""
    return T.top_words_per_file(_lines(spark, folder), k)


TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_path, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY n DESC, word) AS rank
  FROM ({WORD_COUNT_PER_FILE_SQL}))
WHERE rank <= 10
"""


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per lower-cased word: files containing it and total occurrences."""
    return T.word_document_frequency(_lines(spark, folder))


WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(*) AS n_files, CAST(sum(n) AS BIGINT) AS n FROM ({WORD_COUNT_PER_FILE_SQL}) GROUP BY word
"""


def approx_distinct_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size of each file (counted exactly, within any estimate's error)."""
    return T.approx_distinct_words_per_file(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The hundred most frequent lower-cased words with their counts."""
    return T.top_words(_lines(spark, folder), k)


APPROX_DISTINCT_WORDS_PER_FILE_SQL = f"""
SELECT file_path, count(DISTINCT word) AS distinct_words
FROM (SELECT file_path, {_LOWER_SQL.format(x='t')} AS word
      FROM (SELECT file_path, {_TOKENS_SQL} AS t FROM book_lines))
GROUP BY file_path
"""


def word_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store which lines hold each word, clustered by word for look-ups with ``find_word``.

    Clustering reads its rows more than once, so they are written as they come first.
    """
    ws = new_workspace(spark, "word_search_index")
    rows = materialize(T.word_index(_lines(spark, folder)), ws.path("rows"))
    return save_table(rows, ws.table("words"), path=ws.path("words"), layout=Layout(cluster_by=("word",)))


WORD_SEARCH_INDEX_SQL = f"""
SELECT {_LOWER_SQL.format(x='t')} AS word, line_id, file_path, line_no, count(*) AS n
FROM (SELECT {_TOKENS_SQL} AS t, line_id, file_path, line_no
      FROM (SELECT DISTINCT line_id, file_path, line_no, line FROM book_lines))
GROUP BY ALL
"""


def file_key_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each file apart from the others."""
    ws = new_workspace(spark, "file_key_terms")
    return T.key_terms(materialize(T.word_count_per_file(_lines(spark, folder)), ws.path("counts")))


FILE_KEY_TERMS_SQL = f"""
WITH counts AS (
  SELECT file_path, {_LOWER_SQL.format(x='t')} AS word, count(*) AS n
  FROM (SELECT {_TOKENS_SQL} AS t, file_path FROM book_lines) GROUP BY ALL),
scored AS (
  SELECT *, n * ln((SELECT count(DISTINCT file_path) FROM counts) / n_files) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM counts)
  WHERE n_files < (SELECT count(DISTINCT file_path) FROM counts))
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank,
       word, n, n_files, score
FROM scored QUALIFY rank <= 10
"""


def word_bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of adjacent lower-cased word pairs within a line."""
    return T.bigram_counts(_lines(spark, folder))


WORD_BIGRAM_COUNTS_SQL = f"""
SELECT t[i] AS first, t[i + 1] AS second, count(*) AS n
FROM (SELECT list_transform(regexp_extract_all(line, '[\\p{{L}}\\p{{N}}_]+'),
                            lambda x: {_LOWER_SQL.format(x='x')}) AS t FROM book_lines),
     LATERAL (SELECT unnest(range(1, len(t))) AS i)
GROUP BY 1, 2
"""


def book_lines_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line id, stored as a table and read back from it."""
    ws = new_workspace(spark, "book_lines_dedup")
    deduped = T.dedup_lines(_lines(spark, folder)).select("line_id", "file_path", "line_no", "line")
    return save_table(deduped, ws.table("lines"), path=ws.path("lines"))


BOOK_LINES_DEDUP_SQL = """
SELECT DISTINCT line_id, file_path, line_no, line FROM book_lines
"""


def count_words_in_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Word counts of text files, written as ``('word', n)`` lines.

    ``source`` is a text file or a folder of them; ``output`` is a folder that
    doesn't exist yet. Returns ``word, n``.
    """
    counts = materialize(T.word_count(read_lines(spark, source), lower=True),
                         new_workspace(spark, "count_words_in_files").path("counts"))
    write_lines(counts, output, T.format_pair("word", "n"))
    return counts


def speaker_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Who speaks how often, and how much, in texts of plays."""
    return T.speeches(_lines(spark, folder)).groupBy("file_path", "speaker").agg(
        F.count(F.lit(1)).alias("n_speeches"), F.sum("n_words").alias("n_words"), F.max("n_words").alias("longest_speech"))


SPEAKER_WORD_COUNTS_SQL = r"""
WITH l AS (SELECT DISTINCT file_path, line_no, line_id, line,
    regexp_replace(line, '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS t
  FROM book_lines),
s AS (SELECT *, t LIKE '%.' AND regexp_matches(t, '\p{Lu}') AND NOT regexp_matches(t, '\p{Ll}') AS speaks FROM l),
n AS (SELECT *, sum(speaks::INT) OVER (PARTITION BY file_path ORDER BY line_no, line_id ROWS UNBOUNDED PRECEDING) AS speech FROM s),
p AS (SELECT file_path, max(t) FILTER (WHERE speaks) AS t,
    coalesce(sum(len(regexp_extract_all(line, '[\p{L}\p{N}_]+'))) FILTER (WHERE NOT speaks), 0) AS words
  FROM n WHERE speech > 0 GROUP BY file_path, speech)
SELECT file_path, left(t, -1) AS speaker, count(*) AS n_speeches,
  CAST(sum(words) AS BIGINT) AS n_words, CAST(max(words) AS BIGINT) AS longest_speech
FROM p GROUP BY ALL
"""
