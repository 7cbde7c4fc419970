"""Text operators: tokens, word and character counts, routing, line reports.

All token work is ``regexp_extract_all`` plus ``explode`` inside whole-stage
codegen; every count is a ``groupBy`` whose partial aggregation runs before
the shuffle, so a hot word or a file holding a large share of the lines
adds map-side work, not one oversized reduce task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (
    code_point_length,
    code_points,
    is_blank,
    lower_full,
    starts_with_ignore_case,
    strip_white_space,
    word_tokens,
)
from .keyed import count_per_element, top_k_per_group


def tokenize(lines: DataFrame, text_col: str = "line", keep: Sequence[str] = (),
             token_col: str = "token", position_col: str | None = None) -> DataFrame:
    """One row per token occurrence, case kept; ``position_col`` is 1-based."""
    cols = [F.col(c) for c in keep]
    if position_col is None:
        return lines.select(*cols, F.explode(word_tokens(text_col)).alias(token_col))
    exploded = lines.select(*cols, F.posexplode(word_tokens(text_col)).alias("_pos", token_col))
    return exploded.select(*cols, (F.col("_pos") + 1).cast("int").alias(position_col), token_col)


def lower_tokens(lines: DataFrame, text_col: str = "line", keep: Sequence[str] = (),
                 word_col: str = "word") -> DataFrame:
    """Tokens found first, then lower-cased with the full Unicode mapping."""
    words = tokenize(lines, text_col, keep, token_col="_token")
    return words.select(*keep, lower_full("_token").alias(word_col))


def word_count(lines: DataFrame, text_col: str = "line", lower: bool = True) -> DataFrame:
    """``word, n``: occurrences of each word, lower-cased or case kept."""
    if lower:
        words = lower_tokens(lines, text_col)
    else:
        words = tokenize(lines, text_col, token_col="word")
    return count_per_element(words, "word", count_col="n")


def char_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``ch, n``: code points of the lower-cased tokens and their counts."""
    chars = lower_tokens(lines, text_col).select(F.explode(code_points("word")).alias("ch"))
    return count_per_element(chars, "ch", count_col="n")


def length_filter(words: DataFrame, lower: int, upper: int, word_col: str = "word") -> DataFrame:
    """Words whose code-point length lies in ``[lower, upper]``."""
    return words.where(code_point_length(word_col).between(lower, upper))


# Output tags of route_words, in the order the outputs are declared.
ROUTE_TAGS = ("Start_With", "Short_Words", "Long_Words")


def route_words(words: DataFrame, bound: int, prefix: str, word_col: str = "word") -> DataFrame:
    """``tag, word``: each word goes to Short_Words or Long_Words by length,
    and additionally to Start_With when it starts with ``prefix`` in any case.

    The tags are an array exploded in the same stage, so one scan feeds all
    three outputs and a word can land in two of them.
    """
    w = F.col(word_col)
    size_tag = F.when(code_point_length(w) <= bound, F.lit("Short_Words")).otherwise(F.lit("Long_Words"))
    tags = F.when(starts_with_ignore_case(w, prefix), F.array(F.lit("Start_With"), size_tag)) \
        .otherwise(F.array(size_tag))
    return words.select(F.explode(tags).alias("tag"), w.alias("word"))


def line_lengths(lines: DataFrame, keep: Sequence[str] = ("line_id", "file_path", "line_no"),
                 text_col: str = "line") -> DataFrame:
    """One row per line with its length in code points, nothing trimmed."""
    return lines.select(*keep, code_point_length(text_col).alias("length"))


def non_empty_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Lines of at least one code point; white-space-only lines stay."""
    return lines.where(F.length(text_col) > 0)


def file_line_stats(lines: DataFrame, file_col: str = "file_path", text_col: str = "line") -> DataFrame:
    """Per file: lines, empty lines, blank lines, tokens and the longest line."""
    line = F.col(text_col)
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.length(line) == 0, True)).alias("n_empty"),
        F.count(F.when(is_blank(line), True)).alias("n_blank"),
        F.sum(F.size(word_tokens(line))).cast("bigint").alias("n_tokens"),
        F.max(F.length(line)).alias("max_length"),
    )


def word_count_per_file(lines: DataFrame, file_col: str = "file_path", text_col: str = "line") -> DataFrame:
    """``file_path, word, n`` with lower-cased words."""
    words = lower_tokens(lines, text_col, keep=[file_col])
    return words.groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words_per_file(lines: DataFrame, k: int = 10, file_col: str = "file_path",
                       text_col: str = "line") -> DataFrame:
    """The ``k`` most frequent words of each file, ties by word."""
    counts = word_count_per_file(lines, file_col, text_col)
    ranked = top_k_per_group(counts, [file_col], [F.desc("n"), F.asc("word")], k)
    return ranked.select(file_col, "rank", "word", "n")


def word_document_frequency(lines: DataFrame, file_col: str = "file_path", text_col: str = "line") -> DataFrame:
    """``word, n_files, n``: files containing each word and its total count.

    Counting per (file, word) first makes the file count a plain row count
    and keeps the per-file partial aggregation map-side.
    """
    per_file = word_count_per_file(lines, file_col, text_col)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n").cast("bigint").alias("n"),
    )


def approx_distinct_words_per_file(lines: DataFrame, rsd: float | None = None, file_col: str = "file_path",
                                   text_col: str = "line") -> DataFrame:
    """Distinct lower-cased words of each file.

    By default the count is exact: (file, word) pairs are de-duplicated
    map-side, shuffled once, and counted per file; with per-file
    vocabularies this is cheaper than a sketch. With ``rsd`` a HyperLogLog++
    sketch of fixed size per file is used instead (relative standard error
    ``rsd``), for files whose vocabularies are too large to shuffle.
    """
    words = lower_tokens(lines, text_col, keep=[file_col])
    if rsd is None:
        pairs = words.select(file_col, "word").distinct()
        return pairs.groupBy(file_col).agg(F.count(F.lit(1)).alias("distinct_words"))
    return words.groupBy(file_col).agg(
        F.approx_count_distinct("word", rsd=rsd).cast("bigint").alias("distinct_words"))


def top_words(lines: DataFrame, k: int = 100, text_col: str = "line") -> DataFrame:
    """The ``k`` most frequent lower-cased words with their counts.

    Counts come from the map-side combined aggregation (exact, and the
    vocabulary is what is shuffled, not the tokens); ``orderBy().limit()``
    plans as a per-partition top-k merged on one task.
    """
    counts = word_count(lines, text_col, lower=True)
    return counts.orderBy(F.desc("n"), F.asc("word")).limit(k).select("word", F.col("n").alias("n_est"))


def word_index(lines: DataFrame) -> DataFrame:
    """``word, line_id, file_path, line_no, n``: which lines hold a lower-cased word, and how often.

    Rows of one ``line_id`` are copies of a line and count once. Words are
    counted within their line, where equal ones stand together once sorted, so
    that a task keeps one line in memory and not all the words it has met.
    """
    keep = ["line_id", "file_path", "line_no"]
    # Exploding a one-element array makes a column of its own, which isn't computed again at every later use.
    lowered = F.array_sort(F.transform(word_tokens("line"), lambda t: lower_full(t)))
    words = dedup_lines(lines).select(*keep, F.explode(F.array(lowered)).alias("_words")).where(F.size("_words") > 0)
    starts = F.filter(F.sequence(F.lit(0), F.size("_words") - 1),
                      lambda i: (i == 0) | (F.get("_words", i) != F.get("_words", i - 1)))
    runs = words.select(*keep, "_words", F.explode(F.array(starts)).alias("_starts")) \
        .select(*keep, "_words", "_starts", F.posexplode("_starts").alias("_run", "_at"))
    end = F.coalesce(F.get("_starts", F.col("_run") + 1), F.size("_words"))
    return runs.select(F.get("_words", F.col("_at")).alias("word"), *keep, (end - F.col("_at")).cast("bigint").alias("n"))


def find_word(index: DataFrame, word: str) -> DataFrame:
    """Rows of a :func:`word_index` for one word, in any case.

    The condition reaches the scan: of an index stored clustered by word, only
    the files and row groups whose range of words covers it are read.
    """
    return index.where(F.col("word") == lower_full(F.lit(word)))


def key_terms(counts: DataFrame, k: int = 10, file_col: str = "file_path") -> DataFrame:
    """``file_path, rank, word, n, n_files, score``: the ``k`` words that set each file apart.

    ``counts`` has the occurrences ``n`` of each word in each file, and should
    be stored, as it is read three times. A word's score is its ``n`` times the logarithm
    of all files over those that hold it. Words of every file are left out,
    which takes the most frequent ones out of the join as well.
    """
    files = counts.select(file_col).distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") < files)
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(float(files)) / F.col("n_files")))
    ranked = top_k_per_group(scored, [file_col], [F.desc(F.round("score", 6)), F.asc("word")], k)
    return ranked.select(file_col, "rank", "word", "n", "n_files", "score")


def bigram_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``first, second, n``: adjacent lower-cased word pairs within a line.

    A line of k tokens gives k-1 pairs (never all pairs); the count is a
    partial aggregate, so frequent pairs combine map-side.
    """
    # Spark would put the token expression in the place of every later use of it, and so search each line again
    # and again; exploding a one-element array makes it a column of its own.
    lowered = F.transform(word_tokens(text_col), lambda t: lower_full(t))
    words = lines.select(F.explode(F.array(lowered)).alias("_words")).where(F.size("_words") > 1)
    exploded = words.select("_words", F.posexplode(F.slice("_words", 2, F.size("_words") - 1)).alias("_at", "second"))
    pairs = exploded.select(F.col("_words")[F.col("_at")].alias("first"), "second")
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def dedup_lines(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """One row per line id; copies of a delivered line are equal rows."""
    return lines.dropDuplicates([id_col])


def format_pair(left: str | Column, right: str | Column) -> Column:
    """Render a (text, number) pair as ``('text', 3)``."""
    lc = F.col(left) if isinstance(left, str) else left
    rc = F.col(right) if isinstance(right, str) else right
    return F.format_string("('%s', %s)", lc, rc.cast("string"))


# Lines of a file that one task goes through in order to find each line's speaker.
BLOCK_LINES = 10_000


def speeches(lines: DataFrame, file_col: str = "file_path", text_col: str = "line") -> DataFrame:
    """``file_path, speaker, n_words``: every speech in texts of plays.

    A speaker line has upper-case letters, no lower-case ones, and a full stop
    at its end. What follows it, up to the next one, is its speech. Lines
    delivered more than once count once; what stands before a file's first
    speaker line is no speech.

    A long file is cut into blocks by line number. Each block passes its last
    speaker line on, so that no task needs the whole file.
    """
    text = strip_white_space(text_col)
    names = text.endswith(".") & text.rlike(r"\p{Lu}") & ~text.rlike(r"\p{Ll}")
    rows = lines.select(
        F.col(file_col), F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), "line_no", "line_id",
        F.when(names, F.expr("struct(line_no, line_id)")).alias("start"),
        F.when(names, text.substr(F.lit(1), F.length(text) - 1)).alias("speaker"),
        F.when(names, 0).otherwise(F.size(word_tokens(text_col))).alias("n_words")).distinct()
    earlier = Window.partitionBy(file_col).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(file_col, "block").agg(F.max("start").alias("latest")) \
        .select(file_col, "block", F.max("latest").over(earlier).alias("carried"))
    before = Window.partitionBy(file_col, "block").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    spoken = rows.withColumn("current", F.max("start").over(before)).join(blocks, [file_col, "block"]) \
        .withColumn("speech", F.coalesce("current", "carried")).where(F.col("speech").isNotNull())
    return spoken.groupBy(file_col, "speech").agg(F.max("speaker").alias("speaker"), F.sum("n_words").alias("n_words")) \
        .select(file_col, "speaker", "n_words")
