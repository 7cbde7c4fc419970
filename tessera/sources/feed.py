"""Delivered weather files, validated line by line and accepted or rejected per file.

The input is one row per delivered line: ``feed_file, line_no, line``.
Every check is a column expression: JSON lines are parsed into Spark's
``VARIANT`` type so each field's JSON type (integer, number, string,
boolean, null) can be tested without a Python parser, and CSV lines are
split and matched against anchored patterns. A file is rejected when any
of its lines is bad; the per-file acceptance is a small aggregate joined back
to the lines, so no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import WHITE_SPACE_CLASS
from ..session import new_workspace

# Typed weather columns of a delivered line, in file order.
INTEGER_FIELDS = ("station_number", "year", "month", "day")
NUMBER_FIELDS = ("max_temperature", "min_temperature")
BOOLEAN_FIELDS = ("rain", "snow")
FIELDS = INTEGER_FIELDS + NUMBER_FIELDS + BOOLEAN_FIELDS

# Ends with \\z, as $ also matches before a last line terminator.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BOOLEAN_TEXT = r"^(?i)(true|false)\z"
_JSON_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def feed_format(feed_file: str = "feed_file") -> Column:
    """``json`` or ``csv`` from the file name's ending, else NULL."""
    name = F.lower(F.col(feed_file))
    return F.when(name.endswith(".json"), F.lit("json")).when(name.endswith(".csv"), F.lit("csv"))


def _json_value(name: str) -> tuple[Column, Column]:
    """(value, ok) of one field from its staged ``_raw_*`` and ``_kind_*`` columns."""
    raw, kind = F.col(f"_raw_{name}"), F.col(f"_kind_{name}")
    absent = raw.isNull() | (kind == "VOID")
    if name in INTEGER_FIELDS:
        text = F.try_variant_get(raw, "$", "string")
        from_text = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
        value = F.when(kind.isin(*_JSON_INTEGER_TYPES), F.try_variant_get(raw, "$", "bigint")) \
            .when(kind == "STRING", from_text)
    elif name in NUMBER_FIELDS:
        numeric = kind.isin(*_JSON_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        value = F.when(numeric, F.try_variant_get(raw, "$", "double"))
    else:
        value = F.when(kind == "BOOLEAN", F.try_variant_get(raw, "$", "boolean"))
    return F.when(absent, F.lit(None)).otherwise(value), absent | value.isNotNull()


def _only_value(line: Column) -> Column:
    """The JSON value of a line, NULL where anything but white space follows it.

    The parser stops after the first value. What may follow one inside an
    array can't follow one inside an object, so a line that parses within both
    is a single value. It is taken from the object.
    """
    inside = [F.try_parse_json(F.concat(F.lit(a), line, F.lit(b))) for a, b in (("[", "]"), ('{"v":', "}"))]
    return F.when(inside[0].isNotNull(), F.try_variant_get(inside[1], "$.v", "variant"))


def parse_json_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``skip``, ``bad`` and the eight typed fields for NDJSON lines.

    Empty or white-space lines are skipped. A line is bad unless it is one
    JSON object whose keys are all weather fields and whose values have the
    right JSON types: integers as JSON integers or strings of an optional
    sign and digits, temperatures as JSON numbers, rain and snow as
    booleans; null or a missing key gives NULL.

    The work is staged in separate projections (parse once into a
    ``VARIANT``, then pull each field, then read each field's type) so
    every line is parsed once rather than once per field reference.
    """
    line = F.col(line_col)
    cols = lines.columns
    staged = lines.select("*", _only_value(line).alias("_v"), F.json_object_keys(line).alias("_keys"))
    staged = staged.select("*", F.schema_of_variant("_v").alias("_kind"),
                           *[F.try_variant_get("_v", f"$.{n}", "variant").alias(f"_raw_{n}") for n in FIELDS])
    staged = staged.select("*", *[F.schema_of_variant(f"_raw_{n}").alias(f"_kind_{n}") for n in FIELDS])
    skip = line.rlike(f"^{WHITE_SPACE_CLASS}*$")
    is_object = F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    known_keys = F.coalesce(F.size(F.array_except("_keys", F.array(*[F.lit(f) for f in FIELDS]))) == 0,
                            F.lit(False))
    parsed = {name: _json_value(name) for name in FIELDS}
    good = is_object & known_keys
    for _, ok in parsed.values():
        good = good & F.coalesce(ok, F.lit(False))
    checked = staged.select(*cols, *[F.col(f"_raw_{n}") for n in FIELDS], *[F.col(f"_kind_{n}") for n in FIELDS],
                            skip.alias("skip"), good.alias("_good"))
    return checked.select(*cols, "skip", (~F.col("skip") & ~F.col("_good")).alias("bad"),
                          *[F.when(~F.col("skip") & F.col("_good"), val).alias(name)
                            for name, (val, _) in parsed.items()])


def _csv_field(text: Column, name: str) -> tuple[Column, Column]:
    empty = text == ""
    if name in INTEGER_FIELDS:
        value = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
    elif name in NUMBER_FIELDS:
        value = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))
    else:
        value = F.when(text.rlike(_BOOLEAN_TEXT), F.lower(text) == "true")
    return F.when(empty, F.lit(None)).otherwise(value), empty | value.isNotNull()


def parse_csv_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Add ``skip``, ``bad`` and the typed fields for CSV lines.

    One trailing carriage return is removed, line 1 (the header) and empty
    lines are skipped, and every other line needs exactly eight fields:
    decimal integers, decimal numbers, and ``true``/``false`` in any case;
    an empty field is NULL.
    """
    text = F.regexp_replace(F.col(line_col), "\r\\z", "")
    skip = (F.col(line_no_col) == 1) | (text == "")
    parts = F.split(text, ",", -1)
    parsed = {name: _csv_field(F.get(parts, i), name) for i, name in enumerate(FIELDS)}
    good = F.size(parts) == len(FIELDS)
    for _, ok in parsed.values():
        good = good & F.coalesce(ok, F.lit(False))
    return lines.select("*", skip.alias("skip"), (~skip & ~good).alias("bad"),
                        *[F.when(~skip & good, val).alias(name) for name, (val, _) in parsed.items()])


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse every line by its file's format; lines of other files are bad."""
    fmt = feed_format()
    js = parse_json_lines(lines.where(fmt == "json"))
    cs = parse_csv_lines(lines.where(fmt == "csv"))
    other = lines.where(fmt.isNull()).select("*", F.lit(False).alias("skip"), F.lit(True).alias("bad"),
                                            *[F.lit(None).cast(t).alias(n) for n, t in _TYPES.items()])
    return js.unionByName(cs).unionByName(other)


_TYPES = {**{n: "bigint" for n in INTEGER_FIELDS}, **{n: "double" for n in NUMBER_FIELDS},
          **{n: "boolean" for n in BOOLEAN_FIELDS}}


def file_report(parsed: DataFrame) -> DataFrame:
    """Per file: format, lines, bad lines, first bad line number and acceptance."""
    bad = F.col("bad")
    return parsed.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(bad, True)).alias("n_bad"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    ).select("feed_file", feed_format().alias("format"), "n_lines", "n_bad", "first_bad_line",
             (F.col("n_bad") == 0).alias("accepted"))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the files without a bad line, repeated rows included."""
    per_file = parsed.groupBy("feed_file").agg(F.max(F.col("bad").cast("int")).alias("_any_bad"))
    good_files = per_file.where(F.col("_any_bad") == 0).select("feed_file")
    rows = parsed.where(~F.col("skip")).join(good_files, "feed_file", "left_semi")
    return rows.select(*[F.col(n).cast(t).alias(n) for n, t in _TYPES.items()])


def _numbered_lines(raw: DataFrame) -> DataFrame:
    """``feed_file, line_no, line`` from whole-file rows ``feed_file, value``.

    A final newline ends the last line rather than starting an empty one; a
    carriage return before a newline stays in the line (the CSV rules
    remove it).
    """
    parts = F.split(F.col("value"), "\n", -1)
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = raw.select("feed_file", F.posexplode(parts).alias("_pos", "line"))
    return exploded.select("feed_file", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """``feed_file, line_no, line``: the lines of a file, or of all files below a folder.

    A large file is read by several tasks, each of which knows only where its
    block begins. So the lines are stored with their block, the lines of each
    block are counted, and the counts of the blocks before it give every line
    its number in the file.
    """
    # Only a newline ends a line: a carriage return before it stays, and the CSV rules remove it.
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    stored = new_workspace(spark, "delivered_files").path("lines")
    raw.select(F.col("_metadata.file_path").alias("feed_file"), F.col("_metadata.file_block_start").alias("_block"),
               F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")).write.parquet(stored)
    lines = spark.read.parquet(stored)
    blocks = lines.groupBy("feed_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("feed_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("feed_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(starts, ["feed_file", "_block"]).select(
        "feed_file", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def delivered_files_stream(spark, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in the watched folder ``path`` as numbered lines.

    The checkpoint of a query over this stream records which files were
    read, so each landed file is processed once across restarts.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(path, wholetext=True)
    return _numbered_lines(raw.select(F.input_file_name().alias("feed_file"), "value"))
