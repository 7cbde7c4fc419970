"""Text expressions: Unicode word tokens, case, lengths and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: a maximal run of Unicode letters (any L category), Unicode
# numbers (any N category) and underscore. Combining marks, apostrophes,
# hyphens and the undertie separate tokens. Java's ASCII-only \w would split
# accented words, so the classes are spelled out.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# One code point; Java regexes step over surrogate pairs as one character.
CODE_POINT_PATTERN = r"(?s)."


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: str | Column) -> Column:
    """Array of the word tokens of ``text`` in order; NULL text gives NULL."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def lower_full(text: str | Column) -> Column:
    """Unicode lower case with the full mapping (final sigma, dotted I)."""
    return F.lower(_col(text))


def code_points(text: str | Column) -> Column:
    """Array of the single code points of ``text``."""
    return F.regexp_extract_all(_col(text), F.lit(CODE_POINT_PATTERN), 0)


def code_point_length(text: str | Column) -> Column:
    """Length in code points (Spark counts characters, not UTF-16 units)."""
    return F.length(_col(text))


def starts_with_ignore_case(text: str | Column, prefix: str) -> Column:
    """Case-insensitive prefix test, comparing full lower-case forms."""
    return F.startswith(lower_full(text), lower_full(F.lit(prefix)))


# White space as Python's str.isspace sees it: separators (Z), the ASCII
# controls tab to carriage return, the information separators 1C-1F and NEL.
WHITE_SPACE_CLASS = r"[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]"


def is_blank(text: str | Column) -> Column:
    """Non-empty text made only of white space."""
    c = _col(text)
    return (F.length(c) > 0) & c.rlike("^" + WHITE_SPACE_CLASS + "+$")


def strip_white_space(text: str | Column) -> Column:
    """``text`` without white space at either end."""
    return F.regexp_replace(_col(text), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def python_list_literal(values: str | Column) -> Column:
    """Render an array of strings as ``['a', 'b']``; NULL items as ``None``."""
    items = F.transform(
        _col(values),
        lambda v: F.when(v.isNull(), F.lit("None")).otherwise(F.concat(F.lit("'"), v, F.lit("'"))),
    )
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def python_value_literal(value: Column, quoted: bool) -> Column:
    """``'text'`` (or the bare value when not quoted), ``None`` for NULL."""
    text = value.cast("string")
    shown = F.concat(F.lit("'"), text, F.lit("'")) if quoted else text
    return F.when(value.isNull(), F.lit("None")).otherwise(shown)


def python_tuple_literal(*values: tuple[Column, bool]) -> Column:
    """Render values as a tuple, e.g. ``('Joseph', 'Maths', 83)``."""
    parts = [python_value_literal(v, q) for v, q in values]
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))
