"""What the corpus operators share: reading tables and mapping whole texts."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import reliable_checkpoint

# Tasks get these functions by value, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

#: Rows of an Arrow batch that are held as Python objects at a time.
ROWS_AT_A_TIME = 256
#: What separates words: ASCII but letters and digits, and the common signs beyond it.
SEPARATORS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
LONG_SIGN = re.compile(rb"\xe2\x80[\x80-\xbf]|\xe3\x80[\x80-\x91]")
SHORT_SIGN = re.compile(rb"\xc2[\xa0-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf]")
#: Bits of the set that :func:`mark_members` broadcasts: 1024 rows of 4 KB.
FILTER_BITS = 1 << 25


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_bytes(text: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def map_texts(docs: DataFrame, keep: list[str], text: str,
              start: Callable[[], Callable[[list[bytes]], list[tuple]]], schema: str) -> DataFrame:
    """One output row per document: the ``keep`` columns, then ``schema``.

    ``start`` runs once in each task and returns the function that turns a
    list of whole texts (UTF-8, null as empty) into a row of values for each.
    """
    fields = T._parse_datatype_string(schema)
    source = docs.select(*keep, text_bytes(text).alias("_text"))
    out = T.StructType([source.schema[c] for c in keep] + fields.fields)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                rows = judge(part.column("_text").to_pylist())
                made = [pa.array(values, type=f.type) for values, f in zip(zip(*rows), arrow)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + made, [*keep, *arrow.names])

    return source.mapInArrow(run, out)


def keep_texts(docs: DataFrame, start: Callable[[], Callable[[list[bytes]], list[bool]]], text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, judged where they are read, so that no text is shuffled.

    ``start`` runs once in each task and returns the function that tells for
    each of a list of whole texts (UTF-8, null as empty) whether its row stays.
    """
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                texts = part.column(place)
                raw = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
                yield part.filter(pa.array(judge([t or b"" for t in raw.to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def drop_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``ids``; null keys stay.

    The ids are the hashed side, so texts are neither sorted nor spilled;
    adaptive execution broadcasts the ids instead where they prove small.
    """
    return docs.join(ids.select(key).distinct().hint("shuffle_hash"), key, "left_anti")


def keyed(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a key ``name`` of id and text, never null and sorted by id, missing ids last.

    It tells apart rows that share an id or have none. Only rows that repeat
    both id and text have the same key.
    """
    return docs.withColumn(name, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                          F.md5(text_bytes()).alias("digest")))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as make it differ from all columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def first_rows(docs: DataFrame, group: Callable[[DataFrame], DataFrame], first: str) -> DataFrame:
    """One row of ``docs`` for each group: the one with the smallest id.

    ``group`` gets the key of each row as ``doc_id``, and its ``text``; it
    returns every ``doc_id`` with the smallest of its group as ``first``.
    """
    key, mark = free_name(docs, "_row"), free_name(docs, "_again")
    rows = keyed(docs, key)
    found = group(rows.select(F.col(key).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(key), (F.col("doc_id") == F.col(first)).alias("_is_first"))
    again = reliable_checkpoint(found.where("_is_first").groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                                .where("_n > 1").select(key))
    single = drop_ids(rows, found.where("NOT _is_first").select(key).union(again), key).select(docs.columns)
    # Only rows delivered repeatedly are brought together, to leave one of each.
    repeated = mark_members(rows, again, [key], mark).where(F.col(mark)).dropDuplicates([key]) \
        .join(again, key, "left_semi").select(docs.columns)
    return single.union(repeated)


def mark_members(rows: DataFrame, members: DataFrame, key: list[str], name: str) -> DataFrame:
    """``rows`` with a flag ``name``: true for all whose ``key`` is in ``members``.

    The members travel as a bitmap of fixed size, so ``rows`` are not
    shuffled. Keys that share a bit with a member are flagged too: the flag
    saves work on most other rows, but a join has to settle who is a member.
    """
    slot = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS))
    bucket, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bits = members.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    # The bitmap has FILTER_BITS / 8 bytes at most, whatever the number of members.
    return rows.withColumn("_bucket", bucket).join(F.broadcast(bits), "_bucket", "left") \
        .withColumn(name, F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))) \
        .drop("_bucket", "_bits")


def code_point_places(text: bytes, places: Iterable[int]) -> dict[int, int]:
    """How many code points precede each of some byte ``places``, counted in one pass."""
    counted, last, n = {}, 0, 0
    for place in sorted(set(places)):
        n += len(text[last:place].decode("utf-8", "replace"))
        counted[place], last = n, place
    return counted


def spaced(text: bytes) -> bytes:
    """The text with every byte of a separator as a space."""
    if not text.isascii():
        text = SHORT_SIGN.sub(b"  ", LONG_SIGN.sub(b"   ", text))
    return text.translate(SEPARATORS)


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in lower case."""
    lower = text.lower() if text.isascii() else text.decode("utf-8", "replace").lower().encode()
    return spaced(lower).split()


__all__ = ["code_point_places", "drop_ids", "first_rows", "keep_texts", "map_texts", "mark_members", "reliable_checkpoint", "spaced",
           "table", "text_bytes", "words_of"]
