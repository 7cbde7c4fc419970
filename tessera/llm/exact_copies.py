"""Exact duplicates by progressive refinement, with DataFrame functions only.

Texts that are equal are as long as each other and begin alike, and those
two facts are cheap to compare. So documents are grouped by length, then
within a length by a hash of their beginning, and only documents whose group
still has company have their full content hashed.

Texts never leave the scan that reads them: the groups that survive are
passed to the second scan as a bitmap of fixed size. Two groups may share a
bit of it, which costs a needless hash but changes no result, so an input of
any size gets the same small broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import first_rows, mark_members, reliable_checkpoint, table

#: Characters of a text that the second refinement looks at.
PREFIX_CHARS = 200


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but its text, then ``keep_id, group_size, kept``.

    Of rows whose normalised texts are equal, exactly one stays, one with the
    smallest ``doc_id``, and ``group_size`` counts them all. That holds for
    rows that repeat an id and its text, too. A row without an id stays only
    where its whole group has none. Columns of ``docs`` that are named like a
    result give way to it.
    """
    carried = [c for c in docs.columns if c not in (text, "keep_id", "group_size", "kept")]
    # Packed into one column, they can't clash with the names used here.
    begun = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in carried]).alias("_carried"), normalised(text).alias("_norm")).withColumns(
        {"_length": F.length("_norm"), "_prefix": F.xxhash64(F.substring("_norm", 1, PREFIX_CHARS))})

    counted = reliable_checkpoint(begun.groupBy("_length", "_prefix").agg(F.count(F.lit(1)).alias("_n")))
    same_length = counted.groupBy("_length").agg(F.sum("_n").alias("_n")).where("_n > 1").select("_length")
    same_start = counted.join(same_length, "_length", "left_semi").where("_n > 1").select("_length", "_prefix")

    hashed = mark_members(begun, same_start, ["_length", "_prefix"], "_shared") \
        .withColumn("_full", F.when(F.col("_shared"), F.sha2("_norm", 256)))
    # Documents that no other can equal get a key of their own, so they don't meet in one partition.
    rows = reliable_checkpoint(hashed.select("doc_id", "_carried", "_full", F.monotonically_increasing_id().alias("_number"), F.coalesce(
        "_full", F.concat(F.lit("alone "), F.col("doc_id").cast("string")), F.lit("alone")).alias("_key")))
    # Stored, so that the join deals out both sides itself and can split the rows of a very large group.
    groups = reliable_checkpoint(rows.where(F.col("_full").isNotNull()).groupBy("_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("_unnamed"), "doc_id", "_number")).alias("_first"), F.count(F.lit(1)).alias("_size")))
    keep = F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_first.doc_id"))
    return rows.join(groups, "_key", "left").select(
        "_carried.*", keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_number") == F.col("_first._number"), F.lit(True)).alias("kept"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct normalised text, the one with the smallest id."""
    return first_rows(docs, copies, "keep_id")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of it stays, with the digest of its normalised text."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.sha2(normalised(), 256).alias("text_sha256"))
    return copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
