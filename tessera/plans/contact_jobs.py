"""Jobs over contacts: ``contact_emails (name, email)`` and ``contact_phones (name, phone)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WHITE_SPACE_CLASS, python_list_literal
from ..operators import keyed as K
from ..operators.graph import bipartite_components
from ..session import new_workspace, read_table
from ..sources.text import write_lines


def _emails(spark, folder):
    return read_table(spark, folder, "contact_emails")


def _phones(spark, folder):
    return read_table(spark, folder, "contact_phones")


def cogroup_contacts(emails: DataFrame, phones: DataFrame) -> DataFrame:
    """``name, emails, phones, line``: every email and phone of each name.

    ``line`` renders ``name : ['a', 'b'] - ['c']``, NULL as ``None``.
    """
    grouped = K.cogroup({"emails": emails, "phones": phones}, "name", {"emails": "email", "phones": "phone"})
    line = F.concat(F.coalesce(F.col("name"), F.lit("None")), F.lit(" : "), python_list_literal("emails"),
                    F.lit(" - "), python_list_literal("phones"))
    return grouped.select("name", "emails", "phones", line.alias("line"))


def contact_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Co-group job: one rendered text line per contact name."""
    ws = new_workspace(spark, "contact_cogroup")
    result = cogroup_contacts(_emails(spark, folder), _phones(spark, folder))
    result.write.mode("overwrite").parquet(ws.path("result"))
    stored = spark.read.parquet(ws.path("result"))
    write_lines(stored, ws.path("text"), "line")
    return stored


def email_key(email) -> "F.Column":
    """Email with surrounding white space removed, lower-cased; empty gives NULL."""
    trimmed = F.regexp_replace(email, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")
    return F.when(F.length(trimmed) > 0, F.lower(trimmed))


def phone_key(phone) -> "F.Column":
    """Digits only, a leading 1 dropped when 11 digits remain; no digits gives NULL."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)) \
        .otherwise(digits)
    return F.when(F.length(digits) > 0, national)


def identity_clusters(emails: DataFrame, phones: DataFrame) -> DataFrame:
    """``name, cluster``: names linked through a shared email or phone key,
    transitively; the cluster is the smallest name of the component."""
    links = emails.select("name", F.concat(F.lit("e:"), email_key(F.col("email"))).alias("key")).unionByName(
        phones.select("name", F.concat(F.lit("p:"), phone_key(F.col("phone"))).alias("key")))
    links = links.where(F.col("name").isNotNull() & F.col("key").isNotNull())
    names = emails.select("name").unionByName(phones.select("name")).where(F.col("name").isNotNull()).distinct()
    return bipartite_components(names, links, node="name", link="key", label="cluster")


def contact_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of names linked by shared email or phone keys."""
    return identity_clusters(_emails(spark, folder), _phones(spark, folder))


CONTACT_COGROUP_SQL = """
WITH names AS (SELECT name FROM contact_emails UNION SELECT name FROM contact_phones),
g AS (
  SELECT n.name,
    coalesce((SELECT list_sort(list(email), 'ASC', 'NULLS FIRST') FROM contact_emails e
              WHERE e.name IS NOT DISTINCT FROM n.name), []) AS emails,
    coalesce((SELECT list_sort(list(phone), 'ASC', 'NULLS FIRST') FROM contact_phones p
              WHERE p.name IS NOT DISTINCT FROM n.name), []) AS phones
  FROM names n)
SELECT name, emails, phones,
  coalesce(name, 'None') || ' : [' ||
  array_to_string(list_transform(emails, lambda x: coalesce('''' || x || '''', 'None')), ', ') || '] - [' ||
  array_to_string(list_transform(phones, lambda x: coalesce('''' || x || '''', 'None')), ', ') || ']' AS line
FROM g
"""
