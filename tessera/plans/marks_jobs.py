"""Jobs over the marks register (``student_marks``) and the hand-typed
make-up marks (``makeup_marks``), both ``name, subject, mark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import python_tuple_literal, strip_white_space
from ..operators import keyed as K
from ..operators.routing import assign_parts, read_parts, write_parts
from ..session import new_workspace, read_table
from ..sources.tables import save_table
from ..sources.text import write_lines

# The subject list, in part order.
SUBJECTS = ("Maths", "Physics", "Chemistry", "Biology")

_SUBJECT_ORDER_SQL = "list_position(['Maths', 'Physics', 'Chemistry', 'Biology'], subject) - 1"


def _marks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student_marks")


def _makeup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "makeup_marks")


def _render_mark_row(df: DataFrame):
    return python_tuple_literal((F.col("name"), True), (F.col("subject"), True), (F.col("mark"), False))


def marks_overall_mean(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the mean of all non-NULL marks, 0.0 when there are none."""
    return K.overall_mean(_marks(spark, folder), "mark")


MARKS_OVERALL_MEAN_SQL = """
SELECT coalesce(avg(mark), 0.0)::DOUBLE AS mean_mark FROM student_marks
"""


def marks_mean_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Mean mark per name through the mergeable sum-and-count combiner."""
    return K.mean_per_key(_marks(spark, folder), "name", "mark")


MARKS_MEAN_PER_STUDENT_SQL = """
SELECT name, coalesce(avg(mark), 0.0)::DOUBLE AS mean_mark FROM student_marks GROUP BY name
"""


def marks_union(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of both registers, written as one text output."""
    ws = new_workspace(spark, "marks_union")
    union = K.union_all([_marks(spark, folder).select("name", "subject", "mark"),
                         _makeup(spark, folder).select("name", "subject", "mark")])
    write_lines(union, ws.path("text"), _render_mark_row(union))
    return union


MARKS_UNION_SQL = """
SELECT name, subject, mark FROM student_marks UNION ALL SELECT name, subject, mark FROM makeup_marks
"""


def marks_subject_split(spark: SparkSession, folder: str) -> DataFrame:
    """Four disjoint parts by subject; any NULL or unknown subject fails the job.

    The parts are written in one job; a failing row aborts it before commit,
    so nothing is written and nothing is returned.
    """
    ws = new_workspace(spark, "marks_subject_split")
    parts = assign_parts(_marks(spark, folder), "subject", SUBJECTS, strict=True)
    write_parts(parts, ws.path("parts"))
    return read_parts(spark, ws.path("parts"), parts.schema).select("name", "subject", "mark", "part")


MARKS_SUBJECT_SPLIT_SQL = f"""
SELECT name, subject, mark, CAST({_SUBJECT_ORDER_SQL} AS INTEGER) AS part FROM student_marks
"""


def makeup_marks_split_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Subject parts of the make-up marks; unknown subjects go to a quarantine output."""
    ws = new_workspace(spark, "makeup_split")
    parts = assign_parts(_makeup(spark, folder), "subject", SUBJECTS, strict=False)
    write_parts(parts, ws.path("parts"))
    return read_parts(spark, ws.path("parts"), parts.schema).select("name", "subject", "mark", "part")


MAKEUP_MARKS_SPLIT_QUARANTINE_SQL = f"""
SELECT name, subject, mark, CAST(nullif({_SUBJECT_ORDER_SQL}, -1) AS INTEGER) AS part FROM makeup_marks
"""


def marks_group_by_student(spark: SparkSession, folder: str) -> DataFrame:
    """Every mark of each name in one sorted list (NULLs first)."""
    return K.group_values(_marks(spark, folder), "name", "mark", "marks")


MARKS_GROUP_BY_STUDENT_SQL = """
SELECT name, list_sort(list(mark), 'ASC', 'NULLS FIRST') AS marks FROM student_marks GROUP BY name
"""


def marks_sum_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each name's non-NULL marks, 0 when all are NULL."""
    return K.sum_per_key(_marks(spark, folder), "name", "mark")


MARKS_SUM_PER_STUDENT_SQL = """
SELECT name, CAST(coalesce(sum(mark), 0) AS BIGINT) AS total FROM student_marks GROUP BY name
"""


def marks_row_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """How often each distinct (name, subject, mark) row occurs."""
    return K.row_multiplicity(_marks(spark, folder), ["name", "subject", "mark"])


MARKS_ROW_MULTIPLICITY_SQL = """
SELECT name, subject, mark, count(*) AS n FROM student_marks GROUP BY name, subject, mark
"""


def marks_mean_per_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Number of non-NULL marks and their mean per subject."""
    return K.count_and_mean_per_key(_marks(spark, folder), "subject", "mark")


MARKS_MEAN_PER_SUBJECT_SQL = """
SELECT subject, count(mark) AS n_marks, coalesce(avg(mark), 0.0)::DOUBLE AS mean_mark
FROM student_marks GROUP BY subject
"""


def marks_top_students_per_subject(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten names with the highest mean mark in each subject."""
    means = _marks(spark, folder).groupBy("subject", "name").agg(F.avg("mark").alias("mean_mark")) \
        .where(F.col("mean_mark").isNotNull())
    ranked = K.top_k_per_group(means, ["subject"], [F.desc("mean_mark"), F.asc("name")], k)
    return ranked.select("subject", "rank", "name", "mean_mark")


MARKS_TOP_STUDENTS_PER_SUBJECT_SQL = """
SELECT subject, CAST(rank AS INTEGER) AS rank, name, mean_mark FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY mean_mark DESC, name) AS rank FROM (
    SELECT subject, name, avg(mark)::DOUBLE AS mean_mark FROM student_marks
    GROUP BY subject, name HAVING count(mark) > 0))
WHERE rank <= 10
"""


def marks_cogroup_main_makeup(spark: SparkSession, folder: str) -> DataFrame:
    """Per name, the (subject, mark) pairs from each register, one list per source."""
    return K.cogroup({"main": _marks(spark, folder), "makeup": _makeup(spark, folder)},
                     "name", {"main": ["subject", "mark"], "makeup": ["subject", "mark"]})


MARKS_COGROUP_MAIN_MAKEUP_SQL = """
WITH names AS (SELECT name FROM student_marks UNION SELECT name FROM makeup_marks)
SELECT n.name,
  coalesce((SELECT list({'subject': subject, 'mark': mark}
                 ORDER BY subject ASC NULLS FIRST, mark ASC NULLS FIRST)
            FROM student_marks s WHERE s.name IS NOT DISTINCT FROM n.name), []) AS main,
  coalesce((SELECT list({'subject': subject, 'mark': mark}
                 ORDER BY subject ASC NULLS FIRST, mark ASC NULLS FIRST)
            FROM makeup_marks m WHERE m.name IS NOT DISTINCT FROM n.name), []) AS makeup
FROM names n
"""


def term_report(marks: DataFrame) -> DataFrame:
    """One row per student name: the mean in each subject, and over all marks.

    A subject in which a name has rows but no mark gives 0.0, one without rows
    NULL. Rows of subjects outside the list count nowhere.
    """
    subject = F.lower(strip_white_space("subject"))
    means = []
    for known in SUBJECTS:
        here = subject == known.lower()
        means.append(F.when(F.count(F.when(here, 1)) > 0, F.coalesce(F.avg(F.when(here, F.col("mark"))), F.lit(0.0))).alias(known.lower()))
    return marks.where(_known_subject()).groupBy(strip_white_space("name").alias("name")).agg(
        *means, F.count("mark").alias("n_marks"), F.coalesce(F.avg("mark"), F.lit(0.0)).alias("mean_mark"))


def _known_subject():
    return F.coalesce(F.lower(strip_white_space("subject")).isin([s.lower() for s in SUBJECTS]), F.lit(False))


def marks_term_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store each student's subject means over both registers; rows with an unusable subject are set aside unchanged."""
    ws = new_workspace(spark, "marks_term_report")
    marks = K.union_all([df.select("name", "subject", "mark") for df in (_marks(spark, folder), _makeup(spark, folder))])
    marks.where(~_known_subject()).write.parquet(ws.path("quarantine"))
    return save_table(term_report(marks), ws.table("report"), ws.path("report"))


_STRIP_SQL = r"regexp_replace({x}, '^[\p{{Z}}\x{{09}}-\x{{0D}}]+|[\p{{Z}}\x{{09}}-\x{{0D}}]+$', '', 'g')"
MARKS_TERM_REPORT_SQL = f"""
WITH m AS (SELECT {_STRIP_SQL.format(x='name')} AS name, lower({_STRIP_SQL.format(x='subject')}) AS subject, mark
  FROM (SELECT name, subject, mark FROM student_marks UNION ALL SELECT name, subject, mark FROM makeup_marks))
SELECT name, {", ".join(f"CASE WHEN bool_or(subject = '{s.lower()}') THEN coalesce(avg(mark) FILTER (WHERE subject = '{s.lower()}'), 0.0) END"
                        f" AS {s.lower()}" for s in SUBJECTS)},
  count(mark) AS n_marks, coalesce(avg(mark), 0.0) AS mean_mark
FROM m WHERE subject IN ({", ".join(f"'{s.lower()}'" for s in SUBJECTS)}) GROUP BY name
"""
