"""Marks and contacts jobs: DuckDB SQL at sf0.01 and on the odd tables,
goldens on the small marks register, and a brute-force check of clusters."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.operators import keyed as K
from tessera.operators.routing import assign_parts
from tessera.plans import contact_jobs as C
from tessera.plans import marks_jobs as M

from .compare import assert_same_bag
from .conftest import duck

MARKS_JOBS = [n[:-4].lower() for n in dir(M) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", MARKS_JOBS)
def test_marks_job_matches_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same_bag(getattr(M, name)(spark, d), duck(d), getattr(M, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contact_cogroup_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_bag(C.contact_cogroup(spark, d), duck(d), C.CONTACT_COGROUP_SQL)


# A small marks register: seven students, four subjects each.
MARKS = {
    "Joseph": (83, 74, 91, 82), "Jimmy": (69, 62, 97, 80), "Tina": (78, 73, 68, 87),
    "Thomas": (87, 93, 91, 74), "Cory": (56, 65, 71, 68), "Jackeline": (86, 62, 75, 83),
    "Juan": (63, 69, 64, 60),
}


@pytest.fixture()
def marks(spark):
    rows = [(n, s, m) for n, ms in MARKS.items() for s, m in zip(M.SUBJECTS, ms)]
    return spark.createDataFrame(rows, "name string, subject string, mark bigint")


def test_marks_goldens(spark, marks):
    assert abs(K.overall_mean(marks, "mark").first()[0] - 2111 / 28) < 1e-9
    means = dict(K.mean_per_key(marks, "name", "mark").collect())
    assert means["Thomas"] == 86.25 and means["Juan"] == 64.0
    rows = marks.collect()
    union = K.union_all([marks.limit(0).union(spark.createDataFrame(rows[:3], marks.schema)),
                         spark.createDataFrame(rows[-4:], marks.schema)])
    assert union.count() == 7
    parts = assign_parts(marks, "subject", M.SUBJECTS).groupBy("part").count().collect()
    assert sorted((r["part"], r["count"]) for r in parts) == [(0, 7), (1, 7), (2, 7), (3, 7)]


def test_empty_and_null_means(spark):
    empty = spark.createDataFrame([], "name string, subject string, mark bigint")
    assert K.overall_mean(empty, "mark").collect()[0][0] == 0.0
    assert K.mean_per_key(empty, "name", "mark").count() == 0
    nulls = spark.createDataFrame([("a", "Maths", None), (None, "Maths", 4)], "name string, subject string, mark bigint")
    assert dict(K.mean_per_key(nulls, "name", "mark").collect()) == {"a": 0.0, None: 4.0}


def test_strict_split_fails_on_unknown_subject(spark):
    df = spark.createDataFrame([("a", "Maths", 1), ("b", "maths", 2)], "name string, subject string, mark bigint")
    with pytest.raises(PySparkException):
        assign_parts(df, "subject", M.SUBJECTS).collect()
    loose = assign_parts(df, "subject", M.SUBJECTS, strict=False).orderBy("name").collect()
    assert [r["part"] for r in loose] == [0, None]


def test_cogroup_small(spark):
    emails = spark.createDataFrame([("amy", "amy@example.com"), ("carl", "carl@example.com"),
                                    ("julia", "julia@example.com"), ("carl", "carl@email.com"),
                                    (None, "x@y"), ("amy", None)], "name string, email string")
    phones = spark.createDataFrame([("amy", "111-222-3333"), ("james", "222-333-4444"),
                                    ("amy", "333-444-5555"), ("carl", "444-555-6666"), (None, "1")],
                                   "name string, phone string")
    got = {r["name"]: r["line"] for r in C.cogroup_contacts(emails, phones).collect()}
    assert got["james"] == "james : [] - ['222-333-4444']"
    assert got["amy"] == "amy : [None, 'amy@example.com'] - ['111-222-3333', '333-444-5555']"
    assert got[None] == "None : ['x@y'] - ['1']"
    assert len(got) == 5


def _union_find_clusters(emails, phones):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    import re
    for name, email in emails:
        if name is None:
            continue
        parent.setdefault(name, name)
        if email is not None and email.strip():
            by_key.setdefault("e" + email.strip().lower(), []).append(name)
    for name, phone in phones:
        if name is None:
            continue
        parent.setdefault(name, name)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) == 11 and digits.startswith("1"):
                digits = digits[1:]
            if digits:
                by_key.setdefault("p" + digits, []).append(name)
    for names in by_key.values():
        for n in names[1:]:
            union(names[0], n)
    return {n: find(n) for n in parent}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    emails = spark.read.parquet(f"{d}/contact_emails.parquet")
    phones = spark.read.parquet(f"{d}/contact_phones.parquet")
    want = _union_find_clusters([tuple(r) for r in emails.collect()], [tuple(r) for r in phones.collect()])
    got = dict(C.contact_identity_clusters(spark, d).collect())
    assert got == want


def test_identity_clusters_chain(spark):
    # a-b share an email, b-c a phone, c-d an email: one cluster through three hops.
    emails = spark.createDataFrame([("d", " X@a.com"), ("c", "x@A.com "), ("b", "m@b"), ("a", "M@B"), ("e", None)],
                                   "name string, email string")
    phones = spark.createDataFrame([("b", "+1 555 201 3344"), ("c", "(555) 201 3344"), (None, "555-201-3344")],
                                   "name string, phone string")
    got = dict(C.identity_clusters(emails, phones).collect())
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}
