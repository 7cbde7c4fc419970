"""Text sink and scan round trip on small rows built here."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from tessera.sources.text import read_lines, write_lines


def test_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([("alpha",), (None,), ("  spaced",), ("été ²",)], "line string")
    path = str(tmp_path / "out")
    write_lines(rows, path, "line")
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert files and all(f.endswith(".txt") for f in files)
    back = sorted(r["line"] for r in read_lines(spark, path).collect())
    assert back == sorted(["alpha", "", "  spaced", "été ²"])
    with pytest.raises(PySparkException):
        write_lines(rows, path, "line")
    write_lines(rows.limit(1), path, "line", replace=True)
    assert read_lines(spark, path).count() == 1


def test_line_breaks(spark, tmp_path):
    path = tmp_path / "in.txt"
    path.write_bytes(b"a\r\nb\rc\n\nd")
    lines = read_lines(spark, str(path), with_file=True).collect()
    assert [r["line"] for r in lines] == ["a", "b", "c", "", "d"]
    assert lines[0]["file_path"].endswith("in.txt")
