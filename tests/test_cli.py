"""The command-line runner finds the jobs and runs one."""

from __future__ import annotations

import inspect

from tessera.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    for name in ("lower_word_count", "people_partition_between", "streaming_word_count", "rain_classifier"):
        assert name in found
    for fn in found.values():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "folder"]


def test_run_one_job(spark, sf0001, capsys):
    assert main(["marks_overall_mean", sf0001]) == 0
    assert "marks_overall_mean: 1 rows" in capsys.readouterr().out
