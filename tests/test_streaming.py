"""Streaming jobs: results after stop, new arrivals and restart, and after a
replayed micro-batch, equal the batch jobs over the same rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tessera.operators import keyed as K
from tessera.operators import text as T
from tessera.session import new_workspace
from tessera.sources import feed as FD
from tessera.streaming import jobs as S

from .compare import spark_bag


def _split_table(src: str, dst_folder: str, name: str, parts: int) -> list[str]:
    """Write the rows of ``src`` as ``parts`` files, returned in arrival order (not yet placed)."""
    table = pq.read_table(src)
    n = table.num_rows
    staged = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst_folder, f"staged-{name}-{i}.parquet")
        pq.write_table(piece, path)
        staged.append(path)
    return staged


def _arrive(staged: str, folder: str, name: str) -> None:
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    os.rename(staged, os.path.join(folder, f"{name}.parquet", os.path.basename(staged)))


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("table", ["book_lines", "student_marks"])
def test_restart_and_replay(spark, sf001, tmp_path, table):
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    staged = _split_table(f"{sf001}/{table}.parquet", str(tmp_path), table, 4)
    ws = new_workspace(spark, f"stream_{table}")
    run = S.word_count_stream if table == "book_lines" else S.marks_mean_stream
    schema = spark.read.parquet(f"{sf001}/{table}.parquet").schema

    def go():
        return run(spark, folder, ws, max_files_per_trigger=1)

    for f in staged[:2]:
        _arrive(f, folder, table)
    go()                                   # first run, then stop
    for f in staged[2:]:
        _arrive(f, folder, table)
    _drop_last_commit(ws.path("checkpoint"))
    got = spark_bag(go())                  # restart: replays the last batch, then the new files
    full = spark.read.schema(schema).parquet(f"{sf001}/{table}.parquet")
    want = spark_bag(T.word_count(full) if table == "book_lines" else K.mean_per_key(full, "name", "mark"))
    assert got == want


def test_people_stream_restart(spark, sf001, tmp_path):
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    staged = _split_table(f"{sf001}/person_rows.parquet", str(tmp_path), "person_rows", 3)
    ws = new_workspace(spark, "stream_people")
    _arrive(staged[0], folder, "person_rows")
    S.people_ingest_stream(spark, folder, ws, max_files_per_trigger=1)
    for f in staged[1:]:
        _arrive(f, folder, "person_rows")
    _drop_last_commit(ws.path("checkpoint"))
    out = S.people_ingest_stream(spark, folder, ws, max_files_per_trigger=1)
    rows = out.collect()
    ids = [r["row_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r[0] for r in spark.read.parquet(f"{sf001}/person_rows.parquet").select("row_id").collect()}


def test_feed_stream_loads_each_file_once(spark, sf001, tmp_path):
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    staged = _split_table(f"{sf001}/weather_feed.parquet", str(tmp_path), "weather_feed", 2)
    ws = new_workspace(spark, "stream_feed")
    _arrive(staged[0], folder, "weather_feed")
    S.feed_load_stream(spark, folder, ws, max_files_per_trigger=1)
    _arrive(staged[1], folder, "weather_feed")
    _drop_last_commit(ws.path("checkpoint"))
    got = spark_bag(S.feed_load_stream(spark, folder, ws, max_files_per_trigger=1))
    lines = spark.read.parquet(f"{sf001}/weather_feed.parquet")
    want = spark_bag(FD.accepted_rows(FD.parse_feed_lines(lines.dropDuplicates(["feed_file", "line_no", "line"]))))
    assert got == want
