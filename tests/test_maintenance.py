"""Updates of stored results and exports, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spindle.operators import clustering
from spindle.plans import ingest, maintenance
from spindle.sources import increments, numbering
from spindle.sources.tables import SCHEMAS

T0, T1, T2, T3 = (dt.datetime(2024, 5, day, 12, tzinfo=dt.timezone.utc) for day in (1, 2, 3, 4))


def rows_of(spark, table, rows):
    """Rows of a line table: (id, file, line number, line, written, ingested)."""
    names = [f.name for f in SCHEMAS[table].fields]
    key = names[0] if names[0].endswith("_id") else next(n for n in names if n.endswith("_id"))
    records = [dict(zip((key, "file_path", "line_no", "line", "written_at", "ingested_at"), r)) for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], SCHEMAS[table])


@pytest.fixture()
def doc_lines(spark):
    return rows_of(spark, "doc_lines", [
        (1, "/a/x.txt", 1, "red red blue", T0, T0),
        (2, "/a/y.txt", 1, "blue green", T0, T0),
        (3, "/a/x.txt", 1, "red grey", T2, T2),  # a rewrite of x.txt
        (4, "/b/z.txt", 1, "green", T3, T3),
    ])


def test_repeated_word_count_merges_change_nothing(spark, doc_lines, scratch):
    table = os.path.join(scratch, "counts")
    first = spark.createDataFrame([("red", 2), ("blue", 2), ("green", 1)], "word string, cnt bigint")
    increments.add(first, table, T1)
    counts = lambda: {r.word: r.cnt for r in maintenance.stored_word_counts(spark, table).collect()}
    for _ in range(2):
        maintenance.merge_word_counts(spark, doc_lines, table, T1, T2)
        assert counts() == {"red": 1, "blue": 1, "green": 1, "grey": 1}
    with pytest.raises(ValueError):
        maintenance.merge_word_counts(spark, doc_lines, table, T1, T3)
    maintenance.merge_word_counts(spark, doc_lines, table, T2, T3)
    assert counts() == {"red": 1, "blue": 1, "green": 2, "grey": 1}


def test_index_upsert_writes_changed_documents_only(spark, doc_lines, scratch):
    index = os.path.join(scratch, "index")
    first = [("red", "x.txt", 2), ("blue", "x.txt", 1), ("blue", "y.txt", 1), ("green", "y.txt", 1)]
    increments.add(spark.createDataFrame(first, "word string, doc string, tf bigint"), index, T1)
    for _ in range(2):
        maintenance.upsert_index(spark, doc_lines, index, T1, T2)
        got = {tuple(r) for r in maintenance.stored_index(spark, index).collect()}
        assert got == {("red", "x.txt", 1), ("grey", "x.txt", 1), ("blue", "y.txt", 1), ("green", "y.txt", 1)}
    assert {r.doc for r in increments.read(spark, index).filter(F.col("until") == increments.micros(T2)).collect()} == {"x.txt"}


def test_compacting_changes_nothing_for_readers(spark, doc_lines, scratch):
    index, counts = os.path.join(scratch, "index"), os.path.join(scratch, "counts")
    first = [("red", "x.txt", 2), ("blue", "x.txt", 1), ("blue", "y.txt", 1), ("green", "y.txt", 1)]
    increments.add(spark.createDataFrame(first, "word string, doc string, tf bigint"), index, T1)
    increments.add(spark.createDataFrame([("red", 2), ("blue", 2), ("green", 1)], "word string, cnt bigint"), counts, T1)
    maintenance.upsert_index(spark, doc_lines, index, T1, T2)
    maintenance.merge_word_counts(spark, doc_lines, counts, T1, T2)
    reader = maintenance.stored_index(spark, index)
    before = sorted(map(tuple, reader.collect()))
    for _ in range(2):
        maintenance.compact_index(spark, index)
        maintenance.compact_word_counts(spark, counts)
        assert len(increments.parts(spark, index)) == len(increments.parts(spark, counts)) == 1
        assert sorted(map(tuple, reader.collect())) == sorted(map(tuple, maintenance.stored_index(spark, index).collect())) == before
    for _ in range(2):
        maintenance.upsert_index(spark, doc_lines, index, T1, T2)  # done before, so nothing happens
        maintenance.upsert_index(spark, doc_lines, index, T2, T3)
        maintenance.merge_word_counts(spark, doc_lines, counts, T2, T3)
        got = {tuple(r) for r in maintenance.stored_index(spark, index).collect()}
        assert got == {("red", "x.txt", 1), ("grey", "x.txt", 1), ("blue", "y.txt", 1), ("green", "y.txt", 1), ("green", "z.txt", 1)}
        assert {tuple(r) for r in maintenance.stored_word_counts(spark, counts).collect()} == {("red", 1), ("blue", 1), ("green", 2), ("grey", 1)}


def test_repeated_appends_keep_the_numbering(spark, scratch):
    numbers = rows_of(spark, "number_lines", [(1, "/n/a", 1, "5", T2, T2), (2, "/n/a", 2, "x", T2, T2), (3, "/n/a", 3, "-1", T2, T2)])
    table, rejects = os.path.join(scratch, "numbering"), os.path.join(scratch, "rejects")
    numbering.add_counts(spark.createDataFrame([(5, 2)], "value int, cnt bigint"), table, T1)
    for _ in range(2):
        maintenance.append_numbers(spark, numbers, table, T1, T2, rejects)
        got = sorted(tuple(r) for r in numbering.read_runs(spark, table).select("value", "first_position", "last_position").collect())
        assert got == [(-1, 1, 1), (5, 2, 4)]
        assert [r.line for r in increments.read(spark, rejects).collect()] == ["x"]


def test_appends_leave_other_value_ranges_alone(spark, scratch):
    table, width = os.path.join(scratch, "ranges"), 1 << numbering.RANGE_BITS
    counts = lambda *rows: spark.createDataFrame(list(rows), "value int, cnt bigint")
    runs = lambda: sorted(tuple(r) for r in numbering.read_runs(spark, table).collect())
    numbering.add_counts(counts((-(1 << 31), 1), (-1, 2), (7, 3), (width, 1), ((1 << 31) - 1, 4)), table, T1)
    before = numbering.stored_ranges(spark, table)
    numbering.add_counts(counts((7, 1), (3, 2)), table, T2)
    after = numbering.stored_ranges(spark, table)
    assert [number for number in after if after[number] != before[number]] == [0]
    lowest, highest = -(1 << 31), (1 << 31) - 1
    assert runs() == [(lowest, 1, 1, 1), (-1, 2, 2, 3), (3, 2, 4, 5), (7, 4, 6, 9), (width, 1, 10, 10), (highest, 4, 11, 14)]
    numbering.add_counts(counts(), table, T3)  # an interval without valid lines
    assert numbering.stored_ranges(spark, table) == after and len(runs()) == 6


def test_exported_files_hold_their_lines_in_order(spark, scratch):
    rows = [(i, "/a b/long.txt", i, f"line {i}", T0, T0) for i in range(1, 300)]
    rows += [(1000, "/c.txt", 2, None, T0, T0), (1001, "/c.txt", 1, "é", T0, T0), (1002, "/_hidden", 1, "no", T0, T0)]
    tables, root = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    rows_of(spark, "doc_lines", rows).repartition(4).write.parquet(os.path.join(tables, "doc_lines.parquet"))
    got = {r.file_path: (r.lines, r.chars) for r in ingest.corpus_text_export(spark, tables, root).collect()}
    files = {os.path.join(at, name)[len(root):] for at, _, names in os.walk(root) for name in names if not name.endswith(".crc")}
    assert files == set(got) == {"/a b/long.txt", "/c.txt"}
    assert open(f"{root}/a b/long.txt", encoding="utf-8").read() == "\n".join(f"line {i}" for i in range(1, 300))
    assert open(f"{root}/c.txt", encoding="utf-8").read() == "é\n" and got["/c.txt"] == (2, 1)


def test_squared_error_far_from_the_seed(spark):
    at = [(1e6 + x, 1e6 + y) for x, y in ((0.0, 0.0), (0.05, 0.1), (0.1, 0.05))]
    points = spark.createDataFrame([(list(p),) for p in at], "point array<double>")
    mean = [sum(p[i] for p in at) / 3 for i in (0, 1)]
    wanted = sum((p[i] - mean[i]) ** 2 for p in at for i in (0, 1))
    assert clustering.kmeans_step(points, {0: [0.0, 0.0]}).sse == pytest.approx(wanted, rel=1e-4)
