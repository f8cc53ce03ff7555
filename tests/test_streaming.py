"""Streaming jobs over small made-up arrivals: re-deliveries across batches, newer
versions retracting older ones, late older versions, hidden files and restarts."""

from __future__ import annotations

import datetime as dt
import os

from spindle.sources.tables import SCHEMAS
from spindle.streaming import corpus as stream_corpus
from spindle.streaming import points as stream_points
from spindle.streaming import values as stream_values
from spindle.streaming.common import counts_sink

T0 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def _at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Made-up corpus lines: (line_id, file_path, line_no, line, written_at, ingested_at).
BATCHES = [
    [
        (1, "/c/a.txt", 1, "red fish red", _at(0), _at(1)),
        (2, "/c/a.txt", 2, "", _at(0), _at(1)),
        (3, "/c/_tmp.txt", 1, "hidden words", _at(0), _at(1)),
    ],
    [
        (1, "/c/a.txt", 1, "red fish red", _at(0), _at(1)),  # re-delivered
        (4, "/c/b.txt", 1, "blue fish", _at(0), _at(2)),
        (5, "/c/a.txt", 3, "one more", _at(0), _at(3)),
    ],
    [
        (6, "/c/a.txt", 1, "new text", _at(60), _at(70)),  # a newer version of a.txt
    ],
    [
        (7, "/c/a.txt", 1, "stale version", _at(-600), _at(80)),  # an older version, late
        (8, "/d/b.txt", 1, "blue sky", _at(5), _at(81)),
    ],
]


def _land(spark, root, i, rows, table="doc_lines"):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(root, f"slice-{i:04d}"))


def test_word_count_stream_retracts_and_dedupes(spark, scratch):
    land, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for i, rows in enumerate(BATCHES):
        _land(spark, land, i, rows)
        stream_corpus.start_file_counts(spark, land, out, ckpt).awaitTermination()
    got = {r.word: r.cnt for r in stream_corpus.word_counts_table(spark, out).collect()}
    assert got == {"new": 1, "text": 1, "blue": 2, "fish": 1, "sky": 1}


def test_lines_landing_hours_behind_are_counted_once(spark, scratch):
    land, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    # Made-up lines: the third slice was ingested ten hours before the newest one already seen.
    late = (3, "/c/c.txt", 1, "late line", _at(-10), _at(-5))
    slices = [
        [(1, "/c/a.txt", 1, "first", _at(0), _at(1))],
        [(2, "/c/b.txt", 1, "second", _at(590), _at(600))],
        [late],
        [late, (1, "/c/a.txt", 1, "first", _at(0), _at(1))],  # both re-delivered
    ]
    for i, rows in enumerate(slices):
        _land(spark, land, i, rows)
        stream_corpus.start_file_counts(spark, land, out, ckpt).awaitTermination()
    got = {r.word: r.cnt for r in stream_corpus.word_counts_table(spark, out).collect()}
    assert got == {"first": 1, "second": 1, "late": 1, "line": 1}


def test_a_newer_version_without_words_replaces_the_older_one(spark, scratch):
    land, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    # Made-up lines: the file is rewritten as one blank line.
    for i, rows in enumerate([[(1, "/c/a.txt", 1, "old words", _at(0), _at(1))], [(2, "/c/a.txt", 1, None, _at(5), _at(6))]]):
        _land(spark, land, i, rows)
        stream_corpus.start_file_counts(spark, land, out, ckpt).awaitTermination()
    assert stream_corpus.word_counts_table(spark, out).collect() == []


def test_a_repeated_micro_batch_counts_once(spark, scratch):
    out = os.path.join(scratch, "out")
    write = counts_sink(out, ["value"])
    batch = spark.createDataFrame([(5,), (5,), (7,)], "value int")
    write(batch, 0)
    write(batch, 1)
    write(batch, 1)  # the same batch again, as after a restart
    assert {r.value: r.cnt for r in stream_values.value_counts_table(spark, out).collect()} == {5: 4, 7: 2}


def test_index_and_hourly_streams(spark, scratch):
    land = os.path.join(scratch, "landing")
    for i, rows in enumerate(BATCHES):
        _land(spark, land, i, rows)
        stream_corpus.start_file_counts(spark, land, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")).awaitTermination()
    index = {(r.word, r.doc): r.tf for r in stream_corpus.index_table(spark, os.path.join(scratch, "out")).collect()}
    assert index == {("new", "a.txt"): 1, ("text", "a.txt"): 1, ("blue", "b.txt"): 2, ("fish", "b.txt"): 1, ("sky", "b.txt"): 1}
    hourly = {(r.window_start.hour, r.word): r.cnt for r in stream_corpus.hourly_table(spark, os.path.join(scratch, "out")).collect()}
    assert hourly == {(11, "new"): 1, (11, "text"): 1, (10, "blue"): 2, (10, "fish"): 1, (10, "sky"): 1}


def test_value_count_stream(spark, scratch):
    land, out, rej, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "rej", "ckpt"))
    # Made-up integer lines: (rec_id, file_path, line_no, line, ingested_at).
    batches = [
        [(1, "/i/a", 1, "5", _at(0)), (2, "/i/a", 2, "+5", _at(0)), (3, "/i/a", 3, "x", _at(0))],
        [(2, "/i/a", 2, "+5", _at(0)), (4, "/i/_t", 1, "9", _at(1)), (5, "/i/b", 1, "-007", _at(2))],
    ]
    for i, rows in enumerate(batches):
        _land(spark, land, i, rows, "number_lines")
        for q in stream_values.start_value_counts(spark, land, out, rej, ckpt):
            q.awaitTermination()
    assert {r.value: r.cnt for r in stream_values.value_counts_table(spark, out).collect()} == {5: 2, -7: 1}
    assert [r.rec_id for r in spark.read.parquet(rej).collect()] == [3]


def test_point_streams(spark, scratch):
    land = os.path.join(scratch, "landing")
    # Made-up point lines: (point_id, file_path, line_no, line, ingested_at).
    batches = [
        [(1, "/p/a", 1, "0,0", _at(0)), (2, "/p/a", 2, "10,10,", _at(0)), (3, "/p/a", 3, "NaN,1", _at(0))],
        [(2, "/p/a", 2, "10,10,", _at(0)), (4, "/p/a", 4, " 9 , 11 ", _at(1))],
    ]
    seeds = [[0.0, 0.0], [10.0, 10.0]]
    for i, rows in enumerate(batches):
        _land(spark, land, i, rows, "point_lines")
        stream_points.start_assignment(spark, land, seeds, os.path.join(scratch, "as"), os.path.join(scratch, "ck1")).awaitTermination()
        stream_points.start_streaming_kmeans(
            spark, land, seeds, os.path.join(scratch, "km"), os.path.join(scratch, "ck2")
        ).awaitTermination()
    labels = {r.point_id: r.cluster_id for r in spark.read.parquet(os.path.join(scratch, "as")).collect()}
    assert labels == {1: 0, 2: 1, 4: 1}
    centres = stream_points.centres_table(spark, os.path.join(scratch, "km"))
    last = centres.agg({"batch": "max"}).collect()[0][0]
    final = {r.cluster_id: (list(r.centroid), r.weight) for r in centres.filter(f"batch = {last}").collect()}
    assert final[0] == ([0.0, 0.0], 1.0)
    assert final[1][1] == 2.0 and final[1][0] == [9.5, 10.5]


def test_late_window_counts_drop_lines_after_the_allowance(spark, scratch):
    land, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    # Made-up lines: hour 10 closes once writing time passes 12:00 (one hour plus the allowance).
    batches = [
        [(1, "/c/a.txt", 1, "red red", _at(5), _at(6)), (2, "/c/a.txt", 2, "blue", _at(10), _at(11))],
        [(3, "/c/b.txt", 1, "green", _at(185), _at(186))],  # writing time 13:05 closes hour 10
        [(4, "/c/c.txt", 1, "late red", _at(20), _at(200))],  # written in hour 10, arrives after it closed
        [(5, "/c/d.txt", 1, "tail", _at(400), _at(401))],  # moves writing time far enough to close hour 13
    ]
    for i, rows in enumerate(batches):
        _land(spark, land, i, rows)
        stream_corpus.start_late_window_counts(spark, land, out, ckpt, allowance="1 hour").awaitTermination()
    got = {(r.window_start.hour, r.word): r.cnt for r in spark.read.parquet(out).collect()}
    assert got == {(10, "red"): 2, (10, "blue"): 1, (13, "green"): 1}
