"""Golden cases on small inputs built here: tokens, counts, the index, the numbered
sort, k-means and the text-file formats."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from spindle.operators import clustering, text
from spindle.plans import files
from spindle.sources.pages import read_page, read_pages, write_pages


def _write(path: str, content: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(content)
    return path


@pytest.mark.parametrize(
    "line, expected",
    [
        ("The the THE", ["The", "the", "THE"]),
        ("well-known -- x", ["well-known", "--", "x"]),
        ("don't a_b 3.14", ["don", "t", "a", "b", "3", "14"]),
        ("Café 中文", ["Caf"]),
        ("?!", []),
        ("", []),
        (None, []),
    ],
)
def test_tokens(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    got = [r.word for r in text.tokenize(df, "line", position="pos").orderBy("pos").collect()]
    assert got == expected


CORPUS = [
    ("a.txt", "red fish, blue fish"),
    ("a.txt", "Red red-fish"),
    ("b.txt", "blue sky; red."),
    ("c.txt", ""),
]
EXPECTED_INDEX = [
    ("Red", 1, "(a.txt,1),"),
    ("blue", 2, "(a.txt,1),(b.txt,1),"),
    ("fish", 2, "(a.txt,2),"),
    ("red", 2, "(a.txt,1),(b.txt,1),"),
    ("red-fish", 1, "(a.txt,1),"),
    ("sky", 1, "(b.txt,1),"),
]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_word_count_and_index(spark, partitions):
    df = spark.createDataFrame(CORPUS, "doc string, line string").repartition(partitions)
    counts = {r.word: r.cnt for r in text.word_count(df).collect()}
    assert counts == {w: c for w, c, _ in EXPECTED_INDEX}
    index = text.render_index(text.inverted_index(text.term_frequencies(df)))
    got = sorted((r.word, r.postings_text) for r in index.collect())
    assert got == [(w, p) for w, _, p in EXPECTED_INDEX]


def test_index_files_round_trip(spark, scratch):
    root = os.path.join(scratch, "in")
    _write(os.path.join(root, "a.txt"), "red fish, blue fish\nRed red-fish")
    _write(os.path.join(root, "b.txt"), "blue sky; red.")
    _write(os.path.join(root, "c.txt"), "")
    out = os.path.join(scratch, "index")
    files.inverted_index_files(spark, root, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == [f"{w}\t{p}" for w, _, p in EXPECTED_INDEX]
    wc = os.path.join(scratch, "wc")
    files.word_count_files(spark, root, wc)
    assert [r.value for r in spark.read.text(wc).collect()] == [f"{w}\t{c}" for w, c, _ in EXPECTED_INDEX]
    with pytest.raises(Exception):
        files.word_count_files(spark, root, wc)


def _points(spark, pts):
    return spark.createDataFrame([([float(v) for v in p],) for p in pts], "point array<double>")


@pytest.mark.parametrize(
    "pts, seeds, final, passes, converged, f32",
    [
        ([(0, 0), (1, 0), (2, 0)], [(0, 0), (2, 0)], {0: [0.5, 0.0], 1: [2.0, 0.0]}, 2, True, False),
        ([(0, 0), (2, 0)], [(0, 0), (100, 100)], {0: [1.0, 0.0]}, 5, False, False),
        ([(0, 0), (2, 0)], [(0, 0), (0, 0)], {0: [1.0, 0.0]}, 5, False, False),
        ([(0, 0), (0.50000001, 0), (1, 0)], [(0, 0), (1, 0)], {0: [0.0, 0.0], 1: [0.750000005, 0.0]}, 2, True, False),
        ([(0, 0), (0.50000001, 0), (1, 0)], [(0, 0), (1, 0)], {0: [0.250000005, 0.0], 1: [1.0, 0.0]}, 2, True, True),
        ([(0, 0, 0), (0, 0, 2), (10, 0, 0), (12, 0, 0)], [(0, 0, 0), (10, 0, 0)], {0: [0.0, 0.0, 1.0], 1: [11.0, 0.0, 0.0]}, 2, True, False),
    ],
)
def test_kmeans_edges(spark, pts, seeds, final, passes, converged, f32):
    run = clustering.kmeans(_points(spark, pts), [list(map(float, s)) for s in seeds], float32_assign=f32)
    assert set(run.final) == set(final)
    for cid, c in final.items():
        assert run.final[cid] == pytest.approx(c, abs=1e-12)
    assert (len(run.passes), run.converged) == (passes, converged)


def test_kmeans_rejects_bad_points(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0],), ([float("nan"), 0.0],)], "point array<double>")
    with pytest.raises(ValueError):
        clustering.check_dimensions(df, 2)
    with pytest.raises(ValueError):
        clustering.kmeans(df, [])


def test_shift_and_convergence(spark):
    old = spark.createDataFrame([(0, [0.0, 0.0]), (1, [5.0, 5.0])], "cluster_id int, centroid array<double>")
    new = spark.createDataFrame([(0, [0.0, 1e-12]), (1, [5.0, 6.0])], "cluster_id int, centroid array<double>")
    shifts = clustering.centroid_shift(old, new)
    got = {r.cluster_id: (r.shift, r.stable) for r in shifts.collect()}
    assert got == {0: (1e-12, True), 1: (1.0, False)}
    assert clustering.convergence(shifts, 2).collect()[0].asDict() == {"stable_clusters": 1, "converged": False}


def test_kmeans_files(spark, scratch):
    pts = _write(os.path.join(scratch, "pts", "p.txt"), "1,1\n2,1\n4,3\n5,4\n")
    seeds = _write(os.path.join(scratch, "seed.txt"), "1,1\n2,1\n")
    out = os.path.join(scratch, "out")
    run = files.kmeans_files(spark, os.path.dirname(pts), seeds, out)
    assert run.converged and sorted(os.listdir(out)) == ["0", "1", "2"]


def test_command_line(spark, scratch):
    from spindle.__main__ import main

    src = _write(os.path.join(scratch, "in", "a.txt"), "red fish, blue fish\n")
    out = os.path.join(scratch, "wc")
    assert main(["files-word-count", "--inputs", os.path.dirname(src), "--out", out]) == 0
    assert [r.value for r in spark.read.text(out).collect()] == ["blue\t1", "fish\t2", "red\t1"]


def test_pages_are_fetched_alone(spark, scratch):
    tf = spark.createDataFrame([("the", f"d{i:03d}", i + 1) for i in range(45)] + [("x", "d1", 3)], "word string, doc string, tf bigint")
    table = os.path.join(scratch, "pages")
    write_pages(text.postings_pages(tf, 20), table)
    assert sorted((r.word, r.page, len(r.postings)) for r in read_pages(spark, table).collect()) == [("the", 1, 20), ("the", 2, 20), ("the", 3, 5), ("x", 1, 1)]
    (page,) = read_page(spark, table, "the", 2).collect()
    assert [(p.doc, p.tf) for p in page.postings] == [(f"d{i:03d}", i + 1) for i in range(20, 40)]
    assert read_page(spark, table, "the", 4).count() == 0
    assert len(read_page(spark, table, "the", 2).inputFiles()) > 0
    plan = read_page(spark, table, "the", 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan


def test_collocation_by_hand(spark):
    """Ten pairs: 'new york' three times, against a table worked out by hand."""
    pairs = spark.createDataFrame([("new", "york", 3), ("new", "a", 1), ("b", "york", 1), ("x", "x", 5)], "first string, second string, cnt bigint")
    got = {(r.first, r.second): r.score for r in text.collocations(pairs, threshold=0.0).select(F.col("first"), "second", "score").toPandas().itertuples()}
    ratio = lambda cells: 2 * sum(o * math.log(o / e) for o, e in cells if o)
    assert got == {
        ("new", "york"): pytest.approx(ratio([(3, 1.6), (1, 2.4), (1, 2.4), (5, 3.6)])),
        ("new", "a"): pytest.approx(ratio([(1, 0.4), (3, 3.6), (0, 0.6), (6, 5.4)])),
        ("b", "york"): pytest.approx(ratio([(1, 0.4), (3, 3.6), (0, 0.6), (6, 5.4)])),
        ("x", "x"): pytest.approx(ratio([(5, 2.5), (0, 2.5), (0, 2.5), (5, 2.5)])),
    }
