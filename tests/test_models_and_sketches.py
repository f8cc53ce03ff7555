"""Approximate queries against their stated error bounds, and the k-means runs
(seed-set comparison, k sweep, resume, prediction) against brute-force checks."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import duck
from spindle.operators import clustering
from spindle.plans import corpus, corpus_sql, integers, integers_sql, points
from spindle.sources.points import valid_points
from spindle.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


def test_heavy_words_bounds(spark, tables):
    folder, con = tables
    exact = dict(con.execute("WITH " + corpus_sql.CORPUS_CTE + " SELECT word, count(*) FROM tokens GROUP BY word").fetchall())
    total = sum(exact.values())
    got = {r.word: r.est_cnt for r in corpus.approx_heavy_words(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert not {w for w in got if exact[w] < 0.0009 * total}
    assert all(abs(got[w] - exact[w]) <= 0.0001 * total for w in got)


def test_distinct_word_estimates(spark, tables):
    folder, con = tables
    exact = con.execute("WITH " + corpus_sql.CORPUS_CTE + " SELECT count(DISTINCT word) FROM tokens").fetchall()[0][0]
    est = corpus.approx_distinct_words(spark, folder).collect()[0].distinct_words
    assert abs(est - exact) <= 0.05 * exact
    per_file = dict(
        con.execute("WITH " + corpus_sql.CORPUS_CTE + " SELECT file_path, count(DISTINCT word) FROM tokens GROUP BY 1").fetchall()
    )
    got = {r.file_path: r.distinct_words for r in corpus.approx_distinct_words_per_file(spark, folder).collect()}
    assert set(got) == set(per_file)
    assert all(abs(got[f] - c) <= max(0.05 * c, 2) for f, c in per_file.items())


def test_approx_quantiles_within_rank_error(spark, tables):
    folder, con = tables
    runs = {v: (a, b) for v, a, b in con.execute(integers_sql.VALUE_POSITION_RUNS_SQL).fetchall()}
    n = max(b for _, b in runs.values())
    for r in integers.approx_integer_quantiles(spark, folder).collect():
        first, last = runs[r.value]
        target = math.ceil(r.q * n)
        assert first - 0.001 * n <= target <= last + 0.001 * n


def test_best_seed_set_and_sweep(spark, tables):
    folder, _ = tables
    best = points.kmeans_best_seed_set(spark, folder).collect()
    assert sum(r.best for r in best) == 1
    winner = min(best, key=lambda r: (r.sse, r.seed_set))
    assert winner.best
    pts = valid_points(read_table(spark, folder, "point_lines"))
    for r in best:
        assert r.clusters <= r.k and 1 <= r.passes <= 5
    sweep = points.kmeans_k_sweep(spark, folder).orderBy("k").collect()
    assert [r.k for r in sweep] == list(range(1, len(sweep) + 1))
    # With one centre the model is the mean, so the error is n times the total variance.
    one = pts.agg(*[F.var_pop(F.col("point")[i]) for i in range(2)], F.count(F.lit(1))).collect()[0]
    assert sweep[0].sse == pytest.approx((one[0] + one[1]) * one[2], rel=1e-6)


def test_sse_never_rises(spark, tables):
    folder, _ = tables
    sse = [r.sse for r in points.kmeans_sse_per_pass(spark, folder).orderBy("iteration").collect()]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(sse, sse[1:]))


def test_centroid_line_render(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {(r.seed_set, r.cluster_id): r.line for r in points.centroid_line_render(spark, folder).collect()}
    seeds = points.seed_centroid_table(spark, folder).collect()
    assert len(got) == len(seeds)
    for r in seeds:
        line = got[(r.seed_set, r.cluster_id)]
        assert line.endswith(",") and [float(x) for x in line[:-1].split(",")] == list(r.centroid)


def test_saved_pass_reads_back(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    files = read_table(spark, folder, "centroid_files")
    chosen = points.default_saved_pass(files)
    rows = points.saved_pass_centroids(spark, folder).orderBy("cluster_id").collect()
    if chosen is None:
        assert rows == []
    else:
        assert [r.cluster_id for r in rows] == list(range(len(rows)))


def test_shared_scan_runs_equal_separate_runs(spark, tables):
    folder, _ = tables
    from spindle.sources.seeds import seed_rows

    seed_table = read_table(spark, folder, "seed_lines")
    names = [r.seed_set for r in seed_table.select("seed_set").distinct().collect()]
    pts = valid_points(read_table(spark, folder, "point_lines")).select("point")
    starts = {n: seed_rows(seed_table, n) for n in names}
    together = clustering.kmeans_many(pts, starts)
    for n in names:
        alone = clustering.kmeans(pts, starts[n])
        assert len(alone.passes) == len(together[n].passes)
        for a, b in zip(alone.passes, together[n].passes):
            assert a.sizes == b.sizes and a.stable == b.stable
            for cid in a.centroids:
                assert a.centroids[cid] == pytest.approx(b.centroids[cid], rel=1e-12)


def test_rendered_seed_folders(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "seeds")
    rows = points.centroid_line_render(spark, folder, root).collect()
    by_set = {}
    for r in sorted(rows, key=lambda r: (r.seed_set, r.cluster_id)):
        by_set.setdefault(r.seed_set, []).append(r.line)
    for name, lines in by_set.items():
        assert [r.value for r in spark.read.text(os.path.join(root, name)).collect()] == lines
