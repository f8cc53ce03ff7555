"""Clusterings whose size or shape rules out comparing everything with everything, against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.operators import clustering, codebook, document_clusters
from spindle.plans import points


def _points_frame(spark, xy):
    return spark.createDataFrame([([float(a), float(b)],) for a, b in xy], "point array<double>")


def _lloyd(xy, seeds, max_iter=5):
    """Passes by full comparison; ties within 1e-9 go to the lowest id."""
    current = dict(enumerate(seeds))
    for _ in range(max_iter):
        ids = np.array(sorted(current))
        centres = np.array([current[i] for i in ids])
        d = np.sqrt(((xy[:, None, :] - centres[None]) ** 2).sum(-1))
        label = ids[(d <= d.min(1, keepdims=True) + 1e-9).argmax(1)]
        new = {int(i): xy[label == i].mean(0) for i in np.unique(label)}
        stable = sum(np.abs(new[i] - current[i]).max() <= 1e-11 for i in new)
        current = new
        if stable == len(seeds):
            break
    return current, label


def test_codebook_equals_full_comparison(spark):
    rng = np.random.default_rng(5)
    # A dense patch, a thin tail, repeated points and a point far away from all seeds.
    xy = np.vstack([rng.normal(0, 2, (700, 2)), rng.uniform(-60, 60, (60, 2)), [[1.0, 1.0]] * 40, [[900.0, -900.0]]])
    seeds = xy[:300]
    table = spark.createDataFrame([(i, [float(v) for v in s]) for i, s in enumerate(seeds)], "cluster_id int, centroid array<double>")
    got = {r.cluster_id: r for r in codebook.kmeans_codebook(_points_frame(spark, xy), table, side=0.5).collect()}
    wanted, label = _lloyd(xy, seeds)
    assert set(got) == set(wanted)
    for i, centre in wanted.items():
        assert np.allclose(got[i].centroid, centre, rtol=1e-9) and got[i]["size"] == (label == i).sum()


def test_codebook_of_no_points(spark):
    seeds = spark.createDataFrame([(0, [1.0, 2.0])], "cluster_id int, centroid array<double>")
    assert codebook.kmeans_codebook(_points_frame(spark, []), seeds, side=1.0).count() == 0


def test_codebook_keeps_the_mean(spark, sf0001):
    found = points.point_codebook(spark, sf0001).toPandas()
    valid = np.array([r.point for r in points._points(spark, sf0001).select("point").collect()])
    assert found["size"].sum() == len(valid) and found["size"].min() >= 1
    assert np.allclose([(found.x * found["size"]).sum(), (found.y * found["size"]).sum()], valid.sum(0))


@pytest.mark.parametrize("shift", [0.0, 1e7])
def test_silhouettes_equal_all_pairs(spark, shift):
    rng = np.random.default_rng(1)
    xy = np.vstack([rng.normal(0, 1, (30, 2)), rng.normal(4, 1, (20, 2)), [[50.0, 50.0]], [[9.0, 9.0]] * 3]) + shift
    centres = {0: [shift, shift], 1: [4 + shift, 4 + shift], 2: [50 + shift, 50 + shift], 3: [9 + shift, 9 + shift], 4: [-90 + shift, shift]}
    label = np.sqrt(((xy[:, None] - np.array(list(centres.values()))[None]) ** 2).sum(-1)).argmin(1)
    d = ((xy[:, None] - xy[None]) ** 2).sum(-1)
    score = []
    for i, own in enumerate(label):
        others = [d[i, label == c].mean() for c in np.unique(label) if c != own]
        a = d[i, label == own].sum() / max((label == own).sum() - 1, 1)
        score.append(0.0 if (label == own).sum() == 1 else (min(others) - a) / max(a, min(others)))
    got = {r.cluster_id: r for r in clustering.cluster_silhouettes(_points_frame(spark, xy), centres).collect()}
    assert set(got) == {0, 1, 2, 3}
    for c, row in got.items():
        assert row["size"] == (label == c).sum() and row.silhouette == pytest.approx(np.array(score)[label == c].mean(), abs=1e-6)


def test_silhouette_of_one_cluster_is_zero(spark):
    (row,) = clustering.cluster_silhouettes(_points_frame(spark, [(0, 0), (1, 1)]), {7: [0.0, 0.0]}).collect()
    assert tuple(row) == (7, 2, 0.0)


def _dense_clusters(tf, k, max_iter=5):
    """Documents by cluster, over whole vectors."""
    docs, words = sorted({d for _, d, _ in tf}), sorted({w for w, _, _ in tf})
    x = np.zeros((len(docs), len(words)))
    for w, d, n in tf:
        x[docs.index(d), words.index(w)] = n
    seeds = sorted(range(len(docs)), key=lambda i: (-x[i].sum(), docs[i]))[:k]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    current, _ = _lloyd(x, x[seeds], max_iter)
    ids = np.array(sorted(current))
    d = np.sqrt(((x[:, None] - np.array([current[i] for i in ids])[None]) ** 2).sum(-1))
    return dict(zip(docs, ids[(d <= d.min(1, keepdims=True) + 1e-9).argmax(1)].tolist()))


@pytest.mark.parametrize("k", [1, 2, 5])
def test_document_clusters_equal_dense_vectors(spark, scratch, k):
    rng = np.random.default_rng(k)
    tf = [(f"w{w}", f"d{d:02d}", int(n)) for d in range(40) for w, n in enumerate(rng.poisson(3 if d % 3 else 0.4, 12) * (1 + d % 2)) if n]
    # The two longest documents have proportional counts, so the second seed gets no members.
    tf += [(w, "twin-a", n) for w, n in (("w1", 300), ("w2", 600))] + [(w, "twin-b", n) for w, n in (("w1", 100), ("w2", 200), ("w0", 0)) if n]
    table = spark.createDataFrame(tf, "word string, doc string, tf bigint")
    seeds = document_clusters.largest_documents(table, k)
    got = {r.doc: r.cluster_id for r in document_clusters.cluster_documents(table, seeds, scratch).collect()}
    assert got == _dense_clusters(tf, k)
    assert got["twin-a"] == got["twin-b"] == 0
    assert spark.read.parquet(f"{scratch}/0").columns == ["word", "weights"]


def test_documents_of_a_word_share_rows(spark, scratch, monkeypatch):
    """Passes read a row for each page of a word, not for each document; nothing needs to be broadcast."""
    rng = np.random.default_rng(3)
    tf = [(f"w{w}", f"d{d:02d}", int(n)) for d in range(60) for w, n in enumerate(rng.poisson(2 if d % 3 else 0.5, 9)) if n]
    table = spark.createDataFrame(tf, "word string, doc string, tf bigint")
    documents = document_clusters.numbered_documents(table)
    assert document_clusters.word_pages(table, documents).count() == len({w for w, _, _ in tf})
    monkeypatch.setattr(document_clusters, "_PAGE", 16)
    monkeypatch.setattr(document_clusters, "broadcast_if_bounded", lambda df: df.hint("merge"))
    pages = document_clusters.word_pages(table, documents).collect()
    assert len(pages) <= 4 * len({w for w, _, _ in tf}) and max(len(p.number) for p in pages) <= 16
    names = {r.number: r.doc for r in documents.collect()}
    assert sorted((p.word, names[i], n) for p in pages for i, n in zip(p.number, p.tf)) == sorted(tf)
    seeds = document_clusters.largest_documents(table, 3)
    got = {r.doc: r.cluster_id for r in document_clusters.cluster_documents(table, seeds, scratch).collect()}
    assert got == _dense_clusters(tf, 3)


def test_many_models_are_compared_in_a_plan_of_fixed_size(spark):
    """Each finds the same centroid as alone, ties and far points included."""
    models = [{2 * i: [float(i), float(i % 3)] for i in range(k)} for k in range(1, 41)]
    pts = spark.createDataFrame([([0.5, 0.0],), ([1.5, 1.5],), ([-3.0, 1e9],), ([1e200, 0.0],), ([7.25, 1.0],)], "point array<double>")
    together = clustering._nearest_of_each("point", models)
    few = (0, 1, 7, 39)
    alone = [clustering.nearest("point", models[i]) for i in few]
    for row in pts.select(together.alias("all"), F.array(*alone).alias("alone")).collect():
        assert [tuple(row["all"][i]) for i in few] == [(r["cluster_id"], r["sq_distance"]) for r in row["alone"]]
    assert len(pts.select(together)._jdf.queryExecution().toString()) < 10_000
