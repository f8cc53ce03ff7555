"""K-means runs that stop, are repeated or meet bad points."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from spindle.operators import clustering
from spindle.plans import files


@pytest.mark.parametrize("bad", [[float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1.0, 2.0, 3.0], None])
def test_bad_points_raise(spark, bad):
    points = spark.createDataFrame([([0.0, 0.0],), (bad,)], "point array<double>")
    for run in (lambda: clustering.kmeans(points, [[0.0, 0.0]]), lambda: clustering.assign_clusters(points, {0: [0.0, 0.0]}).collect(), lambda: clustering.centroid_distances(points, {0: [0.0, 0.0]}).collect()):
        with pytest.raises(Exception, match="wrong dimension or not finite"):
            run()


def test_a_stopped_run_leaves_its_passes(spark, scratch, monkeypatch):
    points, seeds, out = (os.path.join(scratch, n) for n in ("points", "seeds", "out"))
    for path, lines in ((points, "1,1\n2,1\n4,3\n5,4\n"), (seeds, "1,1\n2,1\n")):
        with open(path, "w") as f:
            f.write(lines)
    step = clustering.kmeans_step

    def stopping(data, centroids, iteration, *rest):
        if iteration == 2:
            raise KeyboardInterrupt
        return step(data, centroids, iteration, *rest)

    monkeypatch.setattr(clustering, "kmeans_step", stopping)
    with pytest.raises(KeyboardInterrupt):
        files.kmeans_files(spark, points, seeds, out)
    assert sorted(os.listdir(out)) == ["0", "1"]
    assert spark.read.text(f"{out}/1").orderBy("value").collect() == [Row(value="1.5,1.0,"), Row(value="4.5,3.5,")]
