"""K-means with very many clusters, for points of few dimensions.

Comparing every point with every centroid costs too much when there are tens of
thousands.  Here centroids are listed by the cells of a grid, each cell with all
centroids in it and around it, and a point is only compared with those of its own cell.
The nearest of them is the nearest of all if it is no further away than a cell is wide.
Points for which that does not hold are looked up again on a wider grid, so every point
gets the same centroid as by a full comparison.

Points with equal coordinates are one row with a weight.  Centroids stay in Spark: only
one row per pass reaches the driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.functions.binding import bind
from spindle.operators.clustering import DEFAULT_MAX_ITER, DEFAULT_TOL, centroid_shift
from spindle.session import cut_lineage, shuffle_partitions

# Distances this close to the least one are ties, which go to the lowest cluster id.
TIE = 1e-9
# Up to this many centroids, the cells that list them are sent to every task.
_MAX_BROADCAST = 20_000
# Cell numbers stay within this range, so that neighbours of the outermost do not overflow.
_MAX_CELL = 1 << 60


def cell_of(point: Column, side: float, dims: int) -> Column:
    """The grid cell of a point, as a struct of whole numbers."""
    clamp = lambda i: F.greatest(F.least(F.floor(point[i] / side), F.lit(_MAX_CELL)), F.lit(-_MAX_CELL))
    return F.struct(*[clamp(i).alias(f"c{i}") for i in range(dims)])


def _candidates(centroids: DataFrame, side: float, dims: int) -> DataFrame:
    """cell, near: all centroids in each cell and the cells around it."""
    own = cell_of(F.col("centroid"), side, dims)
    around = [F.struct(*[(own[f"c{i}"] + step).alias(f"c{i}") for i, step in enumerate(steps)]) for steps in itertools.product((-1, 0, 1), repeat=dims)]
    listed = centroids.select(F.explode(F.array(*around)).alias("cell"), F.struct("cluster_id", "centroid").alias("c"))
    return listed.groupBy("cell").agg(F.collect_list("c").alias("near"))


def _nearest_listed(point: Column, near: Column, side: float, dims: int) -> Column:
    """cluster_id of the nearest centroid in ``near``; null if one that is not listed may be nearer."""
    distance = lambda c: F.sqrt(sum(((point[i] - c[i]) * (point[i] - c[i]) for i in range(1, dims)), (point[0] - c[0]) * (point[0] - c[0])))
    distances = F.transform(near, lambda e: distance(e["centroid"]))

    def best(found: Column) -> Column:
        ties = bind(F.array_min(found) + TIE, lambda most: F.when(most <= side, F.zip_with(near, found, lambda e, d: F.when(d <= most, e["cluster_id"]))))
        return F.array_min(ties)

    return bind(distances, best)


def _look_up(points: DataFrame, centroids: DataFrame, side: float, dims: int) -> DataFrame:
    """``*points``, cluster_id: null where the nearest centroid may lie beyond the cells around."""
    cells = _candidates(centroids, side, dims)
    if centroids.count() <= _MAX_BROADCAST:
        cells = F.broadcast(cells)
    placed = points.withColumn("cell", cell_of(F.col("point"), side, dims)).join(cells, "cell", "left")
    return placed.select(*points.columns, _nearest_listed(F.col("point"), F.col("near"), side, dims).alias("cluster_id"))


def assign_to_many(points: DataFrame, centroids: DataFrame, side: float, dims: int = 2) -> DataFrame:
    """``*points``, cluster_id: each point with its nearest centroid.

    ``points`` has ``point`` and any other columns, ``centroids`` has cluster_id and
    centroid.  ``side`` is the width of the first grid's cells, best a little more than
    most points' distance from their centroid.  Points left over there go to a grid 4, 16,
    256, ... times as wide.
    """
    if centroids.isEmpty():
        raise ValueError("k-means needs at least one centroid")
    result, wider = None, 4
    while True:
        found = cut_lineage(_look_up(points, centroids, side, dims))
        sure = found.filter(F.col("cluster_id").isNotNull())
        result = sure if result is None else result.unionByName(sure)
        points = found.filter(F.col("cluster_id").isNull()).drop("cluster_id")
        if points.isEmpty():
            return result
        side, wider = side * wider, wider * wider


def kmeans_codebook(
    points: DataFrame,
    seeds: DataFrame,
    side: float,
    dims: int = 2,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> DataFrame:
    """cluster_id, centroid, size after the last pass of k-means from a table of seeds.

    ``points`` has a column ``point``; ``seeds`` has cluster_id and centroid, however many.
    Passes, vanishing clusters and the stop when all seeds' clusters are stable are as in
    ``clustering.kmeans``.  Without points no cluster survives.
    """
    weighted = points.groupBy("point").agg(F.count(F.lit(1)).alias("n"))
    # Comparing takes longer than the size of the rows suggests, so they are kept on many partitions.
    weighted = cut_lineage(weighted.repartition(shuffle_partitions(points.sparkSession)))
    current = cut_lineage(seeds.select("cluster_id", "centroid"))
    k = current.count()
    if weighted.isEmpty():
        return current.limit(0).withColumn("size", F.lit(0).cast("bigint"))
    for _ in range(max_iter):
        assigned = assign_to_many(weighted, current, side, dims)
        total = assigned.groupBy("cluster_id").agg(F.sum("n").alias("size"), *[F.sum(F.col("n") * F.col("point")[i]).alias(f"s{i}") for i in range(dims)])
        moved = cut_lineage(total.select("cluster_id", F.array(*[F.col(f"s{i}") / F.col("size") for i in range(dims)]).alias("centroid"), "size"))
        stable = centroid_shift(current, moved, tol).filter("stable").count()
        current = moved
        if stable == k:
            break
    return current
