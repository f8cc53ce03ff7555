"""K-means from given seeds, pass by pass, as in Lloyd's algorithm.

Each pass assigns every point to its nearest centroid (Euclidean; an exact tie
goes to the lowest cluster id), replaces each centroid that has members by their
mean, and drops for good a centroid without members.  A cluster is stable when no
coordinate moved more than ``tol``; the run stops after the first pass in which
all ``k`` clusters are stable, or at the pass cap.

Plan shape: the ``k`` centroids (bounded by ``MAX_CENTROIDS``) are written into
the plan as literals, so assignment is a projection over the points -- no join
and no shuffle of points.  For small ``k * dims`` the distance is unrolled into
plain arithmetic that whole-stage code generation compiles.  The per-cluster
means are a ``groupBy`` with map-side partial aggregation, so a pass shuffles
only ``k`` partial rows per task.  Points are persisted across passes, and only
``k`` rows per pass come back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.sources.seeds import MAX_CENTROIDS

# Tolerance below which a coordinate counts as unmoved.
DEFAULT_TOL = 1e-11
# Passes run at most.
DEFAULT_MAX_ITER = 5
# Above this many centroid coordinates, distances use array lambdas instead of unrolled arithmetic.
_UNROLL_LIMIT = 4096

Centroids = Mapping[int, Sequence[float]]


def _check(centroids: Centroids) -> tuple[list[int], int]:
    if not centroids:
        raise ValueError("k-means needs at least one centroid")
    if len(centroids) > MAX_CENTROIDS:
        raise ValueError(f"more than {MAX_CENTROIDS} centroids")
    dims = {len(c) for c in centroids.values()}
    if len(dims) != 1:
        raise ValueError("centroids differ in dimension")
    return sorted(centroids), dims.pop()


def _squared_distance(point: Column, centre: Sequence[float]) -> Column:
    total = None
    for i, c in enumerate(centre):
        diff = point[i] - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def _double_sql(value: float) -> str:
    """An exact double literal in SQL text: the shortest round-trip digits, cast."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def _nearest_sql(point_sql: str, centroids: Centroids, ids: list[int]) -> str:
    options = []
    for cid in ids:
        terms = [
            f"(({point_sql}[{i}] - {_double_sql(c)}) * ({point_sql}[{i}] - {_double_sql(c)}))"
            for i, c in enumerate(centroids[cid])
        ]
        sq = " + ".join(terms)
        options.append(f"named_struct('distance', sqrt({sq}), 'cluster_id', {int(cid)}, 'sq_distance', {sq})")
    return options[0] if len(options) == 1 else f"least({', '.join(options)})"


def _nearest(point: Column | str, centroids: Centroids, float32_assign: bool = False) -> Column:
    """struct(distance, cluster_id, sq_distance) of the nearest centroid; ties to the lowest id.

    ``point`` is a column or a column name.  With ``float32_assign`` the point's
    coordinates are rounded to 32-bit floats for the comparison only, to reproduce
    results computed that way; means still use the doubles.  For a small ``k * dims`` the comparison is
    unrolled into one SQL expression built in a single call.
    """
    ids, dims = _check(centroids)
    if isinstance(point, str):
        if len(ids) * dims <= _UNROLL_LIMIT:
            point_sql = f"CAST(CAST(`{point}` AS ARRAY<FLOAT>) AS ARRAY<DOUBLE>)" if float32_assign else f"`{point}`"
            return F.expr(_nearest_sql(point_sql, centroids, ids))
        point = F.col(point)
    if float32_assign:
        point = point.cast("array<float>").cast("array<double>")
    if len(ids) * dims <= _UNROLL_LIMIT:
        options = []
        for cid in ids:
            sq = _squared_distance(point, centroids[cid])
            options.append(
                F.struct(F.sqrt(sq).alias("distance"), F.lit(cid).alias("cluster_id"), sq.alias("sq_distance"))
            )
        return options[0] if len(options) == 1 else F.least(*options)
    table = F.array(
        *[
            F.struct(F.lit(cid).alias("cluster_id"), F.array(*[F.lit(float(v)) for v in centroids[cid]]).alias("c"))
            for cid in ids
        ]
    )

    def score(entry):
        sq = F.aggregate(F.zip_with(point, entry["c"], lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(F.sqrt(sq).alias("distance"), entry["cluster_id"].alias("cluster_id"), sq.alias("sq_distance"))

    return F.array_min(F.transform(table, score))


def nearest(point: Column | str, centroids: Centroids, float32_assign: bool = False) -> Column:
    """Struct of cluster_id, distance and sq_distance of the nearest centroid, ties to the lowest id.

    A point that is null, of another length or not finite raises where it is read.
    """
    _, dims = _check(centroids)
    return F.when(_is_sound(point, dims), _nearest(point, centroids, float32_assign)).otherwise(_raise_bad(point))


def _is_sound(point: Column | str, dims: int) -> Column:
    finite = F.forall(point, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce((F.size(point) == dims) & finite, F.lit(False))


def _raise_bad(point: Column | str) -> Column:
    return F.raise_error(F.concat(F.lit("point of wrong dimension or not finite: "), F.coalesce((F.col(point) if isinstance(point, str) else point).cast("string"), F.lit("null"))))


def check_dimensions(points: DataFrame, dims: int, point: str = "point") -> None:
    """Raises when a point is null, ragged or not finite, instead of scoring it silently."""
    bad = points.filter(
        F.col(point).isNull()
        | (F.size(point) != dims)
        | F.exists(point, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    ).limit(1).collect()
    if bad:
        raise ValueError(f"point of wrong dimension or not finite: {bad[0][point]!r}")


def centroid_distances(points: DataFrame, centroids: Centroids, point: str = "point") -> DataFrame:
    """``*points``, cluster_id, distance: one row per point and centroid."""
    ids, dims = _check(centroids)
    rows = F.array(
        *[
            F.struct(F.lit(cid).alias("cluster_id"), F.sqrt(_squared_distance(F.col(point), centroids[cid])).alias("distance"))
            for cid in ids
        ]
    )
    return points.select("*", F.inline(F.when(_is_sound(point, dims), rows).otherwise(_raise_bad(point))))


def assign_clusters(points: DataFrame, centroids: Centroids, point: str = "point", float32_assign: bool = False) -> DataFrame:
    """``*points``, cluster_id, distance: each point with its nearest centroid."""
    best = nearest(point, centroids, float32_assign)
    return points.withColumn("_best", best).select(
        *points.columns, F.col("_best.cluster_id").alias("cluster_id"), F.col("_best.distance").alias("distance")
    )


def update_centroids(assigned: DataFrame, dims: int, point: str = "point") -> DataFrame:
    """cluster_id, size, centroid, variance: member count, element-wise mean and the mean
    squared distance from it, for each non-empty cluster."""
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.array(*[F.avg(F.col(point)[i]) for i in range(dims)]).alias("centroid"),
        sum((F.var_pop(F.col(point)[i]) for i in range(dims)), F.lit(0.0)).alias("variance"),
    )


@dataclass
class Pass:
    """One k-means pass: the surviving centroids and what became of them."""

    iteration: int
    centroids: dict[int, list[float]]
    sizes: dict[int, int]
    stable: dict[int, bool]
    shift: dict[int, float]
    sse: float

    @property
    def stable_clusters(self) -> int:
        return sum(self.stable.values())


@dataclass
class KMeansRun:
    """The history of a run: every pass, the cluster count ``k`` it started with, and the model."""

    k: int
    passes: list[Pass] = field(default_factory=list)

    @property
    def converged(self) -> bool:
        return bool(self.passes) and self.passes[-1].stable_clusters == self.k

    @property
    def final(self) -> dict[int, list[float]]:
        return self.passes[-1].centroids if self.passes else {}

    def history(self, spark) -> DataFrame:
        """iteration, cluster_id, centroid, size, stable for every pass and surviving cluster."""
        rows = [
            (p.iteration, cid, [float(v) for v in p.centroids[cid]], p.sizes[cid], p.stable[cid])
            for p in self.passes
            for cid in sorted(p.centroids)
        ]
        return spark.createDataFrame(
            rows, "iteration int, cluster_id int, centroid array<double>, size bigint, stable boolean"
        )

    def report(self, spark) -> DataFrame:
        """iteration, clusters, stable_clusters, converged, sse for every pass."""
        rows = [
            (p.iteration, len(p.centroids), p.stable_clusters, p.stable_clusters == self.k, p.sse)
            for p in self.passes
        ]
        return spark.createDataFrame(
            rows, "iteration int, clusters bigint, stable_clusters bigint, converged boolean, sse double"
        )


def kmeans_step(
    points: DataFrame,
    centroids: Centroids,
    iteration: int = 0,
    tol: float = DEFAULT_TOL,
    point: str = "point",
    float32_assign: bool = False,
) -> Pass:
    """One pass: assign, average, compare.  Only ``k`` rows reach the driver.

    The pass's squared error (each point against the new centre of its cluster)
    follows from the same aggregate, as size times variance.
    """
    _, dims = _check(centroids)
    best = nearest(point, centroids, float32_assign)
    assigned = points.select(F.col(point), best["cluster_id"].alias("cluster_id"))
    rows = update_centroids(assigned, dims, point).collect()
    return _pass_from_rows(rows, centroids, iteration, tol)


def kmeans(
    points: DataFrame,
    start: Centroids | Sequence[Sequence[float]],
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
    first_iteration: int = 0,
    point: str = "point",
    float32_assign: bool = False,
    on_pass: Callable[[Pass], None] | None = None,
) -> KMeansRun:
    """Runs passes ``first_iteration`` .. ``max_iter - 1`` from ``start`` until all ``k`` clusters are stable.

    ``start`` maps cluster ids to centroids, or lists them in id order; ``k`` is
    their number.  The points are persisted for the run unless already cached.
    ``on_pass`` gets each pass as soon as it is done, so that a stopped run leaves
    what it had finished.
    """
    current = dict(start) if isinstance(start, Mapping) else {i: list(c) for i, c in enumerate(start)}
    current = {int(k): [float(v) for v in c] for k, c in current.items()}
    run = KMeansRun(k=len(current))
    _check(current)
    data = points.select(point)
    owned = not points.is_cached
    if owned:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for it in range(first_iteration, max_iter):
            step = kmeans_step(data, current, it, tol, point, float32_assign)
            run.passes.append(step)
            if on_pass:
                on_pass(step)
            current = step.centroids
            if step.stable_clusters == run.k or not current:
                break
    finally:
        if owned:
            data.unpersist()
    return run


def model_frame(spark, centroids: Centroids) -> DataFrame:
    """cluster_id, centroid as a small DataFrame."""
    rows = [(int(cid), [float(v) for v in centroids[cid]]) for cid in sorted(centroids)]
    return spark.createDataFrame(rows, "cluster_id int, centroid array<double>")


def cluster_spread(assigned: DataFrame, centroids: Centroids) -> DataFrame:
    """cluster_id, centroid, size, sse, max_distance for every centroid, members or not."""
    spark = assigned.sparkSession
    stats = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum(F.col("distance") * F.col("distance")).alias("sse"),
        F.max("distance").alias("max_distance"),
    )
    model = model_frame(spark, centroids)
    return model.join(F.broadcast(stats), "cluster_id", "left").select(
        "cluster_id",
        "centroid",
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
        F.coalesce(F.col("sse"), F.lit(0.0)).alias("sse"),
        "max_distance",
    )


def cluster_silhouettes(points: DataFrame, centroids: Centroids, point: str = "point") -> DataFrame:
    """cluster_id, size, silhouette: how much nearer a cluster's members are to each other than to
    the next cluster, as a mean over the members between -1 and 1.

    Nearness is the mean squared distance.  For a point and a whole cluster that is the
    squared distance to the members' mean plus their variance, so no pairs of points are
    formed.  Means and variances are taken of offsets from the centroids, which keeps them
    exact for points far from the origin.
    """
    _, dims = _check(centroids)
    assigned = points.select(F.col(point).alias("point"), nearest(point, centroids)["cluster_id"].alias("cluster_id"))
    centres = F.create_map(*[x for cid in sorted(centroids) for x in (F.lit(cid), F.array(*[F.lit(float(v)) for v in centroids[cid]]))])
    offsets = assigned.select("cluster_id", *[(F.col("point")[i] - centres[F.col("cluster_id")][i]).alias(f"o{i}") for i in range(dims)])
    members = offsets.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.array(*[F.avg(f"o{i}") for i in range(dims)]).alias("offset"),
        sum((F.var_pop(f"o{i}") for i in range(dims)), F.lit(0.0)).alias("variance"),
    ).collect()
    schema = "cluster_id int, size bigint, silhouette double"
    if not members:
        return points.sparkSession.createDataFrame([], schema)
    described = {
        m["cluster_id"]: F.struct(
            F.lit(m["cluster_id"]).alias("cluster_id"),
            F.lit(float(m["size"])).alias("size"),
            F.array(*[F.lit(float(v)) for v in centroids[m["cluster_id"]]]).alias("centroid"),
            F.array(*[F.lit(float(v)) for v in m["offset"]]).alias("offset"),
            F.lit(float(m["variance"])).alias("variance"),
        )
        for m in members
    }

    def mean_distance(cluster: Column) -> Column:
        gap = lambda i: F.col("point")[i] - cluster["centroid"][i] - cluster["offset"][i]
        return sum((gap(i) * gap(i) for i in range(dims)), cluster["variance"])

    own = F.create_map(*[x for cid, c in described.items() for x in (F.lit(cid), c)])[F.col("cluster_id")]
    others = F.filter(F.array(*described.values()), lambda c: c["cluster_id"] != F.col("cluster_id"))
    # A point is no other member of its own cluster.
    measured = assigned.select(
        "cluster_id",
        F.when(own["size"] > 1, mean_distance(own) * own["size"] / (own["size"] - 1)).alias("a"),
        F.array_min(F.transform(others, mean_distance)).alias("b"),
    )
    alone = F.col("a").isNull() | F.col("b").isNull() | (F.greatest("a", "b") == 0)
    score = F.when(alone, 0.0).otherwise((F.col("b") - F.col("a")) / F.when(alone, 1.0).otherwise(F.greatest("a", "b")))
    return measured.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"), F.avg(score).alias("silhouette"))


def total_sse(points: DataFrame, centroids: Centroids, point: str = "point") -> float:
    """Sum over points of the squared distance to the nearest centroid."""
    best = nearest(point, centroids)
    value = points.select(best["sq_distance"].alias("d2")).agg(F.sum("d2")).collect()[0][0]
    return float(value or 0.0)


def centroid_shift(old: DataFrame, new: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """cluster_id, shift, stable: the largest coordinate move of each surviving centroid.

    ``old`` and ``new`` hold cluster_id, centroid; stable when no coordinate moved more
    than ``tol``.
    """
    moved = F.array_max(F.zip_with(F.col("o.centroid"), F.col("n.centroid"), lambda a, b: F.abs(a - b)))
    return (
        new.alias("n")
        .join(old.alias("o"), "cluster_id")
        .select("cluster_id", moved.alias("shift"))
        .withColumn("stable", F.col("shift") <= tol)
    )


def convergence(shifts: DataFrame, k: int) -> DataFrame:
    """stable_clusters, converged: converged when all ``k`` starting clusters are stable."""
    return shifts.agg(F.count_if("stable").alias("stable_clusters")).withColumn(
        "converged", F.col("stable_clusters") == F.lit(k)
    )


def _nearest_of_each(point: str, models: Sequence[Centroids]) -> Column:
    """Array of the cluster_id and sq_distance of the nearest centroid in each model, as ``nearest`` finds them.

    Unrolled into one expression, many models outgrow what the JVM compiles, so whole
    batches of points are compared here.
    """
    dims = _check(models[0])[1]
    if any(_check(m)[1] != dims for m in models):
        raise ValueError("models differ in dimension")
    tables = [(np.array(_check(m)[0], np.int32), np.array([m[cid] for cid in sorted(m)], np.float64)) for m in models]

    @F.arrow_udf("array<struct<cluster_id int, sq_distance double>>")
    def compared(points: pa.Array) -> pa.Array:
        coordinates = points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), dims).T
        ids = np.empty((len(points), len(tables)), np.int32)
        squares = np.empty((len(points), len(tables)))
        for i, (names, centres) in enumerate(tables):
            least = None
            for name, centre in zip(names, centres):
                square = sum((x - c) * (x - c) for x, c in zip(coordinates, centre))
                distance = np.sqrt(square)
                if least is None:
                    least, ids[:, i], squares[:, i] = distance, name, square
                    continue
                nearer = distance < least
                least = np.where(nearer, distance, least)
                ids[nearer, i], squares[nearer, i] = name, square[nearer]
        found = pa.StructArray.from_arrays([pa.array(ids.ravel()), pa.array(squares.ravel())], ["cluster_id", "sq_distance"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * len(tables), pa.int32()), found)

    return compared(F.when(_is_sound(point, dims), F.col(point)).otherwise(_raise_bad(point)))


def kmeans_many(
    points: DataFrame,
    starts: Mapping[str, Sequence[Sequence[float]]],
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
    point: str = "point",
) -> dict[str, KMeansRun]:
    """Runs one k-means per named start, sharing each pass's scan of the points.

    Every pass finds the nearest centroid of each model still running in a
    single scan and aggregates by (model, cluster), so ``len(starts)`` runs
    cost one scan per pass instead of one per model.  Each run stops on its own
    terms, exactly as ``kmeans`` would.
    """
    names = sorted(starts)
    current = {n: {i: [float(v) for v in c] for i, c in enumerate(starts[n])} for n in names}
    for c in current.values():
        _check(c)
    runs = {n: KMeansRun(k=len(current[n])) for n in names}
    data = points.select(point)
    owned = not points.is_cached
    if owned:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        active = list(names)
        for it in range(max_iter):
            if not active:
                break
            dims = len(next(iter(current[active[0]].values())))
            picks = _nearest_of_each(point, [current[n] for n in active])
            rows = (
                data.select(point, picks.alias("picks"))
                .select(point, F.posexplode("picks").alias("model", "b"))
                .groupBy("model", F.col("b.cluster_id").alias("cluster_id"))
                .agg(
                    F.count(F.lit(1)).alias("size"),
                    F.array(*[F.avg(F.col(point)[d]) for d in range(dims)]).alias("centroid"),
                    sum((F.var_pop(F.col(point)[d]) for d in range(dims)), F.lit(0.0)).alias("variance"),
                )
                .collect()
            )
            by_model: dict[int, list] = {}
            for r in rows:
                by_model.setdefault(r["model"], []).append(r)
            still = []
            for i, n in enumerate(active):
                step = _pass_from_rows(by_model.get(i, []), current[n], it, tol)
                runs[n].passes.append(step)
                current[n] = step.centroids
                if step.stable_clusters != runs[n].k and current[n]:
                    still.append(n)
            active = still
    finally:
        if owned:
            data.unpersist()
    return runs


def _pass_from_rows(rows, old: Centroids, iteration: int, tol: float) -> Pass:
    new, sizes, stable, shift, sse = {}, {}, {}, {}, 0.0
    for r in rows:
        cid = r["cluster_id"]
        mean = [float(v) for v in r["centroid"]]
        before = [float(v) for v in old[cid]]
        moved = max(abs(a - b) for a, b in zip(mean, before))
        new[cid], sizes[cid] = mean, int(r["size"])
        shift[cid], stable[cid] = moved, moved <= tol
        sse += sizes[cid] * float(r["variance"])
    return Pass(iteration, new, sizes, stable, shift, sse)


def total_sse_many(points: DataFrame, models: Mapping[str, Centroids], point: str = "point") -> dict[str, float]:
    """For each named model, the sum over points of the squared distance to its nearest centroid,
    all in one scan."""
    names = [n for n in sorted(models) if models[n]]
    if not names:
        return {n: 0.0 for n in models}
    picks = points.select(_nearest_of_each(point, [models[n] for n in names]).alias("picks"))
    sums = picks.select(F.posexplode("picks").alias("model", "b")).groupBy("model").agg(F.sum("b.sq_distance").alias("sse")).collect()
    return dict.fromkeys(models, 0.0) | {names[r["model"]]: float(r["sse"]) for r in sums}
