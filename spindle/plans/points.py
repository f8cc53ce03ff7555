"""Queries over point, seed and saved-centroid files, and the k-means runs built on them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.parsing import render_centroid
from spindle.operators import clustering, codebook, ordering
from spindle.session import cut_lineage, work_path
from spindle.sources.textfiles import write_centroids
from spindle.sources.points import point_lines, valid_points
from spindle.sources.saved_centroids import pass_report, saved_centroid_lines, saved_pass
from spindle.sources.seeds import seed_centroids, seed_rows
from spindle.sources.tables import read_table

# Seed set used by the single-model queries.
DEFAULT_SEED_SET = "six"
# Seed set whose growing prefixes give the k sweep.
SWEEP_SEED_SET = "wide"
# Largest k of the sweep.
SWEEP_MAX_K = 10
# Points further than this many root-mean-square distances from their centre are outliers.
OUTLIER_RMS = 3.0
# Width of the cells that give the codebook its seeds.
CODEBOOK_SIDE = 0.5


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return valid_points(read_table(spark, folder, "point_lines"))


def _seeds(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> list[list[float]]:
    return seed_rows(read_table(spark, folder, "seed_lines"), seed_set)


def point_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """point_id, file_path, line_no, point, reason for every kept line."""
    lines = point_lines(read_table(spark, folder, "point_lines"))
    return lines.select("point_id", "file_path", "line_no", "point", "reason")


def point_summary_stats(spark: SparkSession, folder: str, dims: int = 2) -> DataFrame:
    """dim, n, min, max, mean, stddev of each coordinate, in one scan."""
    pts = _points(spark, folder)
    aggs = []
    for i in range(dims):
        c = F.col("point")[i]
        aggs.append(
            F.struct(
                F.lit(i).alias("dim"),
                F.count(c).alias("n"),
                F.min(c).alias("min"),
                F.max(c).alias("max"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("stddev"),
            ).alias(f"d{i}")
        )
    return pts.agg(*aggs).select(F.inline(F.array(*[F.col(f"d{i}") for i in range(dims)])))


def distinct_point_counts(spark: SparkSession, folder: str) -> DataFrame:
    """x, y, cnt for coordinates held by at least two valid points."""
    pts = _points(spark, folder).select(F.col("point")[0].alias("x"), F.col("point")[1].alias("y"))
    return pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") >= 2)


def point_grid_counts(spark: SparkSession, folder: str, side: float = 10.0) -> DataFrame:
    """cell_x, cell_y, points on a square grid of the given side."""
    pts = _points(spark, folder)
    return pts.groupBy(
        F.floor(F.col("point")[0] / side).cast("bigint").alias("cell_x"),
        F.floor(F.col("point")[1] / side).cast("bigint").alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("points"))


def seed_centroid_table(spark: SparkSession, folder: str) -> DataFrame:
    """seed_set, cluster_id, centroid for every seed set."""
    return seed_centroids(read_table(spark, folder, "seed_lines"))


def centroid_line_render(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """seed_set, cluster_id, line: seed centroids in the saved text form ``x,y,``.

    Each seed set is also written to ``root/<seed_set>`` as lines in cluster_id order
    (seed files are small and few, so one small write per set).
    """
    out = root or work_path(spark, "rendered-seeds")
    seeds = cut_lineage(seed_centroid_table(spark, folder))
    names = [r.seed_set for r in seeds.select("seed_set").distinct().orderBy("seed_set").collect()]
    for name in names:
        write_centroids(seeds.filter(F.col("seed_set") == name), out, name)
    return seeds.select("seed_set", "cluster_id", render_centroid(F.col("centroid")).alias("line"))


def saved_centroid_table(spark: SparkSession, folder: str) -> DataFrame:
    """run_name, iteration, file_name, line_no, cluster_id, centroid of every saved pass."""
    lines = saved_centroid_lines(read_table(spark, folder, "centroid_files"))
    return lines.drop("written_at")


def stale_pass_report(spark: SparkSession, folder: str) -> DataFrame:
    """run_name, iteration, centroids, bad_lines, first_written, last_written, stale, sound."""
    return pass_report(read_table(spark, folder, "centroid_files"))


def default_saved_pass(files: DataFrame) -> tuple[str, int] | None:
    """The least run name, and its highest pass whose part lines all parse."""
    row = (
        pass_report(files)
        .filter(F.col("bad_lines") == 0)
        .orderBy(F.col("run_name").asc(), F.col("iteration").desc())
        .limit(1)
        .collect()
    )
    return (row[0]["run_name"], row[0]["iteration"]) if row else None


def saved_pass_centroids(spark: SparkSession, folder: str, run_name: str | None = None, iteration: int | None = None) -> DataFrame:
    """cluster_id, centroid of one saved pass (default: see ``default_saved_pass``)."""
    files = read_table(spark, folder, "centroid_files")
    if run_name is None or iteration is None:
        chosen = default_saved_pass(files)
        if chosen is None:
            return spark.createDataFrame([], "cluster_id int, centroid array<double>")
        run_name, iteration = chosen
    return saved_pass(files, run_name, iteration)


def point_seed_distances(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """point_id, cluster_id, distance from every valid point to every seed."""
    seeds = dict(enumerate(_seeds(spark, folder, seed_set)))
    pts = _points(spark, folder).select("point_id", "point")
    return clustering.centroid_distances(pts, seeds).select("point_id", "cluster_id", "distance")


def nearest_seed_assignment(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """point_id, cluster_id, distance of the nearest seed."""
    seeds = dict(enumerate(_seeds(spark, folder, seed_set)))
    pts = _points(spark, folder).select("point_id", "point")
    return clustering.assign_clusters(pts, seeds).select("point_id", "cluster_id", "distance")


def _first_pass(spark: SparkSession, folder: str, seed_set: str) -> tuple[clustering.Pass, int]:
    seeds = _seeds(spark, folder, seed_set)
    step = clustering.kmeans_step(_points(spark, folder), dict(enumerate(seeds)))
    return step, len(seeds)


def kmeans_single_pass(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """cluster_id, centroid, size, stable after one pass from the seeds."""
    step, _ = _first_pass(spark, folder, seed_set)
    rows = [(cid, step.centroids[cid], step.sizes[cid], step.stable[cid]) for cid in sorted(step.centroids)]
    return spark.createDataFrame(rows, "cluster_id int, centroid array<double>, size bigint, stable boolean")


def first_pass_centroid_shift(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """cluster_id, shift, stable, stable_clusters, converged for the first pass."""
    step, k = _first_pass(spark, folder, seed_set)
    n = step.stable_clusters
    rows = [(cid, step.shift[cid], step.stable[cid], n, n == k) for cid in sorted(step.centroids)]
    return spark.createDataFrame(
        rows, "cluster_id int, shift double, stable boolean, stable_clusters bigint, converged boolean"
    )


def fit(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> tuple[clustering.KMeansRun, DataFrame]:
    """Runs k-means from a seed set over the valid points.

    Returns the run and the points, still persisted so that labelling them with the
    final model does not parse them again; callers release them with ``unpersist``.
    """
    pts = _points(spark, folder).select("point_id", "point").persist(StorageLevel.MEMORY_AND_DISK)
    run = clustering.kmeans(pts, _seeds(spark, folder, seed_set))
    return run, pts


def _release(result: DataFrame, pts: DataFrame) -> DataFrame:
    """Materializes a result that reads the persisted points, then releases them."""
    frozen = cut_lineage(result)
    pts.unpersist()
    return frozen


def kmeans_history(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """iteration, cluster_id, centroid, size, stable for every pass of the run."""
    run, pts = fit(spark, folder, seed_set)
    pts.unpersist()
    return run.history(spark)


def kmeans_convergence_report(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """iteration, clusters, stable_clusters, converged per pass."""
    run, pts = fit(spark, folder, seed_set)
    pts.unpersist()
    return run.report(spark).drop("sse")


def kmeans_sse_per_pass(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """iteration, clusters, sse per pass: each point against the new centre of its cluster."""
    run, pts = fit(spark, folder, seed_set)
    pts.unpersist()
    return run.report(spark).select("iteration", "clusters", "sse")


def kmeans_point_assignments(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """point_id, cluster_id, distance under the final model."""
    run, pts = fit(spark, folder, seed_set)
    return _release(clustering.assign_clusters(pts, run.final).select("point_id", "cluster_id", "distance"), pts)


def kmeans_cluster_summary(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """cluster_id, centroid, size, sse, max_distance of each final cluster."""
    run, pts = fit(spark, folder, seed_set)
    assigned = clustering.assign_clusters(pts, run.final)
    return _release(clustering.cluster_spread(assigned, run.final), pts)


def kmeans_outliers(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """point_id, cluster_id, distance, rms for points beyond 3 rms of their final centre."""
    run, pts = fit(spark, folder, seed_set)
    assigned = clustering.assign_clusters(pts, run.final)
    spread = clustering.cluster_spread(assigned, run.final).collect()
    rms = {r.cluster_id: (r.sse / r.size) ** 0.5 for r in spread if r.size}
    if not rms:
        pts.unpersist()
        return spark.createDataFrame([], "point_id bigint, cluster_id int, distance double, rms double")
    # k numbers: carried in the plan as a literal map, no join.
    table = F.create_map(*[x for cid, v in sorted(rms.items()) for x in (F.lit(cid), F.lit(float(v)))])
    with_rms = assigned.withColumn("rms", F.element_at(table, F.col("cluster_id")))
    outliers = with_rms.filter(F.col("distance") > F.lit(OUTLIER_RMS) * F.col("rms")).select(
        "point_id", "cluster_id", "distance", "rms"
    )
    return _release(outliers, pts)


def kmeans_best_seed_set(spark: SparkSession, folder: str) -> DataFrame:
    """seed_set, k, clusters, passes, converged, sse, best: one run from every seed set.

    All runs share each pass's scan of the points, and the final errors come from one
    more scan.
    """
    seed_table = read_table(spark, folder, "seed_lines")
    names = [r.seed_set for r in seed_table.select("seed_set").distinct().orderBy("seed_set").collect()]
    pts = _points(spark, folder).select("point").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        runs = clustering.kmeans_many(pts, {n: seed_rows(seed_table, n) for n in names})
        sse = clustering.total_sse_many(pts, {n: runs[n].final for n in names})
    finally:
        pts.unpersist()
    rows = [(n, runs[n].k, len(runs[n].final), len(runs[n].passes), runs[n].converged, sse[n]) for n in names]
    best = min(rows, key=lambda r: (r[5], r[0]))[0] if rows else None
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in rows],
        "seed_set string, k int, clusters int, passes int, converged boolean, sse double, best boolean",
    )


def kmeans_k_sweep(spark: SparkSession, folder: str, seed_set: str = SWEEP_SEED_SET, max_k: int = SWEEP_MAX_K) -> DataFrame:
    """k, clusters, passes, converged, sse for runs from the first k seeds, k = 1..max_k,
    all sharing each pass's scan of the points."""
    seeds = _seeds(spark, folder, seed_set)
    ks = list(range(1, min(max_k, len(seeds)) + 1))
    pts = _points(spark, folder).select("point").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        runs = clustering.kmeans_many(pts, {f"{k:06d}": seeds[:k] for k in ks})
        sse = clustering.total_sse_many(pts, {name: run.final for name, run in runs.items()})
    finally:
        pts.unpersist()
    rows = []
    for k in ks:
        run = runs[f"{k:06d}"]
        rows.append((k, len(run.final), len(run.passes), run.converged, sse[f"{k:06d}"]))
    return spark.createDataFrame(rows, "k int, clusters int, passes int, converged boolean, sse double")


def kmeans_pass_drift(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """iteration, cluster_id, shift, size: how far each centroid moved in each pass."""
    run, pts = fit(spark, folder, seed_set)
    pts.unpersist()
    rows = [(p.iteration, cid, p.shift[cid], p.sizes[cid]) for p in run.passes for cid in sorted(p.centroids)]
    return spark.createDataFrame(rows, "iteration int, cluster_id int, shift double, size bigint")


def kmeans_silhouette(spark: SparkSession, folder: str, seed_set: str = DEFAULT_SEED_SET) -> DataFrame:
    """cluster_id, size, silhouette: how well separated each final cluster is, to judge a choice of seeds and k."""
    run, pts = fit(spark, folder, seed_set)
    return _release(clustering.cluster_silhouettes(pts, run.final), pts)


def point_codebook(spark: SparkSession, folder: str, side: float = CODEBOOK_SIDE) -> DataFrame:
    """cluster_id, x, y, size: thousands of weighted centroids that stand in for all points.

    K-means starts from one point, that with the least id, of each grid cell of width ``side``.
    """
    pts = cut_lineage(_points(spark, folder).select("point_id", "point"))
    firsts = pts.groupBy(codebook.cell_of(F.col("point"), side, 2).alias("cell")).agg(F.min_by("point", "point_id").alias("centroid"), F.min("point_id").alias("point_id"))
    numbered = ordering.running_totals(firsts.select("point_id", "centroid"), [F.col("point_id").asc()], {"n": F.lit(1).cast("bigint")})
    seeds = numbered.select((F.col("n") - 1).cast("int").alias("cluster_id"), "centroid")
    found = codebook.kmeans_codebook(pts.select("point"), seeds, side=1.5 * side)  # no point is further from its cell's seed
    return found.select("cluster_id", F.col("centroid")[0].alias("x"), F.col("centroid")[1].alias("y"), "size")
