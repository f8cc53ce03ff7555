"""Streaming point jobs: nearest-seed labels as points arrive, and centres updated
incrementally per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.parsing import point_reason, point_value
from spindle.functions.text import is_hidden
from spindle.operators import clustering
from spindle.session import path_exists
from spindle.streaming.common import distinct_lines, read_line_stream, start


def valid_point_stream(spark: SparkSession, source: str, files_per_batch: int | None = None, dims: int = 2) -> DataFrame:
    """point_id, point: each valid point once, from a stream of point_lines rows."""
    stream = read_line_stream(spark, source, "point_lines", files_per_batch)
    lines = distinct_lines(stream, "point_id").filter(~is_hidden(F.col("file_path")))
    return lines.filter(point_reason(F.col("line"), dims).isNull()).select(
        "point_id", point_value(F.col("line"), dims).alias("point")
    )


def start_assignment(
    spark: SparkSession, source: str, seeds: Sequence[Sequence[float]], out: str, checkpoint: str,
    files_per_batch: int | None = None, trigger_once: bool = True,
):
    """Starts the stream appending point_id, cluster_id, distance of each new point's
    nearest seed to the Parquet folder ``out``; each point_id is emitted once."""
    points = valid_point_stream(spark, source, files_per_batch)
    labelled = clustering.assign_clusters(points, dict(enumerate(seeds))).select("point_id", "cluster_id", "distance")
    return start(labelled.writeStream.format("parquet").option("path", out), checkpoint, trigger_once)


def _latest_centres(spark: SparkSession, out: str, before: int):
    if not path_exists(spark, out):
        return None
    rows = spark.read.parquet(out).filter(F.col("batch") < before)
    last = rows.agg(F.max("batch")).collect()[0][0]
    if last is None:
        return None
    return {r.cluster_id: (list(r.centroid), r.weight) for r in rows.filter(F.col("batch") == last).collect()}


def centre_updates(out: str, seeds: Sequence[Sequence[float]], decay: float = 1.0):
    """A ``foreachBatch`` function moving each centre to the weighted mean of its past
    weight (times ``decay``) and the batch's points nearest to it.

    Centres after batch N are written to ``out/batch=N``; a replayed batch starts
    again from the centres before it, so restarts are idempotent.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = _latest_centres(spark, out, batch_id) or {i: (list(c), 0.0) for i, c in enumerate(seeds)}
        centres = {cid: c for cid, (c, _) in current.items()}
        dims = len(next(iter(centres.values())))
        sums = (
            clustering.assign_clusters(batch.select("point"), centres)
            .groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("point")[i]) for i in range(dims)]).alias("s"))
            .collect()
        )
        if not sums:
            # A batch without a new valid point leaves the centres as they are.
            return
        got = {r.cluster_id: (r.n, list(r.s)) for r in sums}
        rows = []
        for cid, (c, w) in sorted(current.items()):
            n, s = got.get(cid, (0, [0.0] * dims))
            kept = w * decay
            total = kept + n
            centre = [(ci * kept + si) / total for ci, si in zip(c, s)] if total > 0 else c
            rows.append((batch_id, cid, [float(v) for v in centre], float(total)))
        frame = spark.createDataFrame(rows, "batch long, cluster_id int, centroid array<double>, weight double")
        frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out)

    return update


def start_streaming_kmeans(
    spark: SparkSession, source: str, seeds: Sequence[Sequence[float]], out: str, checkpoint: str,
    decay: float = 1.0, files_per_batch: int | None = None, trigger_once: bool = True,
):
    """Starts the stream updating k centres from ``seeds`` with each micro-batch of points."""
    points = valid_point_stream(spark, source, files_per_batch)
    return start(points.writeStream.foreachBatch(centre_updates(out, seeds, decay)), checkpoint, trigger_once)


def centres_table(spark: SparkSession, out: str) -> DataFrame:
    """batch, cluster_id, centroid, weight: the centres after every micro-batch."""
    return spark.read.parquet(out).select("batch", "cluster_id", "centroid", "weight")
