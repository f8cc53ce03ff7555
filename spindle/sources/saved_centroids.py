"""Centroid files saved by earlier clustering runs.

A run writes one folder per pass, numbered from 0.  Only files whose name
contains ``part`` hold centroids; note files beside them are ignored, and a pass is
judged and loaded without the checksum files (``.part-00000.crc``) that some file
systems leave there.  Within a pass, lines are read in file-name (byte) order, then line
order, blank lines skipped, and ids count from 0 in that order.  A stopped run
can leave newer passes beside stale passes of an older attempt, and a pass can
hold a cut-off line, so a restart first judges which passes are sound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.parsing import point_reason, point_value


def _part_lines(centroid_files: DataFrame) -> DataFrame:
    rows = centroid_files.filter(F.col("file_name").contains("part"))
    return rows.filter(F.regexp_replace(F.coalesce(F.col("line"), F.lit("")), r"\s+", "") != "")


def _without_checksums(centroid_files: DataFrame) -> DataFrame:
    name = F.col("file_name")
    return centroid_files.filter(~(name.startswith(".") & name.endswith(".crc")))


def saved_centroid_lines(centroid_files: DataFrame, dims: int = 2) -> DataFrame:
    """Every centroid line of every saved pass, with ``centroid`` null where it does not parse.

    Columns: run_name, iteration, file_name, line_no, cluster_id, centroid, written_at.
    """
    order = Window.partitionBy("run_name", "iteration").orderBy("file_name", "line_no", "row_id")
    return _part_lines(centroid_files).select(
        "run_name",
        "iteration",
        "file_name",
        "line_no",
        (F.row_number().over(order) - 1).cast("int").alias("cluster_id"),
        point_value(F.col("line"), dims).alias("centroid"),
        "written_at",
    )


def pass_report(centroid_files: DataFrame, dims: int = 2) -> DataFrame:
    """One row per run and pass: how many lines parse, when it was written, and whether
    a restart may trust it.

    A pass is stale when a lower pass of the same run has a part file written after
    this pass's first write; it is sound when it has no bad line and is not stale.
    """
    lines = _part_lines(_without_checksums(centroid_files))
    per_pass = lines.groupBy("run_name", "iteration").agg(
        F.count_if(point_reason(F.col("line"), dims).isNull()).alias("centroids"),
        F.count_if(point_reason(F.col("line"), dims).isNotNull()).alias("bad_lines"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    earlier = (
        Window.partitionBy("run_name")
        .orderBy("iteration")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newest_below = F.max("last_written").over(earlier)
    stale = F.coalesce(newest_below > F.col("first_written"), F.lit(False))
    return per_pass.withColumn("stale", stale).withColumn(
        "sound", (F.col("bad_lines") == 0) & ~F.col("stale")
    )


def saved_pass(centroid_files: DataFrame, run_name: str, iteration: int, dims: int = 2) -> DataFrame:
    """cluster_id, centroid of one saved pass, as the next pass loads it; a bad line raises."""
    rows = centroid_files.filter(
        (F.col("run_name") == run_name) & (F.col("iteration") == iteration)
    )
    lines = saved_centroid_lines(_without_checksums(rows), dims)
    bad = F.concat(
        F.lit(f"unreadable centroid line in run {run_name} pass {iteration}: "),
        F.col("file_name"),
        F.lit(" line "),
        F.col("line_no").cast("string"),
    )
    return lines.select(
        "cluster_id",
        F.when(F.col("centroid").isNotNull(), F.col("centroid")).otherwise(F.raise_error(bad)).alias("centroid"),
    )
