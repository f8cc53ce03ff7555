"""Seed centroid files: one numbered centroid per non-blank seed line.

Within a seed set, lines are taken in ``line_no`` order; blank lines are skipped;
each other line is trimmed, its trailing commas dropped, and split on ``,`` into
numbers.  Ids count from 0 in that order, and duplicate seeds keep separate ids.
A line that is not a point fails the read.  Seed files are small by nature, so
numbering them with a window per set is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.parsing import point_reason, point_value

# Upper bound on the centroids of one model; centroids travel inside each task's plan.
MAX_CENTROIDS = 10_000


def _blank(line):
    return F.regexp_replace(F.coalesce(line, F.lit("")), r"\s+", "") == ""


def seed_centroids(seed_lines: DataFrame, dims: int = 2) -> DataFrame:
    """seed_set, cluster_id, centroid for every non-blank seed line; bad lines raise."""
    kept = seed_lines.filter(~_blank(F.col("line")))
    order = Window.partitionBy("seed_set").orderBy("line_no", "seed_row_id")
    bad = F.concat(
        F.lit("invalid seed line in set "),
        F.col("seed_set"),
        F.lit(" at line "),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.col("line"),
    )
    return kept.select(
        "seed_set",
        (F.row_number().over(order) - 1).cast("int").alias("cluster_id"),
        F.when(point_reason(F.col("line"), dims).isNull(), point_value(F.col("line"), dims))
        .otherwise(F.raise_error(bad))
        .alias("centroid"),
    )


def seed_rows(seed_lines: DataFrame, seed_set: str, dims: int = 2) -> list[list[float]]:
    """The centroids of one seed set, in id order, as driver-side lists.

    A seed set is bounded by ``MAX_CENTROIDS``; an empty set raises.
    """
    rows = (
        seed_centroids(seed_lines.filter(F.col("seed_set") == seed_set), dims)
        .orderBy("cluster_id")
        .limit(MAX_CENTROIDS + 1)
        .collect()
    )
    if not rows:
        raise ValueError(f"seed set {seed_set!r} holds no centroids")
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"seed set {seed_set!r} holds more than {MAX_CENTROIDS} centroids")
    return [list(r.centroid) for r in rows]
