"""Point files: each line should hold ``x,y``.

A line, trimmed of white space and then of trailing commas, is valid when it
splits on ``,`` into exactly two finite decimal numbers, white space around each
allowed.  Re-delivered lines (equal ``point_id``) count once and hidden files are
skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.parsing import point_reason, point_value
from spindle.functions.text import is_hidden


def point_lines(point_lines_table: DataFrame, dims: int = 2) -> DataFrame:
    """Every kept line with its coordinates or the reason it is rejected.

    Columns: point_id, file_path, line_no, line, ingested_at, point, reason.
    """
    rows = point_lines_table.filter(~is_hidden(F.col("file_path"))).dropDuplicates(["point_id"])
    return rows.select(
        "point_id",
        "file_path",
        "line_no",
        "line",
        "ingested_at",
        point_value(F.col("line"), dims).alias("point"),
        point_reason(F.col("line"), dims).alias("reason"),
    )


def valid_points(
    point_lines_table: DataFrame,
    dims: int = 2,
    ingested_before: dt.datetime | None = None,
    ingested_after: dt.datetime | None = None,
) -> DataFrame:
    """The valid points only: point_id, ingested_at, point (``array<double>``).

    ``ingested_before`` keeps rows with ``ingested_at <= t``; ``ingested_after``
    keeps rows with ``ingested_at > t``.
    """
    rows = point_lines_table
    if ingested_before is not None:
        rows = rows.filter(F.col("ingested_at") <= F.lit(ingested_before))
    if ingested_after is not None:
        rows = rows.filter(F.col("ingested_at") > F.lit(ingested_after))
    return (
        point_lines(rows, dims)
        .filter(F.col("reason").isNull())
        .select("point_id", "ingested_at", "point")
    )
