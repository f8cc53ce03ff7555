"""Strict parsers that turn tables of raw lines into typed tables, failing on any bad line.

A bad line fails the job with an error naming it, so malformed input never
passes silently into a sort or a clustering run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.parsing import integer_reason, integer_value, point_reason, point_value


def parse_integers(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``*keep``, value (int): each line as a signed 32-bit integer; a bad line raises."""
    bad = F.concat(F.lit("invalid integer line ("), F.coalesce(integer_reason(F.col(line)), F.lit("")), F.lit("): "), F.coalesce(F.col(line), F.lit("<null>")))
    value = F.when(integer_reason(F.col(line)).isNull(), integer_value(F.col(line))).otherwise(F.raise_error(bad))
    return df.select(*keep, value.cast("int").alias("value"))


def parse_points(df: DataFrame, line: str = "line", keep: Sequence[str] = (), dims: int = 2) -> DataFrame:
    """``*keep``, point (``array<double>``): each line as ``dims`` finite numbers; a bad line raises."""
    bad = F.concat(F.lit("invalid point line ("), F.coalesce(point_reason(F.col(line), dims), F.lit("")), F.lit("): "), F.coalesce(F.col(line), F.lit("<null>")))
    value = F.when(point_reason(F.col(line), dims).isNull(), point_value(F.col(line), dims)).otherwise(F.raise_error(bad))
    return df.select(*keep, value.alias("point"))
