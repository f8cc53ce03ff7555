"""A stored numbered sort that an append changes only where new values fall.

Values are kept with their counts by ranges of equal width, at most 256 for 32-bit
integers, one folder each: ``range=<number>/rows=<rows in it>``.  Positions are counted
within a range.  How many rows all lower ranges hold is known from the folders' names, so
a value that is added moves every later one without touching its file.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.sources import increments

# A range covers 2^24 values, which bounds what one task numbers.
RANGE_BITS = 24


class StoredRange(NamedTuple):
    path: str
    rows: int


def range_of(value: Column) -> Column:
    return F.shiftright(value, RANGE_BITS)


def stored_ranges(spark: SparkSession, table: str) -> dict[int, StoredRange]:
    """The newest folder of every value range, in ascending order of values."""
    found: dict[int, StoredRange] = {}
    for part in increments.parts(spark, table).values():
        folders = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{part}/range=*/rows=*")
        for status in folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folders) or []:
            path = status.getPath().toString()
            number, rows = path.rsplit("/range=", 1)[1].split("/rows=")
            found[int(number)] = StoredRange(path, int(rows))
    return dict(sorted(found.items()))


def _read(spark: SparkSession, table: str, ranges: list[StoredRange]) -> DataFrame:
    schema = "value int, cnt bigint, last_in_range bigint, range int"
    if not ranges:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*[r.path for r in ranges])


def add_counts(added: DataFrame, table: str, until: dt.datetime) -> None:
    """Adds value, cnt rows to the numbering and brings it to ``until``; the first call creates it.

    Only the ranges that hold an added value are read and written again.
    """
    spark = added.sparkSession
    touched = {r[0] for r in added.select(range_of(F.col("value"))).distinct().collect()}
    stored = _read(spark, table, [r for number, r in stored_ranges(spark, table).items() if number in touched])
    counts = stored.select("value", "cnt").unionByName(added.select("value", "cnt")).groupBy("value").agg(F.sum("cnt").alias("cnt"))
    whole = Window.partitionBy("range")
    so_far = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = counts.withColumn("range", range_of(F.col("value"))).select(
        "value", "cnt", F.sum("cnt").over(so_far).alias("last_in_range"), "range", F.sum("cnt").over(whole).alias("rows")
    )
    increments.add(numbered, table, until, by=("range", "rows"))


def read_runs(spark: SparkSession, table: str) -> DataFrame:
    """value, cnt, first_position, last_position of every distinct value."""
    ranges = stored_ranges(spark, table)
    before = accumulate((r.rows for r in ranges.values()), initial=0)
    starts = spark.createDataFrame(list(zip(ranges, before)), "range int, before bigint")
    last = F.col("last_in_range") + F.col("before")
    placed = _read(spark, table, list(ranges.values())).join(F.broadcast(starts), "range")
    return placed.select("value", "cnt", (last - F.col("cnt") + 1).alias("first_position"), last.alias("last_position"))
