"""Parquet tables kept up to date by adding one part per interval.

Every part holds what changed since the part before, below ``until=<instant>`` in
microseconds.  Parts are never rewritten, so an update costs what changed, and a
repeated or stopped one cannot count anything twice: a part exists once Spark has
marked it as finished, and of two attempts at the same interval one is read.

Reading slows down as parts pile up, so a table can be compacted: its whole content as of
the last part is written as one snapshot, which replaces all parts up to there as soon as
it is finished.  Replaced parts stay on disk, so whoever is reading them can go on; the
owner of the table may delete them once nobody does.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def micros(instant: dt.datetime) -> int:
    return round(instant.timestamp() * 1_000_000)


def _finished(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Instant and path of every finished attempt; a snapshot comes before other attempts at its instant."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/until=*/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    folders = [status.getPath().getParent().toString() for status in found or []]
    instant = lambda folder: int(folder.rsplit("until=", 1)[1].split("/")[0])
    return [(instant(f), f) for f in sorted(folders, key=lambda f: (instant(f), not _is_snapshot(f), f))]


def _is_snapshot(folder: str) -> bool:
    return "/attempt=snapshot-" in folder


def parts(spark: SparkSession, table: str) -> dict[int, str]:
    """Path of every part to be read by the instant it reaches, oldest first: the newest snapshot and what follows."""
    by_instant: dict[int, str] = {}
    for at, folder in _finished(spark, table):
        if _is_snapshot(folder) and at not in by_instant:
            by_instant = {}
        by_instant.setdefault(at, folder)
    return by_instant


def is_due(spark: SparkSession, table: str, after: dt.datetime, until: dt.datetime) -> bool:
    """Whether (after, until] is still to be added; raises if it does not continue the table."""
    reached = [at for at, _ in _finished(spark, table)]
    if micros(until) in reached:
        return False
    if not reached or reached[-1] != micros(after):
        raise ValueError(f"{table} reaches {reached[-1:]}, so it cannot take what follows {micros(after)}")
    return True


def add(df: DataFrame, table: str, until: dt.datetime, by: Sequence[str] = ()) -> None:
    """Writes the part that brings ``table`` to ``until``, in folders named for the columns ``by``."""
    df.write.partitionBy(*by).mode("errorifexists").parquet(f"{table}/until={micros(until)}/attempt={uuid.uuid4().hex}")


def read(spark: SparkSession, table: str, until: int | None = None) -> DataFrame:
    """Rows of all parts, or of those up to an instant, with ``until``."""
    paths = [path for at, path in parts(spark, table).items() if until is None or at <= until]
    return spark.read.option("basePath", table).parquet(*paths).drop("attempt")


def compact(spark: SparkSession, table: str, content: Callable[[int], DataFrame]) -> None:
    """Writes ``content(instant)``, what a reader gets as of the table's last part, as one snapshot.

    A table that is a snapshot already is left alone.
    """
    last, path = list(parts(spark, table).items())[-1]
    if not _is_snapshot(path):
        content(last).write.mode("errorifexists").parquet(f"{table}/until={last}/attempt=snapshot-{uuid.uuid4().hex}")
