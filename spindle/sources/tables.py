"""Explicit schemas of the raw line tables, so reads never infer types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    # Lines of the text corpus, one row per delivered line of one file version.
    "doc_lines": _schema(
        ("line_id", LongType()),
        ("file_path", StringType()),
        ("line_no", IntegerType()),
        ("line", StringType()),
        ("written_at", TimestampType()),
        ("ingested_at", TimestampType()),
    ),
    # Lines of integer files, each meant to hold one signed 32-bit integer.
    "number_lines": _schema(
        ("rec_id", LongType()),
        ("file_path", StringType()),
        ("line_no", IntegerType()),
        ("line", StringType()),
        ("ingested_at", TimestampType()),
    ),
    # Lines of point files, each meant to hold 'x,y'.
    "point_lines": _schema(
        ("point_id", LongType()),
        ("file_path", StringType()),
        ("line_no", IntegerType()),
        ("line", StringType()),
        ("ingested_at", TimestampType()),
    ),
    # Lines of seed centroid files, one seed per non-blank line.
    "seed_lines": _schema(
        ("seed_row_id", LongType()),
        ("seed_set", StringType()),
        ("line_no", IntegerType()),
        ("line", StringType()),
    ),
    # Lines of the centroid files saved by earlier clustering runs, one folder per pass.
    "centroid_files": _schema(
        ("row_id", LongType()),
        ("run_name", StringType()),
        ("iteration", IntegerType()),
        ("file_name", StringType()),
        ("line_no", IntegerType()),
        ("line", StringType()),
        ("written_at", TimestampType()),
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
