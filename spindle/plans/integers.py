"""Queries over the integer files: validation, counts, the numbered sort and its views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import ordering
from spindle.sources.integers import integer_lines, valid_integers
from spindle.sources.tables import read_table

# Quantiles reported by the exact and approximate quantile queries.
EXACT_QUANTILES = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)
APPROX_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
# Rank error of the approximate quantiles is at most 1 / accuracy of N.
APPROX_ACCURACY = 10_000


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return valid_integers(read_table(spark, folder, "number_lines"))


def integer_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """rec_id, file_path, line_no, value, reason for every kept line."""
    lines = integer_lines(read_table(spark, folder, "number_lines"))
    return lines.select("rec_id", "file_path", "line_no", "value", "reason")


def integer_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, reason, lines: rejected lines per file and reason."""
    lines = integer_lines(read_table(spark, folder, "number_lines"))
    return (
        lines.filter(F.col("reason").isNotNull())
        .groupBy("file_path", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def integer_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """value, cnt over the valid lines."""
    return _valid(spark, folder).groupBy("value").agg(F.count(F.lit(1)).alias("cnt"))


def value_position_runs(spark: SparkSession, folder: str) -> DataFrame:
    """value, first_position, last_position: the numbered sort in compact form."""
    return ordering.value_runs(_valid(spark, folder)).select("value", "first_position", "last_position")


def numbered_sort(spark: SparkSession, folder: str) -> DataFrame:
    """position, value: valid lines numbered 1..N in ascending value order."""
    return ordering.global_position(_valid(spark, folder))


def integer_quantiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """q, position, value read off the numbered sort."""
    runs = ordering.value_runs(_valid(spark, folder))
    return ordering.exact_quantiles(runs, EXACT_QUANTILES)


def approx_integer_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """q, value from a one-pass quantile summary, within N / accuracy positions."""
    qs = list(APPROX_QUANTILES)
    summary = _valid(spark, folder).agg(
        F.percentile_approx("value", F.array(*[F.lit(q) for q in qs]), APPROX_ACCURACY).alias("v")
    )
    return summary.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))
    ).filter(F.col("value").isNotNull())


def top_values(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """rank, value: the ``k`` largest valid integers."""
    return ordering.top_values(_valid(spark, folder), k)


def per_file_numbered_sort(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, position, value: the numbered sort done separately per file."""
    runs = ordering.value_runs(_valid(spark, folder), within=["file_path"])
    return ordering.expand_runs(runs, ["file_path", "value"]).select("file_path", "position", "value")


def integer_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, lines, valid, rejected, min_value, max_value, distinct_values per integer file."""
    lines = integer_lines(read_table(spark, folder, "number_lines"))
    per_value = lines.groupBy("file_path", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("file_path").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("valid"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("rejected"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("value").alias("distinct_values"),
    )
