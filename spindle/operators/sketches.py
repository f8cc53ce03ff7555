"""Small-memory summaries: heavy hitters and distinct counts.

Heavy hitters use Spark's frequent-items sketch, which is merged across tasks.
Distinct counts use Spark's HyperLogLog++ aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.01


def heavy_hitters(tokens: DataFrame, support: float = 0.001, error: float = 0.0001, word: str = "word") -> DataFrame:
    """word, est_cnt for every word with at least ``support`` of all occurrences.

    Reported: every word with cnt >= support * T; never one with
    cnt < (support - error) * T; each estimate within ``error * T`` of cnt.
    """
    # The sketch errs by at most 3.5 / (tracked / 0.75) of all occurrences: half the error allowed.
    tracked = math.ceil(0.75 * 3.5 / (error / 2))
    most = math.ceil(1 / (support - error))
    words = tokens.select(F.col(word).alias("word")).filter(F.col("word").isNotNull())
    found = words.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    rows = found.select("total", F.inline("top").alias("word", "est_cnt"))
    return rows.filter(F.col("est_cnt") >= (support - error / 2) * F.col("total")).select("word", "est_cnt")


def distinct_count(tokens: DataFrame, word: str = "word", rsd: float = DISTINCT_RSD) -> DataFrame:
    """distinct_words: a HyperLogLog++ estimate of the distinct values."""
    return tokens.agg(F.approx_count_distinct(word, rsd).cast("bigint").alias("distinct_words"))


def distinct_count_by(tokens: DataFrame, group: str, word: str = "word", rsd: float = DISTINCT_RSD) -> DataFrame:
    """``group``, distinct_words: an estimate per group."""
    return tokens.groupBy(group).agg(F.approx_count_distinct(word, rsd).cast("bigint").alias("distinct_words"))
