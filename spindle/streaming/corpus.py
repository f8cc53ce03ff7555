"""Streaming corpus jobs: word counts, hourly counts and the index, kept current as
lines of new and rewritten files arrive.

Each micro-batch appends its counts per file, version and word to one table.  The
current corpus is what that table holds of each file's latest version: as soon as a
newer version starts to arrive, the counts of the older one no longer take part, and
lines of an older version arriving late change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.text import base_name, is_hidden, words
from spindle.session import broadcast_if_bounded
from spindle.streaming.common import counts_sink, distinct_lines, read_counts, read_line_stream, start

_COUNTS = "file_path string, written_at timestamp, word string, cnt bigint"


def start_file_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None, trigger_once: bool = True
):
    """Starts the stream behind all tables of the current corpus: file_path, written_at, word,
    cnt of each micro-batch, appended at ``out``.

    A version without any word keeps a row with a null word, since it still replaces the
    version before it.
    """
    lines = distinct_lines(read_line_stream(spark, source, "doc_lines", files_per_batch), "line_id")
    tokens = lines.filter(~is_hidden(F.col("file_path"))).select(
        "file_path", "written_at", F.explode_outer(words(F.col("line"))).alias("word")
    )
    writer = tokens.writeStream.foreachBatch(counts_sink(out, ["file_path", "written_at", "word"]))
    return start(writer, checkpoint, trigger_once)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """file_path, written_at, word, cnt of each file's latest version, from the table at ``out``."""
    counts = read_counts(spark, out, _COUNTS)
    latest = counts.groupBy("file_path").agg(F.max("written_at").alias("written_at"))
    current = counts.join(broadcast_if_bounded(latest), ["file_path", "written_at"], "left_semi")
    return current.filter(F.col("word").isNotNull())


def word_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """word, cnt of the current corpus."""
    return current_counts(spark, out).groupBy("word").agg(F.sum("cnt").alias("cnt"))


def index_table(spark: SparkSession, out: str) -> DataFrame:
    """word, doc, tf of the current corpus; files sharing a base name are one document."""
    counts = current_counts(spark, out).withColumn("doc", base_name(F.col("file_path")))
    return counts.groupBy("word", "doc").agg(F.sum("cnt").alias("tf"))


def hourly_table(spark: SparkSession, out: str) -> DataFrame:
    """window_start, word, cnt of the current corpus per UTC hour of writing; late files count too."""
    hour_us = 3_600_000_000
    written = F.unix_micros("written_at")
    counts = current_counts(spark, out).withColumn("window_start", F.timestamp_micros(written - F.pmod(written, F.lit(hour_us))))
    return counts.groupBy("window_start", "word").agg(F.sum("cnt").alias("cnt"))


def start_late_window_counts(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    allowance: str = "6 hours",
    files_per_batch: int | None = None,
    trigger_once: bool = True,
):
    """Starts the stream appending window_start, word, cnt for each hour of writing once the
    hour closes: ``allowance`` after it, measured on writing time.  Lines arriving after
    their hour closed are dropped."""
    stream = read_line_stream(spark, source, "doc_lines", files_per_batch).withWatermark("written_at", allowance)
    lines = stream.dropDuplicatesWithinWatermark(["line_id"]).filter(~is_hidden(F.col("file_path")))
    counts = (
        lines.select("written_at", F.explode(words(F.col("line"))).alias("word"))
        .groupBy(F.window("written_at", "1 hour").alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("w.start").alias("window_start"), "word", "cnt")
    )
    return start(counts.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, trigger_once)
