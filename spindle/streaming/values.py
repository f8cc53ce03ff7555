"""Streaming integer counts: valid values counted as lines arrive, bad lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.parsing import integer_reason, integer_value
from spindle.functions.text import is_hidden
from spindle.streaming.common import counts_sink, distinct_lines, read_counts, read_line_stream, start


def checked_lines(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The stream of kept integer lines, each rec_id once, with value and reason."""
    stream = read_line_stream(spark, source, "number_lines", files_per_batch)
    lines = distinct_lines(stream, "rec_id").filter(~is_hidden(F.col("file_path")))
    return lines.select(
        "rec_id", "file_path", "line_no", "line", integer_value(F.col("line")).alias("value"),
        integer_reason(F.col("line")).alias("reason"),
    )


def start_value_counts(
    spark: SparkSession, source: str, out: str, rejects: str, checkpoint: str,
    files_per_batch: int | None = None, trigger_once: bool = True,
):
    """Starts two queries over one source: value, cnt of each micro-batch appended at ``out``,
    and rejected lines (rec_id, file_path, line_no, line, reason) appended to ``rejects``."""
    lines = checked_lines(spark, source, files_per_batch)
    good = lines.filter(F.col("reason").isNull()).select("value")
    bad = lines.filter(F.col("reason").isNotNull()).select("rec_id", "file_path", "line_no", "line", "reason")
    return [
        start(good.writeStream.foreachBatch(counts_sink(out, ["value"])), f"{checkpoint}/counts", trigger_once),
        start(bad.writeStream.format("parquet").option("path", rejects), f"{checkpoint}/rejects", trigger_once),
    ]


def value_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """value, cnt over all that has arrived."""
    return read_counts(spark, out, "value int, cnt bigint").groupBy("value").agg(F.sum("cnt").alias("cnt"))
