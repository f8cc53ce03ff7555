"""Reports on how files arrived: volumes, late and re-delivered lines, rewrites,
skipped hidden files, and an export of the current corpus as text files."""

from __future__ import annotations

import itertools
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.functions.text import is_hidden, utc_day
from spindle.session import broadcast_if_bounded, cut_lineage, local_path, path_exists, qualified_path, shuffle_partitions, work_path
from spindle.sources.corpus import current_corpus
from spindle.sources.tables import read_table

_MICROS_PER_HOUR = 3_600_000_000
_DAY_MICROS = 24 * _MICROS_PER_HOUR

# Tables whose hidden files the jobs skip, with the id column of each.
LINE_TABLES = (("doc_lines", "line_id"), ("number_lines", "rec_id"), ("point_lines", "point_id"))


def _lag_micros(later: str, earlier: str):
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def ingest_volume_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """day, rows, distinct_lines, redelivered, late_rows, files per UTC day of arrival, hidden files included."""
    rows = read_table(spark, folder, "doc_lines").withColumn("day", utc_day(F.col("ingested_at")))
    # Exact distinct counts per day: combine to (day, id) first, so a re-delivery never crosses the shuffle twice.
    per_line = rows.groupBy("day", "line_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_lag_micros("ingested_at", "written_at") > _DAY_MICROS).alias("late"),
    )
    per_day = per_line.groupBy("day").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("late").alias("late_rows"),
    )
    files = rows.select("day", "file_path").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("files"))
    return per_day.join(files, "day").select(
        "day",
        "rows",
        "distinct_lines",
        (F.col("rows") - F.col("distinct_lines")).alias("redelivered"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        "files",
    )


def late_file_report(spark: SparkSession, folder: str, hours: float = 24.0) -> DataFrame:
    """file_path, written_at, first_ingested, last_ingested, lines, lag_hours for
    file versions whose first line arrived more than ``hours`` after writing."""
    rows = read_table(spark, folder, "doc_lines").dropDuplicates(["line_id"])
    versions = rows.groupBy("file_path", "written_at").agg(
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.count(F.lit(1)).alias("lines"),
    )
    lag = _lag_micros("first_ingested", "written_at") / F.lit(float(_MICROS_PER_HOUR))
    return versions.withColumn("lag_hours", lag).filter(F.col("lag_hours") > hours)


def file_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, latest_written, previous_written, lines_added, lines_removed for every
    file with two or more versions, comparing line texts as multisets."""
    raw = read_table(spark, folder, "doc_lines")
    rows = raw.dropDuplicates(["line_id"])
    # Re-deliveries never add a version, so versions come from two raw columns.
    versions = raw.groupBy("file_path", "written_at").agg(F.count(F.lit(1)).alias("n"))
    # Versions per file are few, so ranking them in a window per file is cheap.
    newest = Window.partitionBy("file_path").orderBy(F.col("written_at").desc())
    ranked = versions.withColumn("v", F.row_number().over(newest)).filter(F.col("v") <= 2)
    pairs = ranked.groupBy("file_path").agg(
        F.max("written_at").alias("latest_written"),
        F.min("written_at").alias("previous_written"),
        F.count(F.lit(1)).alias("versions"),
    ).filter(F.col("versions") == 2)
    # One row per rewritten file: broadcast when proven small, so a hot file is not funnelled.
    tagged = rows.join(
        broadcast_if_bounded(pairs.select("file_path", "latest_written", "previous_written")), "file_path"
    ).filter((F.col("written_at") == F.col("latest_written")) | (F.col("written_at") == F.col("previous_written")))
    texts = tagged.groupBy("file_path", F.coalesce(F.col("line"), F.lit("")).alias("text")).agg(
        F.count_if(F.col("written_at") == F.col("latest_written")).alias("in_latest"),
        F.count_if(F.col("written_at") == F.col("previous_written")).alias("in_previous"),
    )
    diff = texts.groupBy("file_path").agg(
        F.sum(F.greatest(F.col("in_latest") - F.col("in_previous"), F.lit(0))).alias("lines_added"),
        F.sum(F.greatest(F.col("in_previous") - F.col("in_latest"), F.lit(0))).alias("lines_removed"),
    )
    return pairs.join(diff, "file_path").select(
        "file_path",
        "latest_written",
        "previous_written",
        F.col("lines_added").cast("bigint").alias("lines_added"),
        F.col("lines_removed").cast("bigint").alias("lines_removed"),
    )


def skipped_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """source, file_path, lines: hidden or temporary files that the jobs skip."""
    parts = []
    for table, key in LINE_TABLES:
        rows = read_table(spark, folder, table).filter(is_hidden(F.col("file_path")))
        per_file = rows.select("file_path", key).distinct().groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
        parts.append(per_file.select(F.lit(table).alias("source"), "file_path", "lines"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _file_writer(root: str, ending: str = "\n"):
    """A mapInPandas function that writes each file's lines, arriving in order, below ``root``.

    A file gets its name once it is complete; until then it is a hidden one, so that a
    repeated or stopped task never leaves half a file under the final name.  Executors
    need pandas and pyarrow for it, but not this package.
    """
    local_root = local_path(root) if root.startswith("file:") else None

    def write(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        if local_root:
            fs, base = pafs.LocalFileSystem(), local_root
        else:
            fs, base = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))
        rows = ((path, line) for pdf in batches for path, line in zip(pdf["file_path"], pdf["line"]))
        written = []
        for path, lines in itertools.groupby(rows, key=lambda row: row[0]):
            folder, name = f"{base.rstrip('/')}/{path.lstrip('/')}".rsplit("/", 1)
            fs.create_dir(folder, recursive=True)
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            count = chars = 0
            with fs.open_output_stream(unfinished) as out:
                for _, line in lines:
                    out.write(((ending if count else "") + line).encode("utf-8"))
                    count, chars = count + 1, chars + len(line)
            fs.move(unfinished, f"{folder}/{name}")
            written.append((path, count, chars))
        yield pd.DataFrame(written, columns=["file_path", "lines", "chars"])

    return write


def write_files(lines: DataFrame, root: str, ending: str = "\n") -> DataFrame:
    """Writes each ``file_path`` below ``root``, its lines in line_no order with ``ending`` between them.

    Returns file_path, lines, chars of what was written.
    """
    spark = lines.sparkSession
    ordered = lines.select("file_path", "line_no", "line").repartition(shuffle_partitions(spark), "file_path").sortWithinPartitions("file_path", "line_no")
    written = ordered.mapInPandas(_file_writer(qualified_path(spark, root), ending), "file_path string, lines bigint, chars bigint")
    return cut_lineage(written)


def corpus_text_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Writes each current, visible file of the corpus below ``root`` (which must not
    exist yet) at its own path, lines in line_no order joined by line feeds.  Returns
    file_path, lines, chars of what was written.

    Files are hash-partitioned and each is streamed by one writer in line order,
    never held in memory; a retried task rewrites its files from the start.
    """
    target = root or work_path(spark, "corpus-export")
    if path_exists(spark, target):
        raise FileExistsError(f"export root {target} already exists")
    return write_files(current_corpus(read_table(spark, folder, "doc_lines")), target)
