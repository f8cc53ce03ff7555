"""The corpus: the current, visible lines of every text file.

Raw rows arrive with re-deliveries, hidden files and superseded file versions.
The corpus keeps each ``line_id`` once, drops files whose base name starts with
``_`` or ``.``, and keeps for each ``file_path`` only the rows of its latest
``written_at``.  A null line reads as the empty string.

Plan shape: the latest version of each file comes from a partial aggregate over
two columns; it is broadcast when a bounded count proves it small, so the line
rows are not shuffled for it (a file holding a tenth of all rows would otherwise
land in one task).  Superseded rows are dropped before the one shuffle that
removes re-delivered ``line_id`` values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.text import base_name, is_hidden
from spindle.session import broadcast_if_bounded


def corpus_as_of(doc_lines: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The corpus as it stood once every row with ``ingested_at <= as_of`` had arrived.

    Columns: line_id, file_path, line_no, line (never null), written_at, ingested_at.
    """
    rows = doc_lines
    if as_of is not None:
        rows = rows.filter(F.col("ingested_at") <= F.lit(as_of))
    rows = rows.filter(~is_hidden(F.col("file_path")))
    latest = rows.groupBy("file_path").agg(F.max("written_at").alias("written_at"))
    current = rows.join(broadcast_if_bounded(latest), ["file_path", "written_at"], "left_semi")
    return current.dropDuplicates(["line_id"]).select(
        "line_id",
        "file_path",
        "line_no",
        F.coalesce(F.col("line"), F.lit("")).alias("line"),
        "written_at",
        "ingested_at",
    )


def current_corpus(doc_lines: DataFrame) -> DataFrame:
    """The corpus over every row of the table."""
    return corpus_as_of(doc_lines, None)


def doc_corpus(corpus: DataFrame, full_path: bool = False) -> DataFrame:
    """Tags corpus lines with their document: the file's base name, or its full path.

    Files sharing a base name merge into one document unless ``full_path`` is set.
    """
    doc = F.col("file_path") if full_path else base_name(F.col("file_path"))
    return corpus.withColumn("doc", doc)


def document_count(doc_lines: DataFrame, as_of: dt.datetime | None = None) -> int:
    """Documents of the corpus: distinct base names of visible files, with or without words.

    Every visible file keeps its latest version, so this reads only ``file_path``
    (and ``ingested_at`` for an as-of count) instead of the lines.
    """
    rows = doc_lines
    if as_of is not None:
        rows = rows.filter(F.col("ingested_at") <= F.lit(as_of))
    names = rows.filter(~is_hidden(F.col("file_path"))).select(base_name(F.col("file_path")).alias("doc"))
    return names.distinct().count()
