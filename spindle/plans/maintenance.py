"""Incremental maintenance of stored results as new and rewritten files arrive.

Stored results are tables of parts (see ``spindle.sources.increments``): an update
computes only what changed in its interval and adds it as a part.  Repeating an
interval changes nothing, and one that leaves a gap is refused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.text import base_name, is_hidden, utc_day
from spindle.operators import ordering, text
from spindle.plans.params import ingestion_point
from spindle.session import broadcast_if_bounded, cut_lineage, work_path
from spindle.sources import increments, numbering
from spindle.sources.corpus import corpus_as_of, doc_corpus
from spindle.sources.integers import integer_lines
from spindle.sources.tables import read_table

# Parts that a stored index may gather before it is compacted.
COMPACT_AFTER = 3


def _changed_files(doc_lines: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """file_path of visible files with rows ingested in (t1, t2]."""
    window = (F.col("ingested_at") > F.lit(t1)) & (F.col("ingested_at") <= F.lit(t2))
    return doc_lines.filter(window & ~is_hidden(F.col("file_path"))).select("file_path").distinct()


def stored_word_counts(spark: SparkSession, table: str, until: int | None = None) -> DataFrame:
    """word, cnt of a stored word-count table: the sum of its parts."""
    return increments.read(spark, table, until).groupBy("word").agg(F.sum("cnt").alias("cnt")).filter(F.col("cnt") > 0)


def merge_word_counts(spark: SparkSession, doc_lines: DataFrame, table: str, t1: dt.datetime, t2: dt.datetime) -> None:
    """Brings a stored word-count table from the corpus as of t1 to that as of t2.

    For every file with rows in (t1, t2], its counts as of t1 are subtracted and
    its counts as of t2 added.
    """
    if not increments.is_due(spark, table, t1, t2):
        return
    changed = broadcast_if_bounded(_changed_files(doc_lines, t1, t2))
    lines = doc_lines.join(changed, "file_path", "left_semi")
    before = text.word_count(corpus_as_of(lines, t1)).select("word", (-F.col("cnt")).alias("cnt"))
    after = text.word_count(corpus_as_of(lines, t2))
    delta = before.unionByName(after).groupBy("word").agg(F.sum("cnt").alias("cnt")).filter(F.col("cnt") != 0)
    increments.add(delta, table, t2)


def word_count_merge(
    spark: SparkSession, folder: str, t1: dt.datetime | None = None, t2: dt.datetime | None = None, table: str | None = None
) -> DataFrame:
    """word, cnt of the corpus as of ``t2``, reached by merging (t1, t2] into counts saved as of ``t1``.

    Without a saved table, one is first built as of ``t1``.  Default instants:
    halfway and three quarters through ingestion.
    """
    doc_lines = read_table(spark, folder, "doc_lines")
    t1 = t1 or ingestion_point(doc_lines, 0.5)
    t2 = t2 or ingestion_point(doc_lines, 0.75)
    if table is None:
        table = work_path(spark, "word-counts")
        increments.add(text.word_count(corpus_as_of(doc_lines, t1)), table, t1)
    merge_word_counts(spark, doc_lines, table, t1, t2)
    return stored_word_counts(spark, table)


def stored_index(spark: SparkSession, index: str, until: int | None = None) -> DataFrame:
    """word, doc, tf of a stored index: each document's postings from the newest part that rewrote it.

    A part names each document that it rewrote in a row without a word.
    """
    rows = increments.read(spark, index, until)
    newest = rows.filter(F.col("word").isNull()).groupBy("doc").agg(F.max("until").alias("newest"))
    postings = rows.filter(F.col("word").isNotNull()).join(broadcast_if_bounded(newest), "doc", "left")
    return postings.filter(F.col("newest").isNull() | (F.col("until") == F.col("newest"))).select("word", "doc", "tf")


def upsert_index(spark: SparkSession, doc_lines: DataFrame, index: str, t1: dt.datetime, t2: dt.datetime) -> None:
    """Brings a stored index from the corpus as of t1 to that as of t2.

    Only documents with a file changed in (t1, t2] are written: their postings are
    recomputed from every file sharing their name and replace the older ones.
    """
    if not increments.is_due(spark, index, t1, t2):
        return
    changed = _changed_files(doc_lines, t1, t2).select(base_name(F.col("file_path")).alias("doc")).distinct()
    changed = cut_lineage(changed)
    lines = doc_lines.withColumn("doc", base_name(F.col("file_path"))).join(broadcast_if_bounded(changed), "doc", "left_semi")
    fresh = text.term_frequencies(doc_corpus(corpus_as_of(lines.drop("doc"), t2))).select("word", "doc", "tf")
    marks = changed.select(F.lit(None).cast("string").alias("word"), "doc", F.lit(0).cast("bigint").alias("tf"))
    increments.add(fresh.unionByName(marks), index, t2)


def inverted_index_upsert(
    spark: SparkSession, folder: str, t1: dt.datetime | None = None, t2: dt.datetime | None = None, index: str | None = None
) -> DataFrame:
    """word, doc, tf of the corpus as of ``t2``, reached by replacing the postings of
    documents changed in (t1, t2] in an index stored as of ``t1``."""
    doc_lines = read_table(spark, folder, "doc_lines")
    t1 = t1 or ingestion_point(doc_lines, 0.5)
    t2 = t2 or ingestion_point(doc_lines, 0.75)
    if index is None:
        index = work_path(spark, "index")
        first = text.term_frequencies(doc_corpus(corpus_as_of(doc_lines, t1)))
        increments.add(first.select("word", "doc", "tf"), index, t1)
    upsert_index(spark, doc_lines, index, t1, t2)
    return stored_index(spark, index)


def compact_word_counts(spark: SparkSession, table: str) -> None:
    """Makes a stored word-count table one snapshot; readers and later merges see no difference."""
    increments.compact(spark, table, lambda until: stored_word_counts(spark, table, until))


def compact_index(spark: SparkSession, index: str) -> None:
    """Makes a stored index one snapshot; readers and later updates see no difference."""
    increments.compact(spark, index, lambda until: stored_index(spark, index, until))


def _month_ends(doc_lines: DataFrame) -> dict[dt.date, dt.datetime]:
    """The last microsecond of every UTC month in which lines arrived, by the month's first day."""
    months = doc_lines.select(F.trunc(utc_day(F.col("ingested_at")), "month").alias("month")).distinct().collect()
    following = lambda day: (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    last = lambda day: dt.datetime.combine(following(day), dt.time(), dt.timezone.utc) - dt.timedelta(microseconds=1)
    return {m: last(m) for m in sorted(r.month for r in months)}


def inverted_index_store(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """month, words, documents, postings, occurrences of a stored index after each month's update.

    The index is kept at ``index``, which must not exist yet, and compacted after every
    ``COMPACT_AFTER`` updates and at the end, so that reading it stays fast.
    """
    doc_lines = read_table(spark, folder, "doc_lines")
    index = index or work_path(spark, "index-store")
    rows, before = [], None
    for month, until in _month_ends(doc_lines).items():
        if before is None:
            first = text.term_frequencies(doc_corpus(corpus_as_of(doc_lines, until)))
            increments.add(first.select("word", "doc", "tf"), index, until)
        else:
            upsert_index(spark, doc_lines, index, before, until)
        before = until
        if len(increments.parts(spark, index)) > COMPACT_AFTER:
            compact_index(spark, index)
        stored = stored_index(spark, index)
        size = stored.agg(F.count_distinct("word"), F.count_distinct("doc"), F.count(F.lit(1)), F.coalesce(F.sum("tf"), F.lit(0))).collect()[0]
        rows.append((month, *size))
    if rows:
        compact_index(spark, index)
    return spark.createDataFrame(rows, "month date, words bigint, documents bigint, postings bigint, occurrences bigint")


def append_numbers(
    spark: SparkSession, number_lines: DataFrame, table: str, t1: dt.datetime, t2: dt.datetime, rejects: str
) -> None:
    """Adds the lines ingested in (t1, t2] to a stored numbering (see ``spindle.sources.numbering``).

    Invalid new lines go to ``rejects``.  Only value ranges that get new values are rewritten.
    """
    if not increments.is_due(spark, table, t1, t2):
        return
    window = (F.col("ingested_at") > F.lit(t1)) & (F.col("ingested_at") <= F.lit(t2))
    new = integer_lines(number_lines.filter(window))
    bad = new.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    if increments.micros(t2) not in increments.parts(spark, rejects):
        increments.add(bad, rejects, t2)
    numbering.add_counts(cut_lineage(_value_counts(new)), table, t2)


def _value_counts(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).groupBy("value").agg(F.count(F.lit(1)).alias("cnt"))


def numbered_sort_append(
    spark: SparkSession, folder: str, t1: dt.datetime | None = None, t2: dt.datetime | None = None, table: str | None = None
) -> DataFrame:
    """position, value of every valid line ingested up to ``t2``, reached by adding the
    lines of (t1, t2] to a numbering stored as of ``t1``."""
    number_lines = read_table(spark, folder, "number_lines")
    t1 = t1 or ingestion_point(number_lines, 0.5)
    t2 = t2 or ingestion_point(number_lines, 0.75)
    if table is None:
        table = work_path(spark, "numbering")
        first = integer_lines(number_lines.filter(F.col("ingested_at") <= F.lit(t1)))
        numbering.add_counts(cut_lineage(_value_counts(first)), table, t1)
    append_numbers(spark, number_lines, table, t1, t2, f"{table}-rejects")
    return ordering.expand_runs(numbering.read_runs(spark, table), ["value"]).select("position", "value")
