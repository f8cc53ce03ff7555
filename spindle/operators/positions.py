"""A positional index: where in its file each word stands, and the search for phrases in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.text import words
from spindle.operators.ordering import running_totals
from spindle.session import broadcast_if_bounded

# Words of a file that one row covers at most, so that no row grows with its file.
STRETCH = 1 << 16


def positional_postings(lines: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """word, file_path, stretch, positions: the words of every file, numbered from 1 through all its lines.

    Lines follow each other by ``line_no``, then ``line_id``.  A file's words are cut into
    stretches of equal length; a row holds a word's ascending positions in one of them.
    """
    found = lines.select("file_path", "line_no", "line_id", words(F.col("line")).alias("words")).filter(F.size("words") > 0)
    order = [F.col(c).asc() for c in ("file_path", "line_no", "line_id")]
    placed = running_totals(found, order, {"last": F.size("words").cast("bigint")})
    placed = placed.withColumn("before", F.col("last") - F.size("words"))
    files = placed.groupBy("file_path").agg(F.min("before").alias("earlier_files"))
    within = placed.join(broadcast_if_bounded(files), "file_path").withColumn("before", F.col("before") - F.col("earlier_files"))
    each = within.select("file_path", "before", F.posexplode("words").alias("at", "word"))
    each = each.select("word", "file_path", (F.col("before") + F.col("at") + 1).alias("position"))
    number = F.floor((F.col("position") - 1) / stretch).cast("int")
    return each.groupBy("word", "file_path", number.alias("stretch")).agg(F.sort_array(F.collect_list("position")).alias("positions"))


def whole_positions(postings: DataFrame) -> DataFrame:
    """word, file_path, tf, positions: one row for each word and file, its stretches joined."""
    parts = F.sort_array(F.collect_list(F.struct("stretch", "positions")))
    joined = postings.groupBy("word", "file_path").agg(F.flatten(F.transform(parts, lambda p: p["positions"])).alias("positions"))
    return joined.select("word", "file_path", F.size("positions").cast("bigint").alias("tf"), "positions")


def find_phrase(postings: DataFrame, phrase: Sequence[str]) -> DataFrame:
    """file_path, start: every place where the words of ``phrase`` follow each other, across lines too.

    Only the rows of these words are read.  An empty phrase stands nowhere.
    """
    places: dict[str, list[int]] = {}
    for i, word in enumerate(phrase):
        places.setdefault(word, []).append(i)
    spark = postings.sparkSession
    wanted = spark.createDataFrame([(w, i) for w, at in places.items() for i in at], "word string, place int")
    rows = postings.filter(F.col("word").isin(list(places))).join(F.broadcast(wanted), "word")
    starts = rows.select("file_path", "place", F.explode("positions").alias("position")).select("file_path", (F.col("position") - F.col("place")).alias("start"))
    return starts.groupBy("file_path", "start").count().filter(F.col("count") == len(phrase)).select("file_path", "start")
