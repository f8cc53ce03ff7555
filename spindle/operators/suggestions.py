"""Likely misspellings: for each word the most frequent one that is a single edit away.

Words that one edit joins share a pattern: the word with a character replaced by a gap,
with two neighbours in either order, or with a character left out.  Grouped by pattern, a
word needs to see only the first of its group, so no pairs are listed, and no group has
more members than one character has choices, times the word's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer patterns are grouped by their MD5 digest.
_PLAIN_CHARS = 40


def _patterns(word: Column) -> Column:
    """``side`` 0 for patterns whose words are all one edit apart and for the word itself, which
    is one edit from those of ``side`` 1, the words that become it when a character is left out."""
    size = F.length(word)
    before = lambda i: F.substring(word, F.lit(1), i - 1)
    after = lambda i: F.substring(word, i + 1, size)
    entry = lambda side, kind, i, text: F.struct(
        F.lit(side).alias("side"), F.concat(F.lit(kind), i.cast("string"), F.lit(":"), F.when(size > _PLAIN_CHARS, F.md5(text.cast("binary"))).otherwise(text)).alias("pattern")
    )
    every = F.sequence(F.lit(1), size)
    # Where equal characters stand side by side, leaving out either gives the same word.
    ends_run = F.filter(every, lambda i: F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1)))
    pairs = F.filter(ends_run, lambda i: i < size)
    both = lambda i: F.array_join(F.array_sort(F.array(F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.lit(1)))), "")
    left_out = lambda text, side: F.struct(F.lit(side).alias("side"), F.concat(F.lit("-:"), F.when(F.length(text) > _PLAIN_CHARS, F.md5(text.cast("binary"))).otherwise(text)).alias("pattern"))
    return F.concat(
        F.transform(every, lambda i: entry(0, "r", i, F.concat(before(i), after(i)))),
        F.transform(pairs, lambda i: entry(0, "s", i, F.concat(before(i), both(i), after(i + 1)))),
        F.transform(ends_run, lambda i: left_out(F.concat(before(i), after(i)), 1)),
        F.array(left_out(word, 0)),
    )


def suggest_spellings(counts: DataFrame, ratio: int = 10, min_chars: int = 4) -> DataFrame:
    """word, cnt, suggestion, suggestion_cnt from a table of distinct words with counts.

    A word of at least ``min_chars`` characters gets its most frequent neighbour, ties by
    byte order, if that occurs at least ``ratio`` times as often.  Neighbours are one
    insertion, deletion, replacement or swap of adjacent characters apart.
    """
    listed = counts.select("word", "cnt", F.inline(_patterns(F.col("word"))))
    member = F.struct("side", (-F.col("cnt")).alias("rank"), "word")
    groups = listed.groupBy("pattern").agg(F.sort_array(F.collect_list(member)).alias("members"))
    groups = groups.filter((F.size("members") > 1) & (F.col("members")[0]["side"] == 0))
    seen = groups.select(F.posexplode("members").alias("at", "own"), F.col("members")[0].alias("first"), F.col("members")[1].alias("second"))
    other = F.when(F.col("at") == 0, F.col("second")).otherwise(F.col("first"))
    near = seen.select(F.col("own.word").alias("word"), (-F.col("own.rank")).alias("cnt"), F.struct(other["rank"].alias("rank"), other["word"].alias("word")).alias("other"))
    near = near.filter((F.length("word") >= min_chars) & (-F.col("other.rank") >= ratio * F.col("cnt")))
    best = near.groupBy("word", "cnt").agg(F.min("other").alias("other"))
    return best.select("word", "cnt", F.col("other.word").alias("suggestion"), (-F.col("other.rank")).alias("suggestion_cnt"))
