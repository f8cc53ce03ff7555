"""Text operators: tokens, word counts, term frequencies, the inverted index and
the statistics built on them.

All counting is a ``groupBy`` with map-side partial aggregation, so a very
common word or a very large file is combined inside each task before the
shuffle.  Top-k per group is done in two stages over hash-salted sub-groups, so a
document with a huge vocabulary never sorts in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.text import directory, words
from spindle.operators.ordering import position_within
from spindle.session import broadcast_if_bounded, cut_lineage, shuffle_partitions

# Sub-groups per group for the first stage of a skew-safe top-k.
TOP_K_SALT = 16
# A log-likelihood ratio that chance alone reaches once in a thousand times.
SIGNIFICANT = 10.83
# Pairs of words counted in one task, on average.
CLASS_PAIRS = 1_000_000
# Documents on one page of postings.
PAGE_SIZE = 20


def tokenize(df: DataFrame, text: str = "line", keep: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """One row per word occurrence: ``*keep``, optionally its 1-based ``position`` in the text, ``word``."""
    keep_cols = [F.col(c) for c in keep]
    if position is None:
        return df.select(*keep_cols, F.explode(words(F.col(text))).alias("word"))
    return df.select(*keep_cols, F.posexplode(words(F.col(text))).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(position), "word"
    )


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """word, cnt: occurrences of each word over the whole input."""
    return tokenize(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def term_frequencies(df: DataFrame, doc: str = "doc", text: str = "line") -> DataFrame:
    """word, doc, tf: occurrences of each word in each document, as a long table."""
    return (
        tokenize(df, text, keep=[doc])
        .groupBy("word", doc)
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def inverted_index(tf: DataFrame, doc: str = "doc") -> DataFrame:
    """word, postings: one row per word with ``{doc, tf}`` for each document, by ascending doc.

    One row holds every document of its word; for the most common words at very
    large scale, consume the long ``term_frequencies`` table instead.
    """
    return tf.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct(F.col(doc).alias("doc"), F.col("tf").alias("tf")))).alias(
            "postings"
        )
    )


def postings_pages(tf: DataFrame, size: int = PAGE_SIZE, doc: str = "doc") -> DataFrame:
    """word, page, postings: each word's postings by ascending document, cut into pages of ``size``.

    Pages count from 1, and only a word's last one may be shorter.  Documents are numbered
    within their word across many tasks, so a very common word never gathers in one.
    """
    numbered = position_within(tf, "word", doc)
    return numbered.groupBy("word", (F.floor((F.col("position") - 1) / size) + 1).cast("int").alias("page")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(doc).alias("doc"), F.col("tf").alias("tf")))).alias("postings")
    )


def render_postings(postings: Column) -> Column:
    """The published postings text, ``(a.txt,2),(b.txt,1),``, each entry followed by a comma."""
    return F.array_join(
        F.transform(postings, lambda p: F.format_string("(%s,%d),", p["doc"], p["tf"])), ""
    )


def render_index(index: DataFrame) -> DataFrame:
    """word, postings_text from an inverted index."""
    return index.select("word", render_postings(F.col("postings")).alias("postings_text"))


def document_frequency(tf: DataFrame, doc: str = "doc") -> DataFrame:
    """word, df, cnt: documents holding each word and its occurrences overall."""
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cnt"))


def tf_idf(tf: DataFrame, documents: int, doc: str = "doc") -> DataFrame:
    """word, doc, tf, df, tfidf = tf * ln(documents / df).

    The term frequencies feed both the per-word document counts and the join, so
    they are materialized once.
    """
    tf = cut_lineage(tf)
    df_table = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(broadcast_if_bounded(df_table), "word").select(
        "word",
        doc,
        "tf",
        "df",
        (F.col("tf") * F.log(F.lit(float(documents)) / F.col("df"))).alias("tfidf"),
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: Column,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, numbered 1..k.

    Stage one keeps the top ``k`` of each (group, salt bucket); stage two ranks the
    survivors, at most ``k`` per bucket.  A global top-k row is always in its
    bucket's top-k, so the result is exact while a hot group is split over tasks.
    """
    bucket = F.pmod(F.xxhash64(salt), F.lit(TOP_K_SALT))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = staged.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k)
    second = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn(rank, F.row_number().over(second).cast("int"))
        .filter(F.col(rank) <= k)
        .drop("_bucket", "_r")
    )


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """rank, word, cnt: the ``k`` most frequent words, ties by ascending word."""
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "cnt")


def word_length_histogram(counts: DataFrame) -> DataFrame:
    """length, distinct_words, occurrences over the word counts."""
    return counts.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("distinct_words"), F.sum("cnt").alias("occurrences")
    )


def bigrams(df: DataFrame, text: str = "line") -> DataFrame:
    """first, second, cnt: adjacent word pairs within each line."""
    seq = df.select(words(F.col(text)).alias("w")).filter(F.size("w") >= 2)
    pairs = seq.select(F.posexplode("w").alias("i", "first"), "w").select(
        "first", F.get(F.col("w"), F.col("i") + 1).alias("second")
    )
    return (
        pairs.filter(F.col("second").isNotNull())
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def log_likelihood_ratio(both: Column, row: Column, column: Column, total: Column) -> Column:
    """How surely two events are linked: 2 * sum of O * ln(O / E) over the four cells of their table.

    ``both`` counts the events together, ``row`` and ``column`` each one with or without
    the other, and ``total`` everything.  An empty cell adds nothing.
    """
    cells = [
        (both, row, column),
        (row - both, row, total - column),
        (column - both, total - row, column),
        (total - row - column + both, total - row, total - column),
    ]
    terms = [
        F.when(seen > 0, seen * (F.log(seen.cast("double")) + F.log(total.cast("double")) - F.log(a.cast("double")) - F.log(b.cast("double")))).otherwise(0.0)
        for seen, a, b in cells
    ]
    return F.lit(2.0) * (terms[0] + terms[1] + terms[2] + terms[3])


def collocations(pairs: DataFrame, threshold: float = SIGNIFICANT) -> DataFrame:
    """first, second, cnt, score: word pairs that stand side by side more often than chance has it.

    ``pairs`` holds first, second, cnt, one row per ordered pair.  Both marginals come
    from it, so it is materialized once.
    """
    pairs = cut_lineage(pairs)
    total = pairs.agg(F.sum("cnt")).collect()[0][0] or 0
    firsts = pairs.groupBy("first").agg(F.sum("cnt").alias("_row"))
    seconds = pairs.groupBy("second").agg(F.sum("cnt").alias("_column"))
    table = pairs.join(broadcast_if_bounded(firsts), "first").join(broadcast_if_bounded(seconds), "second")
    n = F.lit(total).cast("bigint")
    # Shares are compared as doubles, because the product of two counts may pass 64 bits.
    frequent = F.col("cnt") * F.lit(float(total)) > F.col("_row").cast("double") * F.col("_column")
    scored = table.filter(frequent).withColumn("score", log_likelihood_ratio(F.col("cnt"), F.col("_row"), F.col("_column"), n))
    return scored.filter(F.col("score") >= threshold).select("first", "second", "cnt", "score")


def trending_words(counts: DataFrame, threshold: float = SIGNIFICANT) -> DataFrame:
    """period, word, cnt, cnt_before, score: words used more often in a period than in all before it.

    ``counts`` holds period, word, cnt.  A word has at most one row per period, so running
    totals over periods are small windows.
    """
    counts = cut_lineage(counts)
    before = lambda *keys: Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    # One row per period.
    totals = counts.groupBy("period").agg(F.sum("cnt").alias("_now"))
    totals = totals.withColumn("_total", F.col("_now") + F.coalesce(F.sum("_now").over(before()), F.lit(0)))
    table = counts.withColumn("cnt_before", F.coalesce(F.sum("cnt").over(before("word")), F.lit(0))).join(F.broadcast(totals), "period")
    word = F.col("cnt") + F.col("cnt_before")
    frequent = F.col("cnt") * F.col("_total").cast("double") > word.cast("double") * F.col("_now")
    scored = table.filter(frequent).withColumn("score", log_likelihood_ratio(F.col("cnt"), word, F.col("_now"), F.col("_total")))
    return scored.filter(F.col("score") >= threshold).select("period", "word", "cnt", "cnt_before", "score")


def line_cooccurrence(df: DataFrame, text: str = "line") -> DataFrame:
    """word_a, word_b, lines: lines holding both words, for every pair with word_a < word_b.

    Lines are exchanged, not pairs, which are far more: words are dealt to classes, each with
    its own partition, and a line goes once to every class that holds one of its words.
    There its pairs that start with such a word are formed and counted at once.
    """
    lines = df.select(F.array_sort(F.array_distinct(words(F.col(text)))).alias("w")).filter(F.size("w") >= 2)
    pairs = lines.agg(F.sum(F.size("w").cast("bigint") * (F.size("w") - 1) / 2)).collect()[0][0] or 0
    # A small corpus is cut finer, so that its pairs are spread over all tasks.
    n = max(math.ceil(pairs / CLASS_PAIRS), min(shuffle_partitions(df.sparkSession), math.ceil(pairs / 50_000)), 1)
    classes = F.transform("w", lambda word: F.pmod(F.xxhash64(word), F.lit(n)).cast("int"))
    dealt = lines.select("w", classes.alias("classes")).select("w", "classes", F.explode(F.array_distinct("classes")).alias("class"))
    # Places of the words of the class; the last word of a line starts no pair.
    firsts = F.filter(F.sequence(F.lit(1), F.size("w") - 1), lambda i: F.get("classes", i - 1) == F.col("class"))
    placed = dealt.select("class", "w", firsts.alias("firsts")).filter(F.size("firsts") > 0)
    skipped = F.get("firsts", F.lit(0)) - 1
    sent = placed.select(
        "class", F.slice("w", skipped + 1, F.size("w") - skipped).alias("w"), F.transform("firsts", lambda i: i - skipped).alias("firsts")
    ).repartition(n, "class")
    started = sent.select("class", "w", F.explode("firsts").alias("i"))
    formed = started.select("class", F.get("w", F.col("i") - 1).alias("word_a"), F.explode(F.slice("w", F.col("i") + 1, F.size("w") - F.col("i"))).alias("word_b"))
    return formed.groupBy("class", "word_a", "word_b").agg(F.count(F.lit(1)).alias("lines")).drop("class")


def counts_by_directory(tokens: DataFrame) -> DataFrame:
    """directory, word, cnt from token rows carrying ``file_path``."""
    return (
        tokens.groupBy(directory(F.col("file_path")).alias("directory"), "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def docs_with_all_terms(tf: DataFrame, terms: Iterable[str], doc: str = "doc") -> DataFrame:
    """doc, hits: documents holding every distinct term, with the terms' summed tf.

    Reads the term-frequency table (word, ``doc``, tf) as an index: only the rows of
    the query terms are touched.
    """
    wanted = sorted(set(terms))
    if not wanted:
        return tf.sparkSession.createDataFrame([], f"{doc} string, hits bigint")
    return (
        tf.filter(F.col("word").isin(wanted))
        .groupBy(doc)
        .agg(F.count(F.lit(1)).alias("terms"), F.sum("tf").alias("hits"))
        .filter(F.col("terms") == len(wanted))
        .select(doc, "hits")
    )


def ranked_search(tf: DataFrame, terms: Iterable[str], documents: int, k: int = 10, doc: str = "doc") -> DataFrame:
    """rank, doc, score: the ``k`` documents with the highest summed tf-idf of the terms."""
    wanted = sorted(set(terms))
    if not wanted:
        return tf.sparkSession.createDataFrame([], f"rank int, {doc} string, score double")
    weighted = tf_idf(tf.filter(F.col("word").isin(wanted)), documents, doc)
    scores = weighted.groupBy(doc).agg(F.sum("tfidf").alias("score"))
    top = scores.orderBy(F.col("score").desc(), F.col(doc).asc()).limit(k)
    order = Window.orderBy(F.col("score").desc(), F.col(doc).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), doc, "score")
