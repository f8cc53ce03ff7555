"""Queries over the text corpus: lines, tokens, counts, the index and their reports.

Every query starts from the corpus of ``spindle.sources.corpus``: each line once,
hidden files skipped, only the latest version of every file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.functions.text import base_name, utc_day, words
from spindle.operators import document_clusters as clusters
from spindle.operators import ordering, positions, similarity, sketches, suggestions, text
from spindle.plans.params import ingestion_point
from spindle.session import cut_lineage, work_path
from spindle.sources.corpus import corpus_as_of, current_corpus, doc_corpus, document_count
from spindle.sources.pages import read_pages, write_pages
from spindle.sources.tables import read_table


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return current_corpus(read_table(spark, folder, "doc_lines"))


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return doc_corpus(_corpus(spark, folder))


def _tf(spark: SparkSession, folder: str) -> DataFrame:
    return text.term_frequencies(_docs(spark, folder), "doc", "line")


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, line_no, line, written_at: the current visible lines of every file."""
    return _corpus(spark, folder).select("file_path", "line_no", "line", "written_at")


def base_name_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """doc, file_path, line_no, line: corpus lines tagged with their document name."""
    return _docs(spark, folder).select("doc", "file_path", "line_no", "line")


def token_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, line_no, pos, word: one row per word occurrence."""
    return text.tokenize(_corpus(spark, folder), "line", keep=["file_path", "line_no"], position="pos")


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """word, cnt over the whole corpus."""
    return text.word_count(_corpus(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """word, doc, tf: the long form of the index, which scales to very common words."""
    return _tf(spark, folder)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """word, postings: the index as one row per word, postings sorted by document."""
    return text.inverted_index(_tf(spark, folder))


def inverted_index_full_path(spark: SparkSession, folder: str) -> DataFrame:
    """word, file_path, tf: documents named by full path, so equal base names stay apart."""
    return text.term_frequencies(_corpus(spark, folder), "file_path", "line")


def inverted_index_text(spark: SparkSession, folder: str) -> DataFrame:
    """word, postings_text in the published form ``(a.txt,2),(b.txt,1),``."""
    return text.render_index(text.inverted_index(_tf(spark, folder)))


def sorted_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """position, word, cnt: word counts numbered in ascending byte order of word."""
    counts = word_counts(spark, folder)
    numbered = ordering.running_totals(counts, [F.col("word").asc()], {"position": F.lit(1).cast("bigint")})
    return numbered.select("position", "word", "cnt")


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """word, df, cnt."""
    return text.document_frequency(_tf(spark, folder))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """word, doc, tf, df, tfidf with natural-log inverse document frequency."""
    lines = read_table(spark, folder, "doc_lines")
    return text.tf_idf(text.term_frequencies(doc_corpus(current_corpus(lines))), document_count(lines))


def word_counts_by_directory(spark: SparkSession, folder: str) -> DataFrame:
    """directory, word, cnt."""
    tokens = text.tokenize(_corpus(spark, folder), "line", keep=["file_path"])
    return text.counts_by_directory(tokens)


def word_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """word, first_written, first_file, files: where each word first appeared."""
    tokens = text.tokenize(_corpus(spark, folder), "line", keep=["file_path", "written_at"])
    per_file = tokens.groupBy("word", "file_path").agg(F.min("written_at").alias("written_at"))
    first = per_file.groupBy("word").agg(
        F.min(F.struct("written_at", "file_path")).alias("first"),
        F.count(F.lit(1)).alias("files"),
    )
    return first.select(
        "word",
        F.col("first.written_at").alias("first_written"),
        F.col("first.file_path").alias("first_file"),
        "files",
    )


def new_words_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """day, new_words, vocabulary: words first seen on each UTC day, and the running total."""
    first = word_first_seen(spark, folder)
    per_day = first.groupBy(utc_day(F.col("first_written")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_words")
    )
    # One row per calendar day: the running total is a window over a bounded table.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "new_words", F.sum("new_words").over(running).alias("vocabulary"))


def word_count_as_of(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """word, cnt of the corpus as it stood at ``as_of`` (default: midway through ingestion)."""
    lines = read_table(spark, folder, "doc_lines")
    at = as_of if as_of is not None else ingestion_point(lines, 0.5)
    return text.word_count(corpus_as_of(lines, at))


def top_words_per_document(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """doc, rank, word, tf: the ``k`` most frequent words of every document."""
    tf = _tf(spark, folder)
    top = text.top_k_per_group(tf, ["doc"], [F.col("tf").desc(), F.col("word").asc()], k, salt=F.col("word"))
    return top.select("doc", "rank", "word", "tf")


def top_words_global(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """rank, word, cnt: the ``k`` most frequent words."""
    return text.top_words(word_counts(spark, folder), k)


def word_rank_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """position, word, cnt, cum_share: the frequency curve of the vocabulary."""
    # Counts feed both the total and the ranking: materialize them once.
    counts = cut_lineage(word_counts(spark, folder))
    ranked = ordering.running_totals(
        counts,
        [F.col("cnt").desc(), F.col("word").asc()],
        {"position": F.lit(1).cast("bigint"), "_cum": F.col("cnt")},
    )
    total = _total(counts)
    return ranked.select("position", "word", "cnt", (F.col("_cum") / F.lit(total)).alias("cum_share"))


def _total(counts: DataFrame) -> float:
    value = counts.agg(F.sum("cnt")).collect()[0][0]
    return float(value or 1)


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """length, distinct_words, occurrences."""
    return text.word_length_histogram(word_counts(spark, folder))


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """first, second, cnt: adjacent word pairs within lines."""
    return text.bigrams(_corpus(spark, folder))


def line_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """word_a, word_b, lines: lines holding both words."""
    return text.line_cooccurrence(_corpus(spark, folder))


def _frequent_terms(tf: DataFrame, n: int) -> list[str]:
    top = (
        tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
        .orderBy(F.col("df").desc(), F.col("word").asc())
        .limit(n)
        .collect()
    )
    return [r.word for r in top]


def docs_with_all_terms(spark: SparkSession, folder: str, terms: Sequence[str] | None = None) -> DataFrame:
    """doc, hits: documents holding every term (default: the two words in most documents)."""
    tf = _tf(spark, folder)
    if terms is None:
        tf = cut_lineage(tf)
        terms = _frequent_terms(tf, 2)
    return text.docs_with_all_terms(tf, terms)


def ranked_term_search(spark: SparkSession, folder: str, terms: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    """rank, doc, score: the best ``k`` documents by summed tf-idf of the terms
    (default: the three words in most documents)."""
    lines = read_table(spark, folder, "doc_lines")
    tf = text.term_frequencies(doc_corpus(current_corpus(lines)))
    if terms is None:
        tf = cut_lineage(tf)
        terms = _frequent_terms(tf, 3)
    return text.ranked_search(tf, terms, document_count(lines), k)


def per_file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, lines, blank_lines, words, max_chars."""
    corpus = _corpus(spark, folder)
    return corpus.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").rlike(r"\A\s*\z")).alias("blank_lines"),
        F.sum(F.size(words(F.col("line")))).cast("bigint").alias("words"),
        F.max(F.length("line")).cast("int").alias("max_chars"),
    )


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """text, files, occurrences: trimmed line texts found in at least two files."""
    corpus = _corpus(spark, folder)
    texts = corpus.select(
        "file_path", F.regexp_replace("line", r"\A[ \t\r]+|[ \t\r]+\z", "").alias("text")
    ).filter(F.col("text") != "")
    per_file = texts.groupBy("text", "file_path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("text")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("occurrences"))
        .filter(F.col("files") >= 2)
    )


def base_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """base_name, paths, lines: document names that merge files from several directories."""
    corpus = _corpus(spark, folder)
    per_path = corpus.groupBy(base_name(F.col("file_path")).alias("base_name"), "file_path").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_path.groupBy("base_name")
        .agg(F.count(F.lit(1)).alias("paths"), F.sum("n").alias("lines"))
        .filter(F.col("paths") >= 2)
    )


def non_ascii_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, lines, chars: text outside ASCII, which never forms words."""
    corpus = _corpus(spark, folder)
    outside = F.length(F.regexp_replace("line", r"[\x00-\x7F]+", ""))
    return (
        corpus.select("file_path", outside.alias("n"))
        .filter(F.col("n") > 0)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("n").cast("bigint").alias("chars"))
    )


def approx_heavy_words(spark: SparkSession, folder: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """word, est_cnt: words with at least ``support`` of all occurrences, from a
    mergeable frequent-items sketch."""
    return sketches.heavy_hitters(text.tokenize(_corpus(spark, folder)), support, error)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """distinct_words: a HyperLogLog++ estimate of the vocabulary size."""
    return sketches.distinct_count(text.tokenize(_corpus(spark, folder)))


def approx_distinct_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, distinct_words: a HyperLogLog++ estimate of each file's vocabulary."""
    return sketches.distinct_count_by(text.tokenize(_corpus(spark, folder), keep=["file_path"]), "file_path")


def document_cosine_similarity(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """doc_a, doc_b, cosine for document pairs whose tf vectors have cosine >= threshold."""
    return similarity.cosine_pairs(_tf(spark, folder), threshold)


def near_duplicate_files(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """doc_a, doc_b, est_jaccard for documents whose word sets overlap highly (exact, from shared
    rare words)."""
    return similarity.near_duplicates(_tf(spark, folder).select("doc", "word"), threshold)


def postings_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """df, words: how many words have postings lists of each length, for sizing the index."""
    dfs = text.document_frequency(_tf(spark, folder))
    return dfs.groupBy("df").agg(F.count(F.lit(1)).alias("words"))


def collocations(spark: SparkSession, folder: str, threshold: float = text.SIGNIFICANT) -> DataFrame:
    """first, second, cnt, score: the fixed expressions of the corpus, pairs that stand side by
    side significantly more often than chance has it, by log-likelihood ratio."""
    return text.collocations(text.bigrams(_corpus(spark, folder)), threshold)


def trending_words(spark: SparkSession, folder: str, threshold: float = text.SIGNIFICANT) -> DataFrame:
    """week, word, cnt, cnt_before, score: for each week of writing (by its Monday, UTC), the words
    used significantly more often than in all weeks before."""
    tokens = text.tokenize(_corpus(spark, folder), "line", keep=["written_at"])
    week = F.date_trunc("week", utc_day(F.col("written_at"))).cast("date")
    counts = tokens.groupBy(week.alias("period"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    return text.trending_words(counts, threshold).withColumnRenamed("period", "week")


def inverted_index_postings_page(
    spark: SparkSession, folder: str, table: str | None = None, size: int = text.PAGE_SIZE
) -> DataFrame:
    """word, page, postings: the index in pages of ``size`` documents, as written to ``table``.

    ``spindle.sources.pages.read_page`` returns any one of them.
    """
    target = table or work_path(spark, "postings-pages")
    write_pages(text.postings_pages(_tf(spark, folder), size), target)
    return read_pages(spark, target)


def document_clusters(spark: SparkSession, folder: str, k: int = 2, root: str | None = None) -> DataFrame:
    """doc, cluster_id: documents grouped by vocabulary with k-means, from the ``k`` longest ones.

    Each pass's centroids are saved below ``root``.
    """
    # Parquet stores the repeated words and names once, unlike a checkpoint.
    path = work_path(spark, "document-words")
    _tf(spark, folder).write.parquet(path)
    tf = spark.read.parquet(path)
    return clusters.cluster_documents(tf, clusters.largest_documents(tf, k), root or work_path(spark, "document-clusters"))


def positional_index(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """word, file_path, tf, positions: where in its file each word stands, as written to ``table``.

    ``spindle.operators.positions.find_phrase`` searches the written table for phrases.
    """
    target = table or work_path(spark, "positional-index")
    found = positions.positional_postings(_corpus(spark, folder))
    # Sorted by word, so that a search skips the files and row groups of all others.
    found.repartitionByRange("word", "file_path", "stretch").sortWithinPartitions("word", "file_path", "stretch").write.parquet(target)
    return positions.whole_positions(spark.read.parquet(target))


def spelling_suggestions(spark: SparkSession, folder: str, ratio: int = 10) -> DataFrame:
    """word, cnt, suggestion, suggestion_cnt: likely misspellings, each with the far more common
    word that is one edit away.  Words are compared in lower case; those with digits are left out."""
    words_found = text.word_count(_corpus(spark, folder)).filter(~F.col("word").rlike("[0-9]"))
    counts = words_found.groupBy(F.lower("word").alias("word")).agg(F.sum("cnt").alias("cnt"))
    return suggestions.suggest_spellings(counts, ratio)
