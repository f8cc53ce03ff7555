"""K-means over documents as vectors of word weights.

A vector has one coordinate per word of the corpus, nearly all of them zero.  The distance of
a document from a centroid follows from their dot product and the centroid's length, and only
words that both hold add to a dot product.

Documents are numbered, and every word is kept with the numbers of its documents and its
counts there, in pages.  So no pass exchanges words or names per occurrence: it exchanges
pages at most, besides a row for each word and for each document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spindle.operators.clustering import DEFAULT_MAX_ITER, DEFAULT_TOL
from spindle.operators.ordering import running_totals
from spindle.session import broadcast_if_bounded, cut_lineage, work_path

# Distances this close are ties, which go to the lowest cluster id.
TIE = 1e-9
# Squared distances come from sums near 1, which are exact to about this much.
_ROUNDING = 1e-14
# Documents whose counts of one word share a row at most.
_PAGE = 1 << 16


def numbered_documents(tf: DataFrame, doc: str = "doc") -> DataFrame:
    """``doc``, number, length: the documents numbered by name, with the lengths of their count vectors."""
    lengths = tf.groupBy(doc).agg(F.sqrt(F.sum(F.col("tf").cast("double") * F.col("tf"))).alias("length"))
    numbered = running_totals(lengths.filter(F.col(doc).isNotNull()), [F.col(doc).asc()], {"number": F.lit(1)})
    return cut_lineage(numbered.select(doc, "number", "length"))


def word_pages(tf: DataFrame, documents: DataFrame, doc: str = "doc") -> DataFrame:
    """word, number, tf: each word with the numbers of its documents and its count in each, in pages."""
    path = work_path(tf.sparkSession, "word-pages")
    numbers = documents.select(doc, F.col("number").cast("int").alias("number"))
    entries = tf.join(broadcast_if_bounded(numbers), doc).select("word", "number", "tf")
    pages = entries.groupBy("word", F.floor(F.col("number") / _PAGE).alias("page")).agg(
        F.sort_array(F.collect_list(F.struct("number", "tf"))).alias("_entries")
    )
    pages.select("word", F.col("_entries.number").alias("number"), F.col("_entries.tf").alias("tf")).write.parquet(path)
    return tf.sparkSession.read.parquet(path)


def largest_documents(tf: DataFrame, k: int, doc: str = "doc") -> list[str]:
    """The ``k`` documents with the most word occurrences, ties to the lesser name."""
    sizes = tf.groupBy(doc).agg(F.sum("tf").alias("n"))
    return [r[0] for r in sizes.orderBy(F.col("n").desc(), F.col(doc).asc()).limit(k).collect()]


def _nearest(dots: dict[int, Column], norms: dict[int, float]) -> Column:
    """cluster_id of the nearest centroid from the dot products with all of them."""
    gaps = {i: F.greatest(F.lit(1.0 + norm) - 2 * dots[i], F.lit(0.0)) for i, norm in sorted(norms.items())}
    least = F.sqrt(F.array_min(F.array(*gaps.values())))
    return F.coalesce(*[F.when(gap <= (least + TIE) * (least + TIE) + _ROUNDING, i) for i, gap in gaps.items()])


def _entries(pages: DataFrame, *keep: str) -> DataFrame:
    """``*keep``, number, tf: one row for each document of a page."""
    return pages.select(*keep, F.inline(F.arrays_zip("number", "tf")))


def _labels(pages: DataFrame, documents: DataFrame, centres: DataFrame, norms: dict[int, float]) -> DataFrame:
    """``documents`` with the cluster_id of the nearest centroid, and the one before as ``was``."""
    shared = _entries(pages.join(broadcast_if_bounded(centres), "word"), "weights")
    sums = F.array(*[F.sum(F.col("tf") * F.col("weights")[i]) for i in range(max(norms) + 1)])
    dots = shared.groupBy("number").agg(sums.alias("dots"))
    # Documents that share no word with any centroid have no sums.
    cosines = {i: F.coalesce(F.col("dots")[i] / F.col("length"), F.lit(0.0)) for i in norms}
    placed = documents.drop("was").withColumnRenamed("cluster_id", "was").join(dots, "number", "left")
    return cut_lineage(placed.withColumn("cluster_id", _nearest(cosines, norms)).drop("dots"))


def _mean(cluster: str, sizes: dict[int, int], k: int) -> Column:
    """A word's mean weight in each cluster of the column ``cluster``, null for those without members."""
    weight = F.col("tf") / F.col("length")
    total = lambda i: F.sum(F.when(F.col(cluster) == i, weight).otherwise(0.0))
    return F.array(*[total(i) / sizes[i] if i in sizes else F.lit(None).cast("double") for i in range(k)])


def cluster_documents(
    tf: DataFrame,
    seeds: Sequence[str],
    root: str,
    doc: str = "doc",
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> DataFrame:
    """``doc``, cluster_id: each document with its nearest centroid after the last pass.

    ``tf`` holds word, ``doc``, tf; the vectors of the ``seeds``, documents in id order, are
    the first centroids.  Every pass replaces ``root/<pass>`` with its centroids, as word
    and weights, one for each seed.  Passes end as in ``clustering.kmeans``.
    """
    spark = tf.sparkSession
    k = len(seeds)
    if not k:
        return spark.createDataFrame([], f"{doc} string, cluster_id int")
    documents = numbered_documents(tf, doc)
    pages = word_pages(tf, documents, doc)
    # To begin with, each seed is the only member of its cluster.
    seed = F.coalesce(*[F.when(F.col(doc) == name, i) for i, name in enumerate(seeds)])
    labels, sizes, norms = documents.withColumn("cluster_id", seed), dict.fromkeys(range(k), 1), dict.fromkeys(range(k), 1.0)
    first = _entries(pages, "word").join(F.broadcast(labels.filter(F.col("cluster_id").isNotNull())), "number")
    centres = cut_lineage(first.groupBy("word").agg(_mean("cluster_id", sizes, k).alias("weights")))
    for iteration in range(max_iter):
        labels, before = _labels(pages, labels, centres, norms), sizes
        sizes = {r["cluster_id"]: r["count"] for r in labels.groupBy("cluster_id").count().collect()}
        members = _entries(pages, "word").join(broadcast_if_bounded(labels.select("number", "length", "cluster_id", "was")), "number")
        # The centroids before are summed up again beside the new ones, which saves joining both by word.
        moved = members.groupBy("word").agg(_mean("cluster_id", sizes, k).alias("weights"), _mean("was", before, k).alias("old"))
        path, seen = f"{root.rstrip('/')}/{iteration}", Observation()
        new, old = (lambda i: F.col("weights")[i]), (lambda i: F.col("old")[i])
        moved.observe(
            seen,
            *[F.max(F.abs(new(i) - old(i))).alias(f"shift{i}") for i in sizes],
            *[F.sum(new(i) * new(i)).alias(f"norm{i}") for i in sizes],
        ).select("word", "weights").write.mode("overwrite").parquet(path)
        centres, norms = spark.read.parquet(path), {i: seen.get[f"norm{i}"] for i in sizes}
        if sum(seen.get[f"shift{i}"] <= tol for i in sizes) == k:
            break
    return _labels(pages, labels, centres, norms).select(doc, "cluster_id")
