"""The four jobs over text files: text files in, text files out.

* word count: text files -> ``word<TAB>count`` lines in word order;
* inverted index: text files -> ``word<TAB>(file,count),...`` lines in word order;
* numbered sort: one integer per line -> ``position<TAB>value`` lines in position order;
* k-means: ``x,y`` point files and a seed file -> one folder of ``x,y,`` lines per pass.

Outputs of the first three must not exist yet; k-means replaces only the pass
folders it writes.  Any malformed integer or point line fails the job, unless k-means
is told where to put malformed points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spindle.functions.parsing import point_reason
from spindle.operators import clustering, ordering, text
from spindle.operators.parse import parse_integers, parse_points
from spindle.sources.textfiles import read_corpus, read_lines, read_seed_centroids, write_centroids, write_kv_text


def word_count_files(spark: SparkSession, inputs: str | Sequence[str], output: str) -> None:
    write_kv_text(text.word_count(read_lines(spark, inputs), "line"), output, "word", "cnt")


def inverted_index_files(spark: SparkSession, inputs: str | Sequence[str], output: str, full_path: bool = False) -> None:
    corpus = read_corpus(spark, inputs, full_path)
    index = text.render_index(text.inverted_index(text.term_frequencies(corpus, "doc", "text")))
    write_kv_text(index, output, "word", "postings_text")


def numbered_sort_files(spark: SparkSession, inputs: str | Sequence[str], output: str) -> None:
    values = parse_integers(read_lines(spark, inputs))
    numbered = ordering.global_position(values, ordered=True)
    numbered.select(F.concat_ws("\t", F.col("position").cast("string"), F.col("value").cast("string"))).write.mode(
        "errorifexists"
    ).text(output)


def kmeans_files(
    spark: SparkSession,
    points: str | Sequence[str],
    seeds: str,
    output: str,
    max_iter: int = clustering.DEFAULT_MAX_ITER,
    tol: float = clustering.DEFAULT_TOL,
    dims: int = 2,
    rejects: str | None = None,
) -> clustering.KMeansRun:
    """Runs k-means from the seed file and writes ``output/<iteration>`` as soon as each pass is done.

    With ``rejects``, malformed point lines are written there, as text, and left out.
    """
    lines = read_lines(spark, points)
    if rejects is not None:
        bad = point_reason(F.col("line"), dims).isNotNull()
        lines.filter(bad).write.mode("errorifexists").text(rejects)
        lines = lines.filter(~bad)
    pts = parse_points(lines, dims=dims)
    start = {r.cluster_id: list(r.centroid) for r in read_seed_centroids(spark, seeds, dims).collect()}
    if not start:
        raise ValueError(f"seed file {seeds} holds no centroids")
    save = lambda p: write_centroids(clustering.model_frame(spark, p.centroids), output, p.iteration)
    return clustering.kmeans(pts, start, max_iter=max_iter, tol=tol, on_pass=save)
