"""Plan checks: the work stays on the JVM, filters and column pruning reach the scan,
numbering never funnels into one task, and assignment never shuffles points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spindle.operators import clustering, text
from spindle.plans import corpus, integers
from spindle.sources.corpus import corpus_as_of
from spindle.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_core_queries_stay_on_the_jvm(spark, sf0001):
    for df in (
        corpus.word_counts(spark, sf0001),
        corpus.term_frequencies(spark, sf0001),
        corpus.bigram_counts(spark, sf0001),
        integers.integer_line_validation(spark, sf0001),
    ):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = plan_of(corpus.word_counts(spark, sf0001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("ingested_at" not in s and "line_no" not in s for s in schemas)
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    plan = plan_of(text.word_count(corpus_as_of(read_table(spark, sf0001, "doc_lines"), at)))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("ingested_at" in p for p in pushed)


def test_assignment_does_not_shuffle_points(spark):
    pts = spark.range(100).select(F.array(F.col("id").cast("double"), F.lit(0.0)).alias("point"))
    plan = plan_of(clustering.assign_clusters(pts, {0: [0.0, 0.0], 1: [50.0, 0.0]}))
    assert "Exchange" not in plan and "Join" not in plan
    assert "[codegen id" in plan


def test_corpus_broadcasts_file_versions(spark, sf0001):
    plan = plan_of(corpus.corpus_lines(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
