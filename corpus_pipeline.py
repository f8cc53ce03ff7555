"""Prepares a table of documents for training, stage by stage.

Each stage takes all that the one before kept: documents without a language go, then
toxic ones, then all but one of each group of near copies; personal data is masked; and
what is left is packed into windows of tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents_view
from spindle.llm.language import fit_language_model, language_column
from spindle.llm.packing import pack_pieces
from spindle.llm.pii import fit_span_classifier, masked_column, spans_column, with_candidates
from spindle.llm.queries import WINDOW_TOKENS, pack_groups, token_pieces
from spindle.llm.simhash import near_duplicates
from spindle.llm.toxicity import fit_toxicity_model, labelled_sample, toxicity_column
from spindle.session import broadcast_if_bounded, cut_lineage, work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: those without any letter.

    ``lang`` becomes the language found in the text; it stays as it is if no document
    has a language to learn from.
    """
    kept = docs.where(F.col("text").rlike(r"\p{L}"))
    model = fit_language_model(docs)
    if not model.languages:
        return kept
    return kept.withColumn("lang", language_column(docs, F.col("text"), model)["lang"]).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, learning from the labels of those here."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity_model(labelled_sample(docs, labels))
    return docs.withColumn("_toxic", toxicity_column(docs, F.col("text"), model)).where("_toxic < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps exactly one document of each group of near copies: one with the smallest id.

    A document without an id is kept only if no other in its group has one.
    """
    # Rows with equal keys are copies of each other, so ids need not be unique.
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content")))
    found = near_duplicates(keyed, "_key").withColumn("spare", F.col("doc_id") != F.col("component_id"))
    marks = found.groupBy(F.col("doc_id").alias("_key")).agg(F.first("spare").alias("spare"), F.count("*").alias("rows"))
    marks = cut_lineage(marks.where("spare or rows > 1"))
    kept = keyed.join(broadcast_if_bounded(marks.select("_key")), "_key", "left_anti")
    repeated = marks.where("not spare").select("_key")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(broadcast_if_bounded(repeated), "_key", "left_semi").dropDuplicates(["_key"]))
    return kept.select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets; ``n_chars``, if there is one, follows the new text."""
    found = with_candidates(docs, name="_candidates")
    weights = fit_span_classifier(found, "_candidates")
    masked = found.withColumn("_spans", spans_column(F.col("_candidates"), weights)).withColumn("text", masked_column(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents into pieces of token ids and places each in a window."""
    return pack_pieces(token_pieces(documents_view(docs)), capacity=WINDOW_TOKENS, groups=pack_groups(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on the documents below ``sf_dir``, each written to shared storage and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
