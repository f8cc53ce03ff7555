"""The operators of this package applied to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import quality
from spindle.llm.collocations import mine_phrases
from spindle.llm.common import documents_view, in_fold
from spindle.llm.digest import digest_column, likeness_column
from spindle.llm.encoding import encode_documents
from spindle.llm.forest import near_duplicate_vectors
from spindle.llm.language import fit_language_model, language_column
from spindle.llm.lm import corpus_scores
from spindle.llm.neighbours import with_next
from spindle.llm.packing import cut_column, pack_pieces
from spindle.llm.pii import KINDS, fit_span_classifier, spans_column, with_candidates, written_column
from spindle.llm.simhash import hex_column, near_duplicates
from spindle.llm.tokens import text_columns, token_count_column
from spindle.llm.toxicity import fit_toxicity_model, labelled_sample, toxicity_column
from spindle.session import cut_lineage


WINDOW_TOKENS = 2048
END_ID = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fold."""
    docs = documents_view(read(spark, sf_dir, "documents")).withColumn("held_out", in_fold(F.col("doc_id"), 5, 0))
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity_model(labelled_sample(docs.where("not held_out"), labels))
    scored = docs.select("doc_id", "held_out", toxicity_column(docs, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = documents_view(read(spark, sf_dir, "documents"), "doc_id", "text", "lang").withColumn("held_out", in_fold(F.col("doc_id"), 5, 0))
    model = fit_language_model(docs.where("not held_out"))
    scored = docs.select("doc_id", "held_out", language_column(docs, F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = encode_documents(read(spark, sf_dir, "documents"), path)
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    decoded = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), text_columns(encoded, F.col("ids"), path).alias("out"))
    return decoded.select("doc_id", "n_tokens", digest("out.numbers").alias("ids_sha256"), digest("out.text").alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 1024 tokens."""
    docs = documents_view(read(spark, sf_dir, "documents"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_count_column(docs, F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def token_pieces(docs: DataFrame) -> DataFrame:
    """Documents as token ids with an end id, cut into pieces that fit a window."""
    end = F.lit(END_ID.to_bytes(4, "little"))
    encoded = encode_documents(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", F.concat("ids", end).alias("ids"))
    sized = encoded.withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
    cut = F.transform(cut_column(F.col("doc_tokens"), WINDOW_TOKENS), lambda c: F.struct(c["start"].alias("start"), c["length"].alias("length"), F.substring(F.col("ids"), c["start"].cast("int") * 4 + 1, c["length"].cast("int") * 4).alias("ids")))
    return sized.select("doc_id", "doc_tokens", F.inline(cut))


def pack_groups(docs: DataFrame) -> int:
    """Every document leaves up to three pieces shorter than a window."""
    return 1 + docs.count() // 200


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut into pieces and packed into windows of 2048 tokens."""
    docs = documents_view(read(spark, sf_dir, "documents"))
    pieces = token_pieces(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(pieces, capacity=WINDOW_TOKENS, groups=pack_groups(docs))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    found = near_duplicates(documents_view(read(spark, sf_dir, "documents")))
    return found.select("doc_id", hex_column(F.col("fingerprint")).alias("fingerprint"), "component_id")


def edited_document_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How alike each document's digest stays when the text's last third is replaced.

    The new end is the start of the next document in descending id order.
    """
    docs = documents_view(read(spark, sf_dir, "documents"))
    docs = docs.select("doc_id", "text", digest_column(F.col("text")).alias("fingerprint"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    rows = with_next(docs, "doc_id", ["text", "fingerprint"]).withColumn("edited", edited)
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", digest_column(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    near = lambda other: likeness_column(F.col("fingerprint"), F.col(other))
    return rows.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near("edited_fingerprint").alias("near_edited"), near("next_fingerprint").alias("near_next"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among the embeddings of each label, and which vector of a group to keep."""
    found = near_duplicate_vectors(read(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of those outside the held-out fold."""
    docs = documents_view(read(spark, sf_dir, "documents")).withColumn("taught", ~in_fold(F.col("doc_id"), 7, 2))
    return corpus_scores(docs, "taught").select("doc_id", in_fold(F.col("doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict matches, and all spans."""
    docs = documents_view(read(spark, sf_dir, "documents"))
    found = cut_lineage(with_candidates(docs).select("doc_id", "candidates"))
    spans = found.select("doc_id", spans_column(F.col("candidates"), fit_span_classifier(found)).alias("spans"))
    spans = spans.withColumn("strict", F.filter("spans", lambda s: s["strict"]))
    strict_kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(strict_kinds) - F.size(F.array_remove(strict_kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(written_column(F.col("strict")).cast("binary"), 256).alias("base_sha256"), written_column(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether it keeps all quality rules."""
    docs = read(spark, sf_dir, "documents").select("doc_id", quality.measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    broken = quality.broken_rules(F.col)
    base = quality.broken(quality.LENGTH_RULE, F.col) | quality.broken(quality.REPETITION_RULE, F.col)
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), (F.size(broken) == 0).alias("kept"), broken.alias("broken_rules"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 firmest phrases of two and three words in each language."""
    return mine_phrases(read(spark, sf_dir, "documents"))
