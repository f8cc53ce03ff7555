"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import corpus_pipeline

KINDS = "doc_id long, text string, lang string"


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "the ship left", None), (2, "123 !", None), (3, None, None), (4, "Ω", None)], KINDS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, None), (4, None)]


def test_one_of_each_group_of_near_copies_stays(spark):
    ship, tide, wind, lamp = "the ship left the harbour", "a tide came in at noon", "some wind blew over the hill", "one lamp burned all night"
    rows = [(1, ship), (1, ship), (2, ship.upper()), (None, ship), (2, tide), (3, wind), (None, wind), (None, lamp), (None, lamp)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], KINDS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, lamp), (1, ship), (2, tide), (3, wind)]


def test_personal_data_is_masked_with_or_without_a_length(spark):
    # Made-up address.
    docs = spark.createDataFrame([(1, "write to jo@example.org now", "en", 27), (2, None, None, None)], KINDS + ", n_chars int")
    masked = corpus_pipeline.mask_personal_data(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"]) for r in masked] == [("write to [EMAIL] now", 20), (None, None)]
    assert corpus_pipeline.mask_personal_data(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text", "lang"]


def test_packing_keeps_every_token(spark):
    docs = spark.createDataFrame([(1, "the ship left the harbour " * 900, "en"), (2, None, None), (3, "a tide", "en")], KINDS)
    packed = corpus_pipeline.pack_windows(spark, docs, "").collect()
    for doc, tokens in ((1, 4501), (2, 1), (3, 3)):
        assert sum(r["length"] for r in packed if r["doc_id"] == doc) == tokens
