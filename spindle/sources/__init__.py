"""Readers for the raw line tables and the text files the jobs consume and produce."""

from spindle.sources.tables import SCHEMAS, read_table
from spindle.sources.corpus import corpus_as_of, current_corpus, doc_corpus
from spindle.sources.points import point_lines, valid_points
from spindle.sources.seeds import seed_centroids, seed_rows
from spindle.sources.saved_centroids import pass_report, saved_centroid_lines, saved_pass

__all__ = [
    "SCHEMAS",
    "read_table",
    "corpus_as_of",
    "current_corpus",
    "doc_corpus",
    "point_lines",
    "valid_points",
    "seed_centroids",
    "seed_rows",
    "pass_report",
    "saved_centroid_lines",
    "saved_pass",
]
