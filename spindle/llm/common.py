"""Helpers that the document operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The only bytes that separate words: space and the control characters from tab to return.
WORD_BYTES = r"[^\x20\x09-\x0D]+"


def documents_view(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *others: str) -> DataFrame:
    """Only the named columns, so that further columns of any name cannot clash.

    A null text becomes the empty text.
    """
    rest = [F.col(f"`{c}`").alias(c) for c in others]
    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), *rest)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows whose CRC-32 of the id's text falls into ``fold`` of ``folds``; never null."""
    remainder = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
    return remainder == fold


def by_bytes(texts: Iterable[bytes | str], most: int) -> Iterator[list]:
    """Groups neighbours into lists of about ``most`` bytes; a longer text stands alone."""
    group: list = []
    size = 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
