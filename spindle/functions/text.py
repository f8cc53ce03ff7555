"""Text and path expressions.

A word is a maximal run of ASCII letters, digits and hyphens; every other
character separates words.  Case is kept, so ``Red`` and ``red`` differ,
``don't`` yields ``don`` and ``t``, ``a_b`` yields ``a`` and ``b``, ``--`` is a
word and non-ASCII letters never join a word.  The tokenizer is one JVM regular
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that form words: ASCII letters, ASCII digits and the hyphen.
WORD_PATTERN = "[a-zA-Z0-9-]+"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def words(line: Column) -> Column:
    """The words of ``line`` in order, as an array; a null line has none."""
    return F.regexp_extract_all(F.coalesce(line, F.lit("")), F.lit(WORD_PATTERN), 0)


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path, spaces and ``+`` kept."""
    return F.substring_index(path, "/", -1)


def directory(path: Column) -> Column:
    """A path up to, not including, its last ``/``; empty when it has none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_hidden(path: Column) -> Column:
    """True for temporary or hidden files: base names starting with ``_`` or ``.``."""
    name = base_name(path)
    return name.startswith("_") | name.startswith(".")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
