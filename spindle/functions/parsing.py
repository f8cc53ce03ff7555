"""Validation of integer and point lines, and the text form of saved centroids.

Each validator is a pair of expressions: the parsed value (null when invalid)
and the reason a line is rejected (null when valid).  Both are plain Spark
expressions, so validation runs inside the scan stage with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole line holding an optional sign and ASCII digits only.  \A and \z anchor at
# the very ends; $ would also accept a trailing line feed.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# One coordinate: a decimal number, optionally in exponent form, with white space around.
_DECIMAL_FIELD = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# A coordinate that names a non-finite value.
_NONFINITE_FIELD = r"(?i)\A\s*[+-]?(nan|inf|infinity)\s*\z"


def integer_reason(line: Column) -> Column:
    """Why an integer line is rejected: 'null', 'empty', 'format' or 'range'; null if valid."""
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(line == "", F.lit("empty"))
        .when(~line.rlike(INTEGER_PATTERN), F.lit("format"))
        .when(_int_or_null(line).isNull(), F.lit("range"))
    )


def _int_or_null(line: Column) -> Column:
    return F.when(line.rlike(INTEGER_PATTERN), line.try_cast("int"))


def integer_value(line: Column) -> Column:
    """The 32-bit value of a valid integer line; null for any invalid line."""
    return _int_or_null(line)


def _trimmed_point(line: Column) -> Column:
    """A point line trimmed of white space, then of trailing commas."""
    stripped = F.regexp_replace(line, r"\A\s+|\s+\z", "")
    return F.regexp_replace(stripped, r",+\z", "")


def _point_fields(line: Column) -> Column:
    return F.split(_trimmed_point(line), ",", -1)


def point_reason(line: Column, dims: int = 2) -> Column:
    """Why a point line is rejected: 'null', 'empty', 'arity', 'nonfinite' or 'format'.

    Null when the line holds exactly ``dims`` finite decimal numbers.
    """
    fields = _point_fields(line)
    nonfinite = F.exists(
        fields,
        lambda f: f.rlike(_NONFINITE_FIELD)
        | (f.rlike(_DECIMAL_FIELD) & F.isnan(F.trim(f).try_cast("double")))
        | (f.rlike(_DECIMAL_FIELD) & (F.abs(F.trim(f).try_cast("double")) == float("inf"))),
    )
    malformed = F.exists(fields, lambda f: ~f.rlike(_DECIMAL_FIELD))
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(_trimmed_point(line) == "", F.lit("empty"))
        .when(F.size(fields) != dims, F.lit("arity"))
        .when(nonfinite, F.lit("nonfinite"))
        .when(malformed, F.lit("format"))
    )


def point_value(line: Column, dims: int = 2) -> Column:
    """The coordinates of a valid point line as ``array<double>``; null when invalid."""
    fields = _point_fields(line)
    coords = F.transform(fields, lambda f: F.regexp_replace(f, r"\A\s+|\s+\z", "").try_cast("double"))
    return F.when(point_reason(line, dims).isNull(), coords)


def render_double(value: Column) -> Column:
    """Java's text form of a double: ``50.0``, ``-0.5``, ``1.0E7``, ``2.5E-4``; zero is ``0.0``.

    Adding 0.0 turns a negative zero into zero before rendering.
    """
    return (value + F.lit(0.0)).cast("string")


def render_centroid(centroid: Column) -> Column:
    """A centroid as saved text: each coordinate followed by a comma, as in ``0.5,2.5,``."""
    return F.concat(F.array_join(F.transform(centroid, render_double), ","), F.lit(","))
