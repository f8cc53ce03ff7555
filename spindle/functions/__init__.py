"""Column expressions shared by the jobs: tokenizing, path handling, parsing, rendering."""

from spindle.functions.text import (
    WORD_PATTERN,
    base_name,
    directory,
    is_hidden,
    utc_day,
    utc_hour,
    words,
)
from spindle.functions.parsing import (
    INTEGER_PATTERN,
    integer_reason,
    integer_value,
    point_reason,
    point_value,
    render_centroid,
    render_double,
)

__all__ = [
    "WORD_PATTERN",
    "base_name",
    "directory",
    "is_hidden",
    "utc_day",
    "utc_hour",
    "words",
    "INTEGER_PATTERN",
    "integer_reason",
    "integer_value",
    "point_reason",
    "point_value",
    "render_centroid",
    "render_double",
]
