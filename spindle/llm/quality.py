"""Quality rules: a table of thresholds, compiled into one projection over the texts.

Every rule bounds one measure of a text, by itself or as a share of another.  Measures and
rules are built-in Spark expressions, so a table is judged in its scan, without Python
on the executors and without a shuffle, and each takes time in step with the text's length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindle.functions.binding import bind
from spindle.llm.common import WORD_BYTES

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Words in a row that make a repeated passage.
PASSAGE = 8
# The commonest short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as with are on by at this be from or an a "
    "der die das und ist nicht ein eine zu den von mit sich auf im dem des "
    "le la les un une des et est que pour dans pas sur au ce il elle "
    "el los las y del por con una su para es al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """Bounds of a measure, or of a measure in percent of another; a bound itself is allowed."""

    name: str
    measure: str
    percent_of: str | None = None
    least: int | None = None
    most: int | None = None


LENGTH_RULE = Rule("too short", "n_words", least=20)
REPETITION_RULE = Rule("repeated passages", "n_repeat_words", "n_words", most=30)
RULES = (
    LENGTH_RULE,
    REPETITION_RULE,
    Rule("odd word length", "word_chars", "n_words", least=200, most=1500),
    Rule("symbols", "n_symbols", "n_words", most=10),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=40),
    Rule("no running text", "n_stop_words", "n_words", least=2),
)


def _covered(starts: Column) -> Column:
    """Words inside the passages that start at these places, given in ascending order."""
    gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(b - a, F.lit(PASSAGE)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _repeated_starts(passages: Column) -> Column:
    """Places of the passages found more than once, from the hashes of all passages in order."""
    placed = F.sort_array(F.transform(passages, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    nothing = F.array().cast("array<int>")
    pairs = lambda order: F.zip_with(order, F.slice(order, 2, F.size(order)), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(nothing))
    return F.sort_array(F.array_distinct(F.flatten(bind(placed, pairs))))


def repeated_words(words: Column) -> Column:
    """How many words stand in passages of 8 words that the text holds at least twice.

    Passages are compared by 64-bit hashes.
    """
    passage = lambda i: F.xxhash64(F.slice(words, i + 1, PASSAGE))
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - PASSAGE), passage)
    counted = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bind(_repeated_starts(h), _covered)))
    return F.when(F.size(words) > PASSAGE, counted).otherwise(0)


def measures(text: Column) -> Column:
    """Struct of a text's measures, all long; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    without = lambda characters: F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_BYTES))

    def counted(words: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": without(WHITE_SPACE),
            "n_symbols": F.length(text) - without(SYMBOLS),
            "n_repeat_words": repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
        }
        repeats = bind(lines, lambda some: F.struct(F.size(some).cast("long").alias("n_lines"), (F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines")))
        return F.struct(*[c.cast("long").alias(name) for name, c in found.items()], repeats.alias("lines"))

    flat = lambda m: F.struct(*[m[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words")], m["lines"]["n_lines"].alias("n_lines"), m["lines"]["n_dup_lines"].alias("n_dup_lines"))
    return bind(bind(F.regexp_extract_all(text, F.lit(WORD_BYTES), 0), counted), flat)


def broken(rule: Rule, found: Callable[[str], Column]) -> Column:
    """Whether measures, looked up by name with ``found``, break a rule; a share of nothing is zero."""
    value, unit = (found(rule.measure), F.lit(1)) if rule.percent_of is None else (100 * found(rule.measure), found(rule.percent_of))
    too_low = F.lit(False) if rule.least is None else value < rule.least * unit
    too_high = F.lit(False) if rule.most is None else value > rule.most * unit
    return too_low | too_high


def broken_rules(found: Callable[[str], Column], rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that a text breaks, in their order."""
    return F.array_compact(F.array(*[F.when(broken(rule, found), rule.name) for rule in rules]))
