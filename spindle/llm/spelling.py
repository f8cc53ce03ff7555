"""Spelling variants: words one edit apart, each rarer one led to the form it stands for.

Words are compared by how often they use each group of letters.  One inserted letter adds
one to a count, one deleted letter takes one away and a replaced one may do both, so words
one edit apart differ by a surplus of at most one and a deficit of at most one.

Counts over three wide letter classes choose the task: a word is looked up in its own cell
and in those that an edit can reach.  There the words form a trie, arranged by their counts
over finer groups, one group a level.  A depth-first search spends the surplus and the
deficit on its way down, and what it finds at the leaves is compared letter by letter.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.session import broadcast_if_bounded, cut_lineage

# Wide classes of letters; all other characters are a third class.
CLASSES = ("aeiou", "tnsr")
# Letter groups, one a level of the trie; characters beyond them share the last levels.
LEVELS = ("e", "t", "a", "o", "i", "n", "s", "r", "h", "l", "d", "u", "c", "m", "gp", "bfk", "vwy", "jqxz")
_REST = 2
# Counts above this are taken as this, which keeps their differences at most as large.
_MOST = 14
# Words of a cell, and words that look for them, in one group; larger cells are split both ways.
_CELL_WORDS = 50_000
_SEEKING_WORDS = 100_000
# Places of the trie that are searched, and pairs that are compared, together.
_BLOCK = 30_000
# Longer words are compared one pair at a time.
_WIDE = 40


def _profile(words: list[str]) -> np.ndarray:
    """Letter-group counts of every word, one row each."""
    groups = np.arange(65536) % _REST + len(LEVELS)
    for i, letters in enumerate(LEVELS):
        groups[[ord(c) for c in letters]] = i
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) & 0xFFFF
    width = len(LEVELS) + _REST
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * width + groups[letters], minlength=len(words) * width)
    return np.minimum(counts, _MOST).astype(np.int8).reshape(len(words), width)


class Trie:
    """Words under their letter-group counts; every level maps a node and a count to a node below."""

    def __init__(self, profile: np.ndarray):
        self.order = np.lexsort(profile.T[::-1])
        rows = profile[self.order]
        node, self.levels = np.zeros(len(rows), np.int64), []
        for counts in rows.T:
            edge = node * (_MOST + 2) + counts
            first = np.r_[True, edge[1:] != edge[:-1]]
            below = np.cumsum(first) - 1
            table = np.full((node[-1] + 1) * (_MOST + 2), -1, np.int64)
            table[edge[first]] = below[first]
            self.levels.append(table)
            node = below
        self.starts = np.r_[np.flatnonzero(np.r_[True, node[1:] != node[:-1]]), len(rows)]

    def search(self, profile: np.ndarray):
        """Pairs of a row of ``profile`` and a word, within a surplus of one and a deficit of one.

        They come in blocks; a block goes all the way down before the next one is taken up.
        """
        every = np.arange(len(profile))
        waiting = [(0, part, np.zeros(len(part), np.int64), np.zeros(len(part), np.int8)) for part in np.array_split(every, 1 + len(every) // _BLOCK)]
        while waiting:
            level, row, node, spent = waiting.pop()
            if level == len(self.levels):
                yield self._leaves(row, node)
                continue
            at = node * (_MOST + 2) + profile[row, level]
            found = []
            # Bit 1 of ``spent`` is the surplus, bit 2 the deficit.
            for step, cost in ((0, 0), (1, 1), (-1, 2)):
                able = np.flatnonzero((spent & cost == 0) & (profile[row, level] + step >= 0)) if cost else np.arange(len(row))
                below = self.levels[level][at[able] + step]
                there = below >= 0
                able = able[there]
                found.append((row[able], below[there], spent[able] | np.int8(cost)))
            row, node, spent = (np.concatenate(parts) for parts in zip(*found))
            for part in np.array_split(np.arange(len(row)), 1 + len(row) // _BLOCK):
                if len(part):
                    waiting.append((level + 1, row[part], node[part], spent[part]))

    def _leaves(self, row: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.starts[node + 1] - self.starts[node]
        ends = np.cumsum(sizes)
        inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
        return np.repeat(row, sizes), self.order[np.repeat(self.starts[node], sizes) + inside]


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = len(os.path.commonprefix([a, b]))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def _verified(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of padded letter rows, with lengths a and b, whether they are one edit apart."""
    short = np.where((a <= b)[:, None], left, right)
    long = np.where((a <= b)[:, None], right, left)
    same = short == long
    moved = short[:, :-1] == long[:, 1:]
    prefix = np.where(same.all(1), same.shape[1], (~same).argmax(1))
    suffix = moved.shape[1] - np.where(moved.all(1), moved.shape[1], (~moved[:, ::-1]).argmax(1))
    return np.where(a == b, (~same).sum(1) == 1, (np.abs(a - b) == 1) & (suffix <= prefix))


def _near_pairs(table: pa.Table) -> pa.Table:
    """word, near, near_n from one cell: both directions of every pair one edit apart.

    Rows with ``lives`` are the cell's words, the others look for them.
    """
    lives = table["lives"].to_numpy()
    words, n, own = (np.array(table[c].to_pylist(), t) for c, t in (("word", object), ("n", np.int64), ("own", bool)))
    homes, guests = np.flatnonzero(lives), np.flatnonzero(~lives)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(homes) and len(guests):
        lengths = np.array([len(w) for w in words])
        letters = np.array([w[:_WIDE] for w in words], f"U{_WIDE + 1}").view(np.uint32).reshape(len(words), -1)
        profile = _profile(words.tolist())
        for row, at in Trie(profile[homes]).search(profile[guests]):
            for start in range(0, len(row), _BLOCK):
                a, b = guests[row[start:start + _BLOCK]], homes[at[start:start + _BLOCK]]
                close = np.abs(lengths[a] - lengths[b]) <= 1
                a, b = a[close], b[close]
                wide = np.maximum(lengths[a], lengths[b]) > _WIDE
                near = _verified(lengths[a], lengths[b], letters[a], letters[b])
                near[wide] = [one_edit(words[x], words[y]) for x, y in zip(a[wide], b[wide])]
                # Words of the same cell look for each other, so one direction is enough.
                a, b = a[near], b[near]
                once = ~own[a] | (words[a] < words[b])
                found.append((a[once], b[once]))
    a, b = (np.concatenate(parts) for parts in zip(*found))
    x, y = np.r_[a, b], np.r_[b, a]
    return pa.table({"word": pa.array(words[x], pa.string()), "near": pa.array(words[y], pa.string()), "near_n": pa.array(n[y], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """word, near, near_n: every pair of words one edit apart, in both directions.

    ``words`` holds distinct ``word`` and their counts ``n``.
    """
    size = lambda letters: F.length("word") - F.length(F.translate("word", letters, ""))
    counts = [size(letters) for letters in CLASSES]
    placed = words.select("word", "n", *[c.alias(f"c{i}") for i, c in enumerate(counts)], (F.length("word") - sum(counts[1:], counts[0])).alias("c2"))
    cell = ["c0", "c1", "c2"]
    # Half of the cells around are enough, because pairs count in both directions.
    steps = [s for s in itertools.product((-1, 0, 1), repeat=3) if s >= (0, 0, 0) and s.count(1) <= 1 and s.count(-1) <= 1]
    reached = F.inline(F.array(*[F.struct(*[(F.col(c) + d).alias(c) for c, d in zip(cell, s)], F.lit(not any(s)).alias("own")) for s in steps]))
    filled = cut_lineage(placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("size")))
    seeking = filled.select("size", reached).groupBy(*cell).agg(F.sum("size").alias("seeking"))
    parts = lambda size, most: F.ceil(F.col(size) / most).cast("int")
    sizes = filled.join(seeking, cell).select(*cell, parts("size", _CELL_WORDS).alias("shares"), parts("seeking", _SEEKING_WORDS).alias("turns"))
    sizes = broadcast_if_bounded(cut_lineage(sizes))
    part = lambda parts: F.pmod(F.hash("word"), parts)
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    home = placed.join(sizes, cell).select(*cell, part("shares").alias("share"), every("turns").alias("turn"), "word", "n", F.lit(True).alias("lives"), F.lit(True).alias("own"))
    visits = placed.select("word", "n", reached).join(sizes, cell)
    visits = visits.select(*cell, every("shares").alias("share"), part("turns").alias("turn"), "word", "n", F.lit(False).alias("lives"), "own")
    return home.unionByName(visits).groupBy(*cell, "share", "turn").applyInArrow(_near_pairs, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: where following forms ends.  Each step doubles its reach, and counts grow along the way."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        led = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = led.drop("moved")
        if led.filter("moved").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near, form_n: the words of a corpus and what they are misspellings of.

    ``occurrences`` holds one word a row.  Words of at least ``min_length`` characters that
    occur at least ``min_count`` times get a row: ``n`` is their count and ``n_near`` how many
    others are one edit away.  ``form`` is the commonest of these (of equals, the least), if it
    is ``ratio`` times as common; ``root`` is where following forms ends.

    Null words are left out.  Without words there are no rows.
    """
    counted = occurrences.select(F.col(word).alias("word")).filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = cut_lineage(counted.filter(F.col("n") >= min_count))
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    led = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    common = F.col("form_n") >= ratio * F.col("n")
    led = cut_lineage(led.select("word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("form_n")).alias("form_n")))
    roots = _roots(led.filter("form is not null"))
    return led.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
