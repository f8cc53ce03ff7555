"""Quality rules, phrases and spelling variants, against plain Python on texts made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spindle.llm import quality, spelling
from spindle.llm.collocations import mine_phrases

BLANK = "\x20\x09-\x0d"


def _measures(text):
    words = re.findall(f"[^{BLANK}]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(f"[^{BLANK}]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_repeat_words": len(covered),
        "n_stop_words": sum(w in quality.STOP_WORDS for w in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def test_quality_measures(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "x", "a\x1cb c d \U0001f600 é", "a\n\na\n \na \na", "#*$ |<>& 50%"]
    texts += ["a b c d e f g h", "a b c d e f g h " * 2, "w " * 9, "w " * 30_000, "y" * 100_000, "line of text\n" * 500]
    texts += [" ".join(rng.choice("ab") for _ in range(n)) for n in range(7, 120)]
    # Clashing names: the measures come from the text alone.
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, words string, n_words int")
    got = {r.doc_id: r.m.asDict() for r in docs.select("doc_id", quality.measures(F.col("text")).alias("m")).collect()}
    assert got == {i: _measures(t) for i, t in enumerate(texts)}
    assert docs.limit(0).select(quality.measures(F.col("text"))).count() == 0


def test_broken_rules(spark):
    prose = "the cat sat on the mat and it was a warm day in the quiet old town by the long grey river"
    symbols = " ".join(w + "***" for w in prose.split())
    texts = {"short": "the cat", "prose": prose, "symbols": symbols, "lists": " ".join(f"item{i}" for i in range(40)), "again": (prose + "\n") * 3}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string").select("name", quality.measures(F.col("text")).alias("m")).select("name", "m.*")
    got = {r.name: r.broken for r in docs.select("name", quality.broken_rules(F.col).alias("broken")).collect()}
    assert got == {"short": ["too short"], "prose": [], "symbols": ["symbols", "no running text"], "lists": ["no running text"], "again": ["repeated passages", "repeated lines"]}


def _phrases(rows, least, top):
    """Every phrase counted by itself."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for (lang, *p), a in f.items():
        if len(p) == 1 or a < least:
            continue
        if len(p) == 2 and any(g[0] == lang and len(g) == 4 and tuple(p) in (g[1:3], g[2:4]) and b >= least and 2 * b >= a for g, b in f.items()):
            continue
        cuts = [(10**6 * a * a // (f[(lang, *p[:k])] * f[(lang, *p[k:])]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(p), a, f[(lang, *p[:k])], f[(lang, *p[k:])], n[lang], score))
    out = []
    for lang in n:
        some = sorted((r for r in found if r[0] == lang), key=lambda r: (r[1], r[2], r[3].encode()))[:top]
        out += [(lang, i, *r[3:]) for i, r in enumerate(some, 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 2000), (2, 7)])
def test_phrases_equal_full_counts(spark, least, top):
    rng = random.Random(least)
    passage = "Once upon a time there was a very small Mouse, who lived (alone) in a wood"
    rows = [(None, "en"), ("", None), ("  ", "en"), ("x " * 400, "en"), ("a.b!c\r\nd\x0be  f\tg", None), ("É é É é É é", "fr")]
    rows += [(passage, "en")] * 5 + [(passage + " today", "de")] * 3 + [("well " + passage, "en")]
    rows += [(" ".join(rng.choice(["red", "Red", "fish,", "blue", "sky", "é", "in", "a."]) for _ in range(40)), rng.choice(["en", None])) for _ in range(30)]
    docs = spark.createDataFrame([(t, lang, 1, "z") for t, lang in rows], "text string, lang string, n int, a string")
    got = mine_phrases(docs, least=least, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _phrases(rows, least, top)
    assert mine_phrases(docs.limit(0)).count() == 0


def _variants(words, min_length, min_count):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= min_length).items() if n >= min_count}
    near = {w: [v for v in counts if spelling.one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def _within_one(a, b):
    """By trying every edit of ``a``."""
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    return a != b and any(x + y[1:] == b for x, y in cuts if y) or any(x + c + y == b or (y and x + c + y[1:] == b != a) for x, y in cuts for c in set(b))


def test_one_edit():
    words = ["", "a", "b", "ab", "ba", "aa", "aab", "aba", "abab", "baba", "abcd", "abxd", "axcd", "é", "aé"]
    assert [(a, b) for a in words for b in words if spelling.one_edit(a, b)] == [(a, b) for a in words for b in words if _within_one(a, b)]


@pytest.mark.parametrize("cell_words", [50_000, 20])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, cell_words):
    """Also when cells are split."""
    monkeypatch.setattr(spelling, "_CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "_SEEKING_WORDS", cell_words)
    rng = random.Random(4)
    stems = ["".join(rng.choice("abeéz中") for _ in range(rng.randint(3, 9))) for _ in range(40)] + ["a" * 38, "a" * 39, "a" * 40, "a" * 41, "ab" * 300]
    words = [None, "", "abc"]
    for stem in stems:
        words += [stem] * rng.choice([1, 3, 40, 500])
        for _ in range(8):
            i, c = rng.randrange(len(stem)), rng.choice("abz")
            words += [rng.choice([stem[:i] + stem[i + 1:], stem[:i] + c + stem[i:], stem[:i] + c + stem[i + 1:]])] * rng.choice([1, 2, 30])
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = sorted(map(tuple, spelling.spelling_variants(rows, min_length=4).collect()), key=lambda r: r[0])
    assert got == _variants(words, 4, 2)
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


def test_near_words_of_a_full_cell_take_little_memory():
    """The search holds a few blocks at a time, however many words are alike."""
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("etaoinsr", k=8)) for _ in range(12_000)})
    table = pa.table({"word": words * 2, "n": [2] * 2 * len(words), "lives": [True] * len(words) + [False] * len(words), "own": [True] * 2 * len(words)})
    tracemalloc.start()
    try:
        pairs = spelling._near_pairs(table)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pairs.num_rows and peak < 100_000_000, f"{pairs.num_rows} pairs took {peak} bytes"
