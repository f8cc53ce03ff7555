"""Phrases and spellings, on small tables made up for the tests."""

from __future__ import annotations

import random

from spindle.operators import positions, suggestions


def test_phrases_are_found_across_lines_and_stretches(spark):
    texts = {"/a": ["to be, or", "", "not to be", "to be to be to"], "/b": ["be to", "or not"], "/c": ["?!"]}
    rows = [(i, f, i // 2, t) for f, lines in texts.items() for i, t in enumerate(lines)]  # some lines share their number
    lines = spark.createDataFrame(rows, "line_id long, file_path string, line_no int, line string").repartition(3)
    words = {f: " ".join(ts).replace(",", "").replace("?!", "").split() for f, ts in texts.items()}
    for stretch in (3, 1000):
        found = positions.positional_postings(lines, stretch).cache()
        whole = {(r.word, r.file_path): (r.tf, r.positions) for r in positions.whole_positions(found).collect()}
        where = {(w, f): [i + 1 for i, x in enumerate(ws) if x == w] for f, ws in words.items() for w in ws}
        assert whole == {k: (len(p), p) for k, p in where.items()}
        for phrase in (["to", "be"], ["or", "not", "to"], ["to", "be", "to"], ["be", "be"], ["To"], []):
            got = {tuple(r) for r in positions.find_phrase(found, phrase).collect()}
            n = len(phrase)
            assert got == {(f, i + 1) for f, ws in words.items() for i in range(len(ws)) if n and ws[i:i + n] == phrase}


def edits(word, letters):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
    out |= {a + c + b[1:] for a, b in cut if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cut if len(b) > 1}
    return out - {word}


def test_suggestions_equal_all_edits(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choices("ab-", k=rng.randint(1, 7))): rng.choice([1, 2, 10, 20, 20, 300]) for _ in range(400)}
    counts |= {"x" * 500: 1, "x" * 501: 10, "y" * 40 + "z": 1, "y" * 40: 10, "y" * 41: 10, "lonely": 1}
    got = {r.word: (r.cnt, r.suggestion, r.suggestion_cnt) for r in suggestions.suggest_spellings(spark.createDataFrame(list(counts.items()), "word string, cnt bigint")).collect()}
    wanted = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in edits(word, "ab-xyz") if w in counts)
        if len(word) >= 4 and near and -near[0][0] >= 10 * n:
            wanted[word] = (n, near[0][1], -near[0][0])
    assert got == wanted
