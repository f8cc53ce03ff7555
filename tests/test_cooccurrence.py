"""Words that share lines: counts against brute force, and what is exchanged for them."""

from __future__ import annotations

import collections
import itertools
import random

from spindle.operators import text


def test_cooccurrence_exchanges_lines_before_it_forms_pairs(spark, monkeypatch):
    monkeypatch.setattr(text, "CLASS_PAIRS", 500)
    draw = random.Random(3)
    lines = [" ".join(f"w{draw.randint(0, 60)}" for _ in range(draw.randint(0, 40))) for _ in range(60)] + ["a b", "b a a", "a", ""]
    found = text.line_cooccurrence(spark.createDataFrame([(line,) for line in lines], "line string"))
    wanted = collections.Counter(pair for line in lines for pair in itertools.combinations(sorted(set(line.split())), 2))
    assert {(r.word_a, r.word_b): r.lines for r in found.collect()} == wanted
    plan = found._jdf.queryExecution().sparkPlan().toString()
    prepared = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Generate explode" in plan and prepared.index("word_b") < prepared.index("Exchange")
    assert prepared.count("Exchange") == 1 and "word_b" not in prepared[prepared.index("Exchange"):]
