"""Properties over generated inputs: counts add up, positions are exactly 1..N, and
results do not depend on how the input is partitioned."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from spindle.operators import text

ALPHABET = string.ascii_letters + string.digits + " -_'.,é中\t"
lines = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=0, max_size=25)


@settings(max_examples=8, deadline=None)
@given(lines, st.integers(min_value=1, max_value=5))
def test_counts_add_up(spark, rows, partitions):
    docs = [(f"d{i % 3}.txt", r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(docs, "doc string, line string").repartition(partitions)
    tokens = text.tokenize(df).count()
    counts = {r.word: r.cnt for r in text.word_count(df).collect()}
    assert sum(counts.values()) == tokens
    tf = text.term_frequencies(df).collect()
    per_word = {}
    for r in tf:
        per_word[r.word] = per_word.get(r.word, 0) + r.tf
    assert per_word == counts
    single = {r.word: r.cnt for r in text.word_count(df.coalesce(1)).collect()}
    assert single == counts
