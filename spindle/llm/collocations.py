"""Fixed expressions of a corpus, mined from a weighted graph of its phrases.

The graph is a de Bruijn graph: its edges are phrases of three words, each leading from
the node of its first two words to the node of its last two, and weighing as much as the
phrase occurs.  Only edges are counted in the texts.  How often two words or one occur
follows from the flow through the graph: every occurrence of a node goes on along an edge,
or its piece of text ends there.

A long repeated passage is a path without forks.  All nodes inside it occur exactly as
often as their neighbours, so such paths are compacted to one row each, and the phrases
inside need no look-up of their nodes.

Most phrases of a corpus are rare and would only fill the disk.  A first pass therefore
marks all phrases that may be frequent in a bitmap of fixed size, and the graph ends where
a rare phrase begins, just as at the end of a piece.  What is left of a rare phrase still
counts for its first words, so all counts stay exact; where the bitmap is crowded, more
rare edges remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.operators.text import top_k_per_group
from spindle.session import broadcast_if_bounded, cut_lineage, work_path

# Beside the line feed, which stands for all of them.
PIECE_ENDS = ".,;:!?\x0B\x0C\x0D"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
EDGE = ["a", "b", "c"]
# The bitmap of frequent pairs takes 16 MB, whatever the size of the corpus.
_BITMAP_BITS = 27
# Phrases are counted by hashes of this many bits; fewer take less space on their way.
_HASH_BITS = 42
# A side of a join is sent to all tasks up to this many rows.
_MOST_BROADCAST = 200_000


def _small(side: DataFrame) -> DataFrame:
    return broadcast_if_bounded(side, _MOST_BROADCAST)


def _pieces(docs: DataFrame, group: str, text: str) -> DataFrame:
    """``group``, start, w: the words of each piece of text, and a number for the place of the first."""
    # With one character for each kind of separator, texts are split without regular expressions.
    plain = F.translate(text, UPPER + PIECE_ENDS + "\t", LOWER + "\n" * len(PIECE_ENDS) + " ")
    pieces = docs.select(F.coalesce(F.col(group), F.lit("und")).alias(group), F.explode(F.split(plain, "\n", -1)).alias("piece")).filter("piece <> ''")
    start = F.shiftrightunsigned(F.xxhash64("piece"), 1)
    return pieces.select(group, start.alias("start"), F.array_remove(F.split("piece", " ", -1), "").alias("w"))


def _following(words: Column) -> Column:
    """For each word, a struct of it and the next two as a, b, c; null where a piece ends."""
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"), F.slice(words, 3, F.size(words)).alias("c"))


def _numbers(group: Column, a: Column, b: Column, c: Column) -> Column:
    """Numbers for a word with the next word and with the next two; null where a piece ends."""
    number = lambda *of: F.shiftrightunsigned(F.xxhash64(group, *of), 64 - _HASH_BITS)
    return F.array(F.when(b.isNotNull(), number(a, b)), F.when(c.isNotNull(), number(a, b, c)))


def _hashes(group: Column, words: Column) -> Column:
    """The numbers of all words of a piece, two for each word."""
    return F.flatten(F.transform(_following(words), lambda e: _numbers(group, e["a"], e["b"], e["c"])))


def frequent_slots(pieces: DataFrame, group: str, least: int) -> np.ndarray:
    """Bitmap of all phrases of two and three words that occur ``least`` times."""
    # Rows of three words, unlike arrays of them, are hashed by compiled code.
    phrases = pieces.select(group, F.inline(_following(F.col("w"))))
    hashes = phrases.select(F.explode(_numbers(F.col(group), F.col("a"), F.col("b"), F.col("c"))).alias("hash")).filter("hash is not null")
    full = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    full = full.select(F.shiftright("hash", _HASH_BITS - _BITMAP_BITS).alias("slot"))
    # Spark's bitmap functions number places from 1 and cut them into blocks of 4096 bytes.
    place = F.col("slot") + 1
    blocks = full.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((1 << _BITMAP_BITS) // 8, np.uint8)
    for block, bits in blocks.toLocalIterator():
        bitmap[(block - 1) * 4096:block * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def phrase_edges(docs: DataFrame, group: str = "lang", text: str = "text", least: int = 1) -> DataFrame:
    """``group``, a, b, c, n, first: how often each three words follow each other in a piece of text.

    Where a piece ends, or where the phrase of two or three words occurs less than ``least``
    times, c, or b and c, are null.  Pieces of text end at punctuation and line ends; words are
    compared in lower case (A-Z).  ``first`` is the least place of the phrase, a number
    that is one higher for the phrase one word on.
    """
    pieces = _pieces(docs, group, text)
    shared = docs.sparkSession.sparkContext.broadcast(frequent_slots(pieces, group, least))

    @F.arrow_udf("array<array<boolean>>")
    def frequent(hashes: pa.Array) -> pa.Array:
        flat = hashes.flatten()
        at = pc.fill_null(flat, 0).to_numpy(zero_copy_only=False) >> (_HASH_BITS - _BITMAP_BITS)
        met = (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        both = pa.FixedSizeListArray.from_arrays(pa.array(met & flat.is_valid().to_numpy(zero_copy_only=False)), 2)
        offsets = np.r_[0, np.cumsum(pc.list_value_length(hashes).to_numpy(zero_copy_only=False) // 2)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), both.cast(pa.list_(pa.bool_())))

    known = pieces.withColumn("go", frequent(_hashes(F.col(group), F.col("w"))))
    after = lambda c, k: F.slice(c, k, F.size(c))
    steps = F.arrays_zip(F.col("w").alias("a"), after(F.col("w"), 2).alias("b"), after(F.col("w"), 3).alias("c"), F.col("go").alias("go"))
    placed = known.select(group, "start", F.posexplode(steps).alias("at", "e"))
    second = F.when(F.col("e.go")[0], F.col("e.b"))
    third = F.when(F.col("e.go")[0] & F.col("e.go")[1], F.col("e.c"))
    return placed.groupBy(group, F.col("e.a").alias("a"), second.alias("b"), third.alias("c")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.col("start") + F.col("at")).alias("first")
    )


def compacted_paths(edges: DataFrame, nodes: DataFrame, group: str = "lang") -> DataFrame:
    """``group``, words, n, before, after: the graph's edges, joined along nodes without forks.

    ``edges`` are whole phrases and ``nodes`` (``group``, a, b, n) the counts of word pairs.
    ``words`` is the path, ``n`` its weight, and ``before`` and ``after`` are the counts of
    its first and last node.

    All occurrences of a node without forks stand between the same two words.  The least
    places of its two edges are then neighbours, so paths are runs in the order of places
    and are found in one pass.  Places are cut into stretches, each sorted by one task; a
    path that crosses a cut becomes two.
    """
    count = lambda one, two, name: _small(nodes.select(group, F.col("a").alias(one), F.col("b").alias(two), F.col("n").alias(name)))
    known = edges.join(count("a", "b", "before"), [group, "a", "b"]).join(count("b", "c", "after"), [group, "b", "c"])
    stretch = F.floor(F.col("first") / F.lit(1 << 40))
    order = Window.partitionBy(group, "stretch").orderBy("first", *EDGE)
    last = lambda name: F.lag(name).over(order)
    joined = (
        (last("first") + 1 == F.col("first")) & (last("b") == F.col("a")) & (last("c") == F.col("b"))
        & (last("n") == F.col("n")) & (F.col("before") == F.col("n"))
    )
    marked = known.withColumn("stretch", stretch).withColumn("fork", F.when(joined, 0).otherwise(1))
    runs = marked.withColumn("path", F.sum("fork").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    paths = runs.groupBy(group, "stretch", "path").agg(F.sort_array(F.collect_list(F.struct("first", *EDGE, "before", "after", "n"))).alias("e"))
    words = F.concat(F.array(F.col("e")[0]["a"], F.col("e")[0]["b"]), F.transform("e", lambda e: e["c"]))
    return paths.select(group, words.alias("words"), F.col("e")[0]["n"].alias("n"), F.col("e")[0]["before"].alias("before"), F.element_at("e", -1)["after"].alias("after"))


def _score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * whole^2 / (left * right)), exact beyond 64 bits."""
    exact = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", exact(whole) * exact(whole) * F.lit(1_000_000).cast("decimal(7,0)"), exact(left) * exact(right))


def _best_cut(whole: Column, *cuts: tuple[Column, Column]) -> Column:
    """The lowest-scoring way to cut a phrase in two, the earliest of equals."""
    scored = [F.struct(_score(whole, left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")) for k, (left, right) in enumerate(cuts, 1)]
    return F.least(*scored) if len(scored) > 1 else scored[0]


def mine_phrases(docs: DataFrame, group: str = "lang", text: str = "text", least: int = 10, most_inside: int = 50, top: int = 2000) -> DataFrame:
    """``group``, rank, phrase, a, l, r, n, score: the firmest phrases of two and three words in each group.

    ``a`` counts a phrase, ``l`` and ``r`` its two parts, ``n`` all words of the group.  The
    score is a * a / (l * r) in millionths, where the phrase is cut so that it is lowest.
    Phrases occur at least ``least`` times.  Two words are left out if a phrase of three
    that holds them reaches ``most_inside`` percent of their count.

    A null text is empty and a null group a group of its own; a table without words gives
    no rows.  Rows that repeat count each time.
    """
    path = work_path(docs.sparkSession, "phrase-edges")
    phrase_edges(docs, group, text, least).write.parquet(path)
    edges = docs.sparkSession.read.parquet(path)
    # What flows out of a node, and the pieces that end there.
    pairs = edges.filter("b is not null").groupBy(group, "a", "b").agg(F.sum("n").alias("n"))
    pairs = cut_lineage(pairs.filter(F.col("n") >= least))
    words = edges.groupBy(group, "a").agg(F.sum("n").alias("n"))
    totals = F.broadcast(words.groupBy(group).agg(F.sum("n").alias("total")))
    words = cut_lineage(words.filter(F.col("n") >= least))
    frequent = edges.filter(F.col("c").isNotNull() & (F.col("n") >= least))
    paths = cut_lineage(compacted_paths(frequent, pairs, group))

    # Phrases of three along each path; inside it, a pair occurs as often as the path.
    inner = lambda i: F.when(i == 0, F.col("before")).otherwise(F.col("n"))
    outer = lambda i: F.when(i == F.size("words") - 3, F.col("after")).otherwise(F.col("n"))
    steps = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.struct(
        F.get("words", i).alias("a"), F.get("words", i + 1).alias("b"), F.get("words", i + 2).alias("c"), inner(i).alias("ab"), outer(i).alias("bc")))
    triples = paths.select(group, "n", F.inline(steps))
    # A pair inside a path is part of a phrase as frequent as itself, so only those at forks are left to judge.
    inside = triples.select(group, "n", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))))
    longest = inside.groupBy(group, "a", "b").agg(F.max("n").alias("inside"))
    doubles = pairs.join(_small(longest), [group, "a", "b"], "left").filter(F.coalesce(100 * F.col("inside") < most_inside * F.col("n"), F.lit(True)))

    known = lambda of, name: _small(words.select(group, F.col("a").alias(of), F.col("n").alias(name)))
    triples = triples.join(known("a", "fa"), [group, "a"]).join(known("c", "fc"), [group, "c"])
    doubles = doubles.join(known("a", "fa"), [group, "a"]).join(known("b", "fb"), [group, "b"])
    both = triples.select(group, F.concat_ws(" ", *EDGE).alias("phrase"), F.col("n").alias("a"), _best_cut(F.col("n"), (F.col("fa"), F.col("bc")), (F.col("ab"), F.col("fc"))).alias("cut")).unionByName(
        doubles.select(group, F.concat_ws(" ", "a", "b").alias("phrase"), F.col("n").alias("a"), _best_cut(F.col("n"), (F.col("fa"), F.col("fb"))).alias("cut"))
    )
    scored = both.select(group, "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("cut.score").alias("score"))
    ranked = top_k_per_group(scored, [group], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], top, F.col("phrase"))
    return ranked.join(totals, group).select(group, F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
