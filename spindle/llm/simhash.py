"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

If two fingerprints of ``m`` segments on a ring differ in at most ``t`` bits, then from
some segment on, every chain of the next ``l`` segments differs in at most ``l * t / m``
bits.  The first segments of such a chain must therefore be equal, which gives a join
key; the rest of the chain then rules out most pairs before the full check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.components import connected_components
from spindle.session import cut_lineage

SEGMENTS, SEGMENT_BITS = 8, 8
_CROWD = 64  # fingerprints under one key beyond which they are linked through shared neighbours
_PART = 1 << 16  # shingles summed at a time


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    Letters A-Z count as lower case; a text of fewer words is one shingle, an empty one gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - width], ends[width:]
    bits = np.zeros(64, np.int64)
    for part in range(0, len(starts), _PART):
        shingles = [joined[a:b] for a, b in zip(starts[part:part + _PART].tolist(), ends[part:part + _PART].tolist())]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(shingles))
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(starts), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Fingerprint of each whole text; a null text counts as empty."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t.as_py() or "", shingle_words, seed) for t in batch], pa.int64())

    return simhash.asNondeterministic()(text)


def _within(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` whose closure is that of all distinct fingerprints within ``max_bits``."""
    equal = next(n for n in range(SEGMENTS, 0, -1) if n * max_bits // SEGMENTS == 0)
    turned = lambda r: F.shiftleft("print", r * SEGMENT_BITS).bitwiseOR(F.shiftrightunsigned("print", 64 - r * SEGMENT_BITS)) if r else F.col("print")
    turns = F.array(*[F.struct(F.lit(r).alias("turn"), turned(r).alias("ring")) for r in range(SEGMENTS)])
    keyed = prints.select("print", F.inline(turns)).withColumn("key", F.shiftrightunsigned("ring", 64 - equal * SEGMENT_BITS))
    shared = keyed.groupBy("turn", "key").agg(F.count("*").alias("members")).where("members > 1")
    keyed = cut_lineage(keyed.join(shared, ["turn", "key"]))

    few = keyed.where(F.col("members") <= _CROWD).select("turn", "key", "print", "ring")
    pairs = few.alias("x").join(few.alias("y"), ["turn", "key"]).where("x.print < y.print")
    apart = F.col("x.ring").bitwiseXOR(F.col("y.ring"))
    for chain in range(equal + 1, SEGMENTS):
        pairs = pairs.where(F.bit_count(F.shiftrightunsigned(apart, 64 - chain * SEGMENT_BITS)) <= chain * max_bits // SEGMENTS)
    pairs = pairs.where(F.bit_count(apart) <= max_bits).select(F.col("x.print").alias("a"), F.col("y.print").alias("b"))

    # Crowded keys: two fingerprints are within two bits exactly if some value is within one
    # bit of both.  At most 65 fingerprints meet at a value, so nothing grows with the crowd.
    crowded = keyed.where(F.col("members") > _CROWD).select("print").distinct()
    near = F.array(F.col("print"), *[F.col("print").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")) for i in range(64)])
    met = crowded.select("print", F.explode(near).alias("value")).groupBy("value").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    centre = F.array_min("prints") if max_bits == 2 else F.when(F.array_contains("prints", F.col("value")), F.col("value"))
    stars = met.select(centre.alias("a"), F.explode("prints").alias("b")).where("a <> b")
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and ``component_id``, the
    smallest id that links of at most ``max_bits`` (1 or 2) differing bits reach.
    Documents without words share the fingerprint 0 and are linked like any others.
    Rows are kept as they are, repeated ids included; a null id never names a group
    unless no other id is in it.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    found = cut_lineage(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), fingerprint_column(F.col(f"`{text}`"), shingle_words, seed).alias("fingerprint")))
    prints = found.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first"))
    roots = connected_components(_within(prints, max_bits)).withColumnRenamed("node", "print")
    named = prints.join(roots, "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = cut_lineage(named)
    groups = named.groupBy("component").agg(F.min("first").alias("component_id"))
    group_of = named.join(groups, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return found.join(group_of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_column(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
