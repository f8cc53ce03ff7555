"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the space at random directions again and again; a vector close to a
split goes to both sides.  Vectors that share a leaf of any tree are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.components import connected_components
from spindle.session import cut_lineage

_BLOCK = 1024  # vectors compared with each other at a time


class Tree:
    """Directions and thresholds of one tree in heap order: node i has the children 2i+1 and 2i+2."""

    def __init__(self, sample: np.ndarray, depth: int, rng: np.random.Generator):
        self.depth = depth
        self.directions = rng.normal(size=((1 << depth) - 1, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.thresholds = np.zeros(len(self.directions))
        inside = {0: np.arange(len(sample))}
        for node, direction in enumerate(self.directions):
            rows = inside.pop(node, np.zeros(0, np.int64))
            along = sample[rows] @ direction
            self.thresholds[node] = np.median(along) if len(rows) else 0.0
            inside[2 * node + 1], inside[2 * node + 2] = rows[along < self.thresholds[node]], rows[along >= self.thresholds[node]]

    def leaves(self, units: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves; a row within ``spill`` of a threshold reaches both sides."""
        rows, nodes = np.arange(len(units)), np.zeros(len(units), np.int64)
        for _ in range(self.depth):
            along = np.einsum("ij,ij->i", units[rows], self.directions[nodes]) - self.thresholds[nodes]
            left, right = along < spill, along >= -spill
            rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
        return rows, nodes


def units_of(vectors: list) -> np.ndarray:
    out = np.array(vectors, np.float64)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def close_pairs(units: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with a cosine of at least ``least``, block by block."""
    for i in range(0, len(units), _BLOCK):
        for j in range(i, len(units), _BLOCK):
            a, b = np.nonzero(units[i:i + _BLOCK] @ units[j:j + _BLOCK].T >= least - 1e-9)
            keep = a + i < b + j
            a, b = a[keep] + i, b[keep] + j
            # A product of whole matrices rounds differently from case to case; decide row by row.
            exact = np.einsum("ij,ij->i", units[a], units[b]) >= least
            yield a[exact], b[exact]


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.93, trees: int = 10, leaf_rows: int = 1000, spill: float = 0.02, sample_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``least``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (smallest id that links reach).  Vectors that are null, zero, of
    another length than most, or hold null or non-finite numbers link with nothing, nor
    do those with a null label.  Thresholds are medians of a sample of about
    ``sample_rows`` vectors; every vector is indexed.  Equal vectors are compared once.
    """
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").first()
    if widths is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.col("label").isNotNull() & (F.size("vector") == widths["width"]) & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    # Adding zero turns -0.0 into 0.0, so that equal vectors are equal as keys.
    valid = rows.where(sound).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0).cast("float")))
    classes = cut_lineage(valid.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("members")))

    total = classes.count()
    part = min(1.0, sample_rows / max(1, total))
    sample = classes.where(F.pmod(F.xxhash64("first"), F.lit(1 << 30)) < part * (1 << 30)).select("first", "vector").orderBy("first").toPandas()
    depth = int(np.clip(np.log2(max(1, total / leaf_rows)), 0, np.log2(max(1, len(sample) / 8)))) if len(sample) else 0
    points = units_of(sample["vector"].tolist()) if len(sample) else np.zeros((0, widths["width"]))
    shared = vectors.sparkSession.sparkContext.broadcast([Tree(points, depth, np.random.default_rng(seed + i)) for i in range(trees)])

    def to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = units_of(batch["vector"].to_pylist())
            for i, tree in enumerate(shared.value):
                found, leaf = tree.leaves(units, spill)
                places = pa.array([i] * len(found), pa.int32()), pa.array(leaf, pa.int64())
                yield pa.RecordBatch.from_arrays([*places, *[batch[c].take(pa.array(found)) for c in ("label", "first", "vector")]], ["tree", "leaf", "label", "first", "vector"])

    kinds = {f.name: f.dataType.simpleString() for f in classes.schema}
    leaves = classes.select("label", "first", "vector").mapInArrow(to_leaves, f"tree int, leaf long, label {kinds['label']}, first {kinds['first']}, vector {kinds['vector']}")

    def compare(table: pa.Table) -> pa.Table:
        ids = table["first"].combine_chunks()
        found = list(close_pairs(units_of(table["vector"].to_pylist()), least))
        a, b = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    pairs = leaves.groupBy("tree", "leaf", "label").applyInArrow(compare, f"a {kinds['first']}, b {kinds['first']}")
    pairs = cut_lineage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    sizes = classes.select("first", "members")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(sizes, both["b"] == sizes["first"]).groupBy("a").agg(F.sum("members").alias("others"))
    roots = connected_components(pairs)
    groups = classes.join(linked, classes["first"] == linked["a"], "left").join(roots, classes["first"] == roots["node"], "left")
    groups = groups.select("label", "vector", (F.col("members") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    found = valid.join(groups, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone)
