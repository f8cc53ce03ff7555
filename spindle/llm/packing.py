"""Packing of token pieces into windows by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def balanced_windows(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Spreads items over windows of near-equal sums; returns each item's window and the sums.

    Every item starts as a partition of its own, all but one window empty.  The two
    partitions with the largest imbalance are merged, fullest windows onto emptiest, until
    one partition is left.
    """
    # A partition: its window sums from large to small, its items, and the place of each item.
    parts = {i: (np.array([n]), np.array([i]), np.zeros(1, np.int64)) for i, n in enumerate(lengths.tolist())}
    heap = [(-n, i) for i, n in enumerate(lengths.tolist())]
    heapq.heapify(heap)
    following = len(parts)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        (sums, items, places), (other_sums, other_items, other_places) = parts.pop(a), parts.pop(b)
        # Windows beyond the arrays are empty: merge onto those first.
        width = min(windows, len(sums) + len(other_sums))
        merged = np.zeros(width, np.int64)
        merged[:len(sums)] = sums
        merged[width - len(other_sums):] += other_sums[::-1]
        order = np.argsort(-merged, kind="stable")
        rank = np.empty(width, np.int64)
        rank[order] = np.arange(width)
        merged = merged[order]
        parts[following] = merged, np.concatenate([items, other_items]), np.concatenate([rank[places], rank[width - 1 - other_places]])
        heapq.heappush(heap, (-int(merged[0] - (merged[-1] if width == windows else 0)), following))
        following += 1
    window = np.zeros(len(lengths), np.int64)
    total = np.zeros(windows, np.int64)
    for sums, items, places in parts.values():
        window[items] = places
        total[:len(sums)] = sums
    return window, total


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each item; the number of windows rises for as long as one exceeds the capacity."""
    if not len(lengths):
        return np.zeros(0, np.int64)
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window, sums = balanced_windows(lengths, windows)
        over = int(sums.max()) - capacity
        if over <= 0:
            return window
        windows += max(1, over * windows // (2 * capacity))


def cut_column(length: Column, capacity: int = 2048) -> Column:
    """Where to cut a document of ``length`` tokens: an array of ``start`` and ``length``.

    Full windows come first.  What is left is one piece, or if it is long one large piece
    and two small ones, which let the windows fill evenly.  No tokens give no piece.
    """
    length = length.cast("long")
    whole = length - length % capacity
    rest = length % capacity
    piece = lambda start, end: F.struct(start.alias("start"), (end - start).alias("length"))
    first, second = whole + F.floor(rest * 0.85), whole + F.floor(rest * 0.95)
    full = F.when(whole > 0, F.transform(F.sequence(F.lit(0).cast("long"), length, F.lit(capacity).cast("long")), lambda start: piece(start, start + capacity))).otherwise(F.array())
    tail = F.when(rest >= 256, F.array(piece(whole, first), piece(first, second), piece(second, length))).when(rest > 0, F.array(piece(whole, length))).otherwise(F.array())
    return F.concat(F.slice(full, 1, (whole / capacity).cast("int")), tail)


def pack_pieces(pieces: DataFrame, length: str = "length", capacity: int = 2048, groups: int | None = None) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces are packed in ``groups``, dealt out by their content, so that no task depends on
    the size of the table; about 1000 pieces shorter than a window make a good group.
    Without a number of groups the pieces are counted first.  A piece that fills a window has it
    alone.  All columns are kept but for earlier ones of the two added names; the
    offsets of a sequence leave no gap.  Rows with a null or non-positive length are
    an error of the caller and fail.
    """
    pieces = pieces.drop("sequence_id", "offset", "_group")
    groups = max(1, groups if groups is not None else round(pieces.count() / 1000))
    names = pieces.columns
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(table: pa.Table) -> pa.Table:
        lengths = table[length].to_numpy().astype(np.int64)
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"a piece must have 1 to {capacity} tokens")
        group = table["_group"][0].as_py()
        full = lengths == capacity
        window = np.zeros(len(lengths), np.int64)
        window[~full] = pack_lengths(lengths[~full], capacity)
        window[full] = np.arange(full.sum()) + (window[~full].max() + 1 if (~full).any() else 0)
        frame = pd.DataFrame({"window": window, "length": lengths})
        offset = frame.groupby("window")["length"].cumsum() - frame["length"]
        out = table.select(names)
        return out.append_column("sequence_id", pa.array(group * (1 << 32) + window)).append_column("offset", pa.array(offset.to_numpy()))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in names]), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, schema)
