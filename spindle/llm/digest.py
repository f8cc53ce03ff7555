"""Document fingerprints that stay alike when a text is edited: quartile bucket digests.

Every byte triplet within a sliding window of five bytes is hashed into one of 256
buckets.  The digest records for each bucket in which quartile its count lies, and the
text's length on a logarithmic scale.  Two digests are compared bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
_PART = 1 << 18  # bytes hashed at a time, to stay in cache
# Distances between the three bytes of each triplet counted for a window.
_TRIPLETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))


def bucket_counts(data: bytes) -> np.ndarray:
    """How many hashed triplets fall into each bucket; the text is followed by four zero bytes."""
    counts = np.zeros(BUCKETS, np.int64)
    whole = np.frombuffer(data + bytes(4), np.uint8)
    for start in range(0, len(data), _PART):
        part = whole[start:start + _PART + 4].astype(np.uint32)
        size = len(part) - 4
        first = part[:size]
        for i, (second, third) in enumerate(_TRIPLETS):
            mixed = first + (part[second:second + size] << np.uint32(8)) + (part[third:third + size] << np.uint32(16)) + np.uint32(i << 24)
            mixed *= np.uint32(2654435761)
            mixed >>= np.uint32(24)
            counts += np.bincount(mixed, minlength=BUCKETS)
    return counts


def digest(text: str) -> str:
    """Two hexadecimal digits of length, then two bits for each bucket."""
    data = text.encode("utf-8", "replace")
    counts = bucket_counts(data)
    quartiles = np.quantile(counts, [0.25, 0.5, 0.75])
    levels = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = levels[:, 0] | levels[:, 1] << 2 | levels[:, 2] << 4 | levels[:, 3] << 6
    length = min(255, round(8 * np.log2(len(data) + 1)))
    return bytes([length, *packed.tolist()]).hex()


def likeness(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for those as far apart as unrelated ones or further.

    ``first`` and ``second`` hold one digest per row as bytes.  Opposite quartiles count
    double; unrelated texts differ by 1.5 per bucket on average.
    """
    levels = lambda rows: np.stack([rows[:, 1:] >> s & 3 for s in (0, 2, 4, 6)], axis=2).astype(np.int16)
    apart = np.abs(levels(first) - levels(second))
    apart = (apart + 3 * (apart == 3)).sum(axis=(1, 2)) / (1.5 * BUCKETS)
    length = np.abs(first[:, 0].astype(np.int16) - second[:, 0]) / 64
    return np.clip(1 - apart - length, 0, 1)


def digest_column(text: Column) -> Column:
    """Digest of each whole text; null counts as empty."""

    @F.arrow_udf("string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([digest(t.as_py() or "") for t in batch], pa.string())

    return digests.asNondeterministic()(text)


def likeness_column(first: Column, second: Column) -> Column:
    """Likeness of two digests from 0 to 1; null if either is null."""

    @F.arrow_udf("double")
    def compare(first: pa.Array, second: pa.Array) -> pa.Array:
        rows = [(a, b) for a, b in zip(first.to_pylist(), second.to_pylist())]
        full = [i for i, (a, b) in enumerate(rows) if a is not None and b is not None]
        out: list[float | None] = [None] * len(rows)
        if full:
            sides = [np.frombuffer(bytes.fromhex("".join(rows[i][k] for i in full)), np.uint8).reshape(len(full), -1) for k in (0, 1)]
            for i, value in zip(full, likeness(*sides).tolist()):
                out[i] = value
        return pa.array(out, pa.float64())

    return compare(first, second)
