"""Language identification by prediction by partial matching.

Each language has a variable-order tree of byte contexts, learned once and then frozen.
A text's code length under a language is the sum, over its bytes, of the bits that the
longest known context spends on the byte, plus the escape bits of every longer context
that had not seen it (escape method C, without exclusion).  The shortest code wins.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.grams import GramTable, last_bytes, packed

UNDETERMINED = "und"
_PIECE = 1 << 20  # bytes scored at a time


class LanguageModel:
    """Code lengths of bytes in context, for all languages side by side."""

    def __init__(self, samples: dict[str, list[bytes]], order: int = 4):
        self.languages, self.order = sorted(samples), order
        grams = [np.concatenate([packed(np.frombuffer(t, np.uint8), order + 1) for t in samples[name] if t] or [np.zeros(0, np.uint64)]) for name in self.languages]
        self.symbols: list[GramTable] = []
        self.symbol_bits: list[np.ndarray] = []
        self.contexts: list[GramTable] = []
        self.escape_bits: list[np.ndarray] = []
        for k in range(order + 1):
            counted = [np.unique(last_bytes(g, k + 1), return_counts=True) for g in grams]
            keys = np.unique(np.concatenate([g for g, _ in counted])) if counted else np.zeros(0, np.uint64)
            table, contexts = GramTable(keys), GramTable(np.unique(keys >> np.uint64(8)))
            bits = np.zeros((len(keys), len(counted)), np.float32)
            escapes = np.zeros((len(contexts.keys), len(counted)), np.float32)
            shorter = self.symbol_bits[-1][self.symbols[-1].find(last_bytes(keys, k))] if k else np.full_like(bits, 8)
            at = contexts.find(keys >> np.uint64(8))
            for j, (seen, counts) in enumerate(counted):
                home = contexts.find(seen >> np.uint64(8))
                total = np.bincount(home, counts, len(contexts.keys))
                distinct = np.bincount(home, minlength=len(contexts.keys))
                known = total > 0
                escapes[known, j] = -np.log2(distinct[known] / (total + distinct)[known])
                bits[:, j] = shorter[:, j] + escapes[at, j]
                bits[table.find(seen), j] = -np.log2(counts / (total + distinct)[home])
            self.symbols.append(table)
            self.symbol_bits.append(bits)
            self.contexts.append(contexts)
            self.escape_bits.append(escapes)

    def _byte_bits(self, grams: np.ndarray) -> np.ndarray:
        out = np.zeros((len(grams), len(self.languages)), np.float32)
        left = np.arange(len(grams))
        for k in range(self.order, -1, -1):
            keys = last_bytes(grams[left], k + 1)
            found = self.symbols[k].find(keys)
            hit = found >= 0
            out[left[hit]] += self.symbol_bits[k][found[hit]]
            left, keys = left[~hit], keys[~hit]
            if not left.size:
                return out
            context = self.contexts[k].find(keys >> np.uint64(8))
            known = context >= 0
            out[left[known]] += self.escape_bits[k][context[known]]
        out[left] += 8
        return out

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        total = np.zeros(len(self.languages))
        data = np.frombuffer(text, np.uint8)
        for start in range(0, len(data), _PIECE):
            before = min(start, self.order)
            grams = packed(data[start - before:start + _PIECE], self.order + 1)[before:]
            total += self._byte_bits(grams).sum(axis=0, dtype=np.float64)
        return total

    def batch_code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Code lengths of several short texts in one go; contexts never cross a text's start."""
        lengths = np.array([len(t) for t in texts])
        grams = np.concatenate([packed(np.frombuffer(t, np.uint8), self.order + 1) for t in texts] or [np.zeros(0, np.uint64)])
        total = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(lengths)
        if filled.size:
            starts = np.concatenate([[0], np.cumsum(lengths[filled])[:-1]])
            total[filled] = np.add.reduceat(self._byte_bits(grams), starts, axis=0, dtype=np.float64)
        return total

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and confidence of each text; a text without a letter is undetermined.

        The confidence is the winner's share of probability when the evidence of a text
        counts as that of at most 64 bytes, so that long texts do not all reach 1.
        """
        out: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        if not self.languages:
            return out
        spoken = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
        group: list[int] = []
        encoded: list[bytes] = []

        def flush() -> None:
            lengths = self.code_lengths(encoded[0])[None] if len(encoded) == 1 else self.batch_code_lengths(encoded)
            for i, data, bits in zip(group, encoded, lengths):
                best = int(bits.argmin())
                share = 1 / np.exp2((bits[best] - bits) * min(1.0, 64 / len(data))).sum()
                out[i] = (self.languages[best], float(share))
            group.clear()
            encoded.clear()

        size = 0
        for i in spoken:
            data = texts[i].encode("utf-8", "replace")
            if group and size + len(data) > _PIECE:
                flush()
                size = 0
            group.append(i)
            encoded.append(data)
            size += len(data)
        if group:
            flush()
        return out


def fit_language_model(labelled: DataFrame, order: int = 4, sample_bytes: int = 4_000_000, max_doc_bytes: int = 50_000) -> LanguageModel:
    """Learns one context tree per value of ``lang`` from columns ``text`` and ``lang``.

    The trees are fitted on a bounded sample: about ``sample_bytes`` of text over all
    languages together, in equal parts.  Equal texts count once, and of a text longer than
    ``max_doc_bytes`` characters only that many from its start can be taken.  Which texts
    are taken depends on their content only; every language gets at least one.  Rows with
    a null or empty text or a null language teach nothing, nor do languages beyond the
    1000 with the most text.
    """
    rows = labelled.select(F.substring("text", 1, max_doc_bytes).alias("text"), F.col("lang").cast("string").alias("lang")).where("lang is not null and text <> ''")
    rows = rows.withColumn("key", F.xxhash64("text"))
    place = F.pmod("key", F.lit(1 << 30))
    distinct = rows.groupBy("lang", "key").agg(F.max(F.octet_length("text")).alias("size"))
    sizes = distinct.groupBy("lang").agg(F.sum("size").alias("total"), F.min(place).alias("first")).orderBy(F.desc("total"), "lang").limit(1000).collect()
    if not sizes:
        return LanguageModel({}, order)
    share = sample_bytes / len(sizes)
    # The first text is always taken, however small the part.
    last = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], max(r["first"], int(min(1.0, share / r["total"]) * (1 << 30))))])
    samples: dict[str, list[bytes]] = {r["lang"]: [] for r in sizes}
    picked = rows.where(F.col("lang").isin(list(samples))).where(place <= last[F.col("lang")])
    for row in picked.groupBy("lang", "key").agg(F.min("text").alias("text")).toLocalIterator():
        samples[row["lang"]].append(row["text"].encode("utf-8", "replace"))
    return LanguageModel({k: sorted(v) for k, v in samples.items()}, order)


def language_column(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for a text column; null texts are undetermined."""
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))
    kept: list[LanguageModel] = []

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not kept:
            kept.append(pickle.loads(shared.value))
        for batch in batches:
            found = kept[0].predict([t or "" for t in batch.to_pylist()])
            yield pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["lang", "score"])

    # Declared nondeterministic so that a filter on the result does not score texts twice.
    return identify.asNondeterministic()(text)
