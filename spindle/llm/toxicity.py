"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The features are the character n-grams of a text's words, a space marking each word's
ends, present or absent.  Their log-count ratios between toxic and clean texts come from
all labelled texts; a ratio shrinks by its own standard error, so rare n-grams that say
nothing drop out.  A logistic regression then weighs the scaled features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.session import cut_lineage

SHORTEST, LONGEST = 3, 6
LONGEST_WORD = 60  # characters; longer words are looked at in overlapping windows of this size
_MEMO = 300_000


def word_grams(word: str) -> set[str]:
    """The character n-grams of one word with its ends marked."""
    marked = f" {word} "
    return {marked[i:i + n] for n in range(SHORTEST, LONGEST + 1) for i in range(len(marked) - n + 1)}


def distinct_words(text: str) -> set[str]:
    """Lower-case words; very long ones as overlapping windows that hold the same n-grams."""
    words = set(text.lower().split())
    for long in [w for w in words if len(w) > LONGEST_WORD]:
        words.discard(long)
        step = LONGEST_WORD - LONGEST
        words.update(long[i:i + LONGEST_WORD] for i in range(0, len(long) - LONGEST, step))
    return words


class ToxicityModel:
    """Weights of the selected n-grams and the intercept."""

    def __init__(self, weights: dict[str, float], intercept: float):
        self.grams = {g: i for i, g in enumerate(weights)}
        self.weights = np.fromiter(weights.values(), float, len(weights))
        self.intercept = intercept
        self.memo: dict[str, tuple[int, ...]] = {}
        self.finder = ahocorasick.Automaton()
        for gram, i in self.grams.items():
            self.finder.add_word(gram, i)
        self.finder.make_automaton()

    def features(self, text: str) -> set[int]:
        """Which selected n-grams occur in the text."""
        words = distinct_words(text)
        if len(self.memo) > _MEMO:
            self.memo.clear()
        if not self.grams:
            return set()
        memo, find = self.memo, self.finder.iter
        for word in words:
            if word not in memo:
                memo[word] = tuple({i for _, i in find(f" {word} ")})
        return set().union(*map(memo.__getitem__, words))

    def score(self, text: str) -> float:
        z = self.intercept + float(self.weights[sorted(self.features(text))].sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()

    def rows() -> pa.RecordBatch:
        words = list(counts[0].keys() | counts[1].keys())
        out = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[0][w] for w in words], pa.int64()), pa.array([counts[1][w] for w in words], pa.int64())], ["word", "clean", "toxic"])
        counts[0].clear()
        counts[1].clear()
        return out

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label.as_py()].update(distinct_words(text.as_py()))
            if len(counts[0]) + len(counts[1]) > _MEMO:
                yield rows()
    yield rows()


def _split_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean, toxic = Counter(), Counter()
        for word, c, t in zip(batch["word"].to_pylist(), batch["clean"].to_pylist(), batch["toxic"].to_pylist()):
            for gram in word_grams(word):
                clean[gram] += c
                toxic[gram] += t
        yield pa.RecordBatch.from_arrays([pa.array(list(clean), pa.string()), pa.array(clean.values(), pa.int64()), pa.array([toxic[g] for g in clean], pa.int64())], ["gram", "clean", "toxic"])


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 40_000) -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled documents, chosen by the id they share as ``doc_id``.

    The bound keeps the chosen ids small enough to send to every task, so texts stay where
    they are.
    """
    labels = labels.select("doc_id", "label").where("doc_id is not null and label is not null")
    part = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < part * (1 << 30))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_toxicity_model(labelled: DataFrame, max_features: int = 4096, max_rows: int = 20_000, penalty: float = 1.0) -> ToxicityModel:
    """Learns from columns ``text`` and ``label`` (1: toxic, 0: clean; other rows teach nothing).

    Equal texts with equal labels count once.  The log-count ratios cover every labelled
    text; the ``max_features`` strongest n-grams are kept, and their weights are fitted
    on about ``max_rows`` texts, chosen by content.  With no texts of either kind, every
    text gets the share of toxic rows as its score.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).where("text is not null and label in (0, 1)")
    rows = rows.withColumn("key", F.xxhash64("text")).dropDuplicates(["key", "label"])
    rows = cut_lineage(rows)
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    prior = float(np.log((toxic + 0.5) / (clean + 0.5)))
    if not clean or not toxic:
        return ToxicityModel({}, prior)
    words = rows.select("text", "label").mapInArrow(_label_counts, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    grams = words.mapInArrow(_split_grams, "gram string, clean long, toxic long").groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2.0)) - F.log((F.col("clean") + 1) / F.lit(clean + 2.0))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    strongest = grams.withColumn("ratio", ratio).withColumn("sure", F.abs("ratio") - 3 * error).where("sure > 0").orderBy(F.desc("sure"), "gram").limit(max_features)
    ratios = {r["gram"]: float(np.sign(r["ratio"]) * r["sure"]) for r in strongest.collect()}
    if not ratios:
        return ToxicityModel({}, prior)

    selected = ToxicityModel(ratios, 0.0)

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(selected.features(t)) for t in texts.to_pylist()], pa.list_(pa.int32()))

    part = min(1.0, max_rows / (clean + toxic))
    sample = rows.where(F.pmod("key", F.lit(1 << 30)) < part * (1 << 30)).select("key", "label", present("text").alias("features")).orderBy("key", "label").toPandas()
    return ToxicityModel(*_regress(sample["features"].tolist(), sample["label"].to_numpy(float), ratios, prior, penalty))


def _regress(features: list, labels: np.ndarray, ratios: dict[str, float], prior: float, penalty: float) -> tuple[dict[str, float], float]:
    """Logistic regression on the scaled features by accelerated gradient descent."""
    scale = np.fromiter(ratios.values(), float, len(ratios))
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate([np.asarray(f, np.int64) for f in features] or [np.zeros(0, np.int64)])
    value = scale[column]
    # The largest squared norm of a row bounds the curvature of the loss.
    norms = np.bincount(row, value**2, len(features))
    step = 1 / (0.25 * len(labels) * (1 + norms.mean() * 4) + penalty)
    weights, bias = np.zeros(len(scale)), prior
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(400):
        z = ahead_bias + np.bincount(row, value * ahead[column], len(features))
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        next_weights = ahead - step * (np.bincount(column, value * error[row], len(scale)) + penalty * ahead)
        next_bias = ahead_bias - step * error.sum()
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = next_weights + (pace - 1) / next_pace * (next_weights - weights)
        ahead_bias = next_bias + (pace - 1) / next_pace * (next_bias - bias)
        weights, bias, pace = next_weights, next_bias, next_pace
    return dict(zip(ratios, weights * scale)), float(bias)


def toxicity_column(docs: DataFrame, text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts get the score of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast((dict(zip(model.grams, model.weights.tolist())), model.intercept))
    kept: list[ToxicityModel] = []

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not kept:
            kept.append(ToxicityModel(*shared.value))
        for batch in batches:
            yield pa.array([kept[0].score(t or "") for t in batch.to_pylist()], pa.float64())

    return toxicity.asNondeterministic()(text)
