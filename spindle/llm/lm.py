"""Language-model scores of documents, learned from a whole corpus in Spark.

Texts are read as words with A-Z in lower case, each ended by a blank, and one more
blank as the end of the text.  The trie of ``spindle.llm.trie`` predicts them byte by
byte, in contexts that cross words.  It is counted and priced as a table of distinct
words and junctions, which grows with the corpus and is joined, never sent around; only
the commonest words and junctions are broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm import trie
from spindle.llm.grams import GramTable
from spindle.session import cut_lineage

SHARED_WORDS = 200_000  # commonest words sent to every task, each of at most 40 bytes
SHARED_JUNCTIONS = 2_000_000  # commonest junctions sent to every task
_FLUSH = 300_000
_JUNCTION_FLUSH = 1 << 22
_WHOLE = b" "  # starts the keys of whole documents; no word holds a blank


def normal_form(text: str) -> tuple[bytes, list[bytes]]:
    """The text as the model sees it, and its words with the empty word as the end."""
    words = text.encode("utf-8", "replace").lower().split() + [b""]
    return b" ".join(words) + b" ", words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())], ["key", "n"])
        counts.clear()
        return out

    links: list[np.ndarray] = []
    weights: list[np.ndarray] = []
    size = 0

    def linked() -> pa.RecordBatch:
        found, at = np.unique(np.concatenate(links), return_inverse=True)
        n = np.bincount(at, np.concatenate(weights), len(found)).astype(np.int64)
        links.clear()
        weights.clear()
        return pa.RecordBatch.from_arrays([trie.junction_keys(found), pa.array(n)], ["key", "n"])

    for batch in batches:
        for text, taught in zip(batch["text"], batch["taught"].to_pylist()):
            normal, words = normal_form(text.as_py() or "")
            links.append(trie.junctions(normal))
            weights.append(np.full(len(words), taught, np.int8))
            size += len(words)
            if size > _JUNCTION_FLUSH:
                yield linked()
                size = 0
            if taught:
                counts.update(words)
            else:
                for word in words:
                    counts.setdefault(word, 0)
            if len(counts) > _FLUSH:
                yield rows()
    yield rows()
    if links:
        yield linked()


def spelled_words(words: DataFrame, block_words: int = 300_000, bucket_grams: int = 300_000) -> DataFrame:
    """Adds ``bits``, the code length by the byte trie, to a table of distinct words and junctions with counts ``n``."""
    blocks = -(-words.count() // block_words) or 1
    words = words.select("key", "n", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))

    def split(table: pa.Table) -> pa.Table:
        grams, home = trie.key_grams(table["key"].to_pylist())
        found, at = np.unique(grams, return_inverse=True)
        n = np.bincount(at, table["n"].to_numpy()[home], len(found))
        return pa.table({"block": pa.array(np.full(len(found), table["block"][0].as_py())), "gram": pa.array(found.astype(np.int64)), "n": pa.array(n.astype(np.int64))})

    by_block = cut_lineage(words.groupBy("block").applyInArrow(split, "block long, gram long, n long"))
    grams = by_block.groupBy("gram").agg(F.sum("n").alias("n"))
    # Contexts that share their last two bytes stay together.
    buckets = -(-by_block.count() // bucket_grams) or 1
    context = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    grams = cut_lineage(grams.withColumn("bucket", F.pmod(F.xxhash64(context), F.lit(buckets))))

    pairs = np.zeros((256, 256))
    short = grams.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toPandas()
    pair = short["pair"].to_numpy().astype(np.int64)
    pairs[pair >> 8, pair & 255] = short["n"]

    def left_out(table: pa.Table) -> pa.Table:
        counted = trie.escape_counts(table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy(), range(trie.GLOBAL, trie.ORDER + 1)).ravel()
        full = np.flatnonzero(counted)
        return pa.table({"place": pa.array(full), "n": pa.array(counted[full])})

    escapes = trie.escape_counts(pair.astype(np.uint64), short["n"].to_numpy(), range(trie.GLOBAL))
    more = grams.groupBy("bucket").applyInArrow(left_out, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    escapes.ravel()[more["place"].to_numpy()] += more["n"].to_numpy()
    probabilities = trie.escape_probabilities(escapes)

    def price(table: pa.Table) -> pa.Table:
        bits = trie.gram_bits(table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy(), pairs, probabilities)
        return pa.table({"gram": table["gram"], "bits": pa.array(bits)})

    priced = by_block.select("block", "gram").join(grams.groupBy("bucket").applyInArrow(price, "gram long, bits double"), "gram")

    def add_up(words: pa.Table, prices: pa.Table) -> pa.Table:
        grams, home = trie.key_grams(words["key"].to_pylist())
        known, bits = prices["gram"].to_numpy().astype(np.uint64), prices["bits"].to_numpy()
        order = np.argsort(known)
        each = bits[order][np.searchsorted(known[order], grams)]
        return pa.table({"key": words["key"], "n": words["n"], "bits": pa.array(np.bincount(home, each, words.num_rows))})

    return words.groupBy("block").cogroup(priced.groupBy("block")).applyInArrow(add_up, "key binary, n long, bits double")


def common_junctions(junctions: DataFrame) -> tuple[GramTable, np.ndarray]:
    """The commonest junctions and their bits, with a last place of no bits for all others."""
    sizes = junctions.where("n > 0").groupBy("n").count().orderBy(F.desc("n")).collect()
    together = np.cumsum([r["count"] for r in sizes])
    enough = int(np.searchsorted(together, SHARED_JUNCTIONS, "right"))
    least = sizes[enough - 1]["n"] if enough else None
    found = junctions.where(F.col("n") >= F.lit(least)).select("key", F.col("bits").cast("float")).toArrow()
    return GramTable(trie.junction_values(found["key"].to_pylist())), np.append(found["bits"].to_numpy(), np.float32(0))


def corpus_scores(docs: DataFrame, taught: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``taught`` is true.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``n_known`` (words seen in the
    taught texts, the end counting as one), ``train_tokens``, ``base_score`` (word
    frequencies with one added to each count) and ``score`` (the model's).  A null text
    counts as empty; repeated rows and ids are scored each for itself.  If nothing was
    taught, every byte costs eight bits.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{taught}`"), F.lit(False)).alias("taught"))
    counted = cut_lineage(rows.select("text", "taught").mapInArrow(_count, "key binary, n long").groupBy("key").agg(F.sum("n").alias("n")))
    is_junction = F.substring("key", 1, 1) == F.lit(trie.JUNCTION)
    sums = counted.where(~is_junction).agg(F.sum("n").alias("total"), F.count_if(F.col("n") > 0).alias("distinct")).collect()[0]
    total, distinct = sums["total"] or 0, sums["distinct"]

    words = cut_lineage(spelled_words(counted))
    base = F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1)))
    words = words.withColumn("base", F.when(~is_junction, base))
    common = words.where(~is_junction & (F.col("n") > 0) & (F.octet_length("key") <= 40)).orderBy(F.desc("n"), "key").limit(SHARED_WORDS).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((common["key"].to_pylist(), common["base"].to_numpy(), common["bits"].to_numpy(), *common_junctions(words.where(is_junction))))
    kind = docs.schema[doc_id].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each document, and one for each of its words and junctions that are not shared."""
        keys, base, bits, links, link_bits = shared.value
        place = {key: i for i, key in enumerate(keys)}
        # The last place stands for words that are not shared.
        base, bits, rest = np.append(base, 0.0), np.append(bits, 0.0), len(keys)
        for batch in batches:
            whole: list[tuple] = []
            apart: list[bytes] = []
            homes: list[np.ndarray] = []
            types = [pa.binary(), pa.int64(), batch["doc_id"].type, pa.int64(), pa.int64(), pa.float64(), pa.float64()]

            def rare() -> pa.RecordBatch:
                nothing = [pa.nulls(len(apart), t) for t in types[2:]]
                out = pa.RecordBatch.from_arrays([pa.array(apart, types[0]), pa.array(np.concatenate(homes)), *nothing], names)
                apart.clear()
                homes.clear()
                return out

            for row, doc, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                normal, words = normal_form(text.as_py() or "")
                at = np.fromiter((place.get(w, rest) for w in words), np.int64, len(words))
                joints = trie.junctions(normal)
                link = links.find(joints)
                found = int((at < rest).sum())
                whole.append((_WHOLE + row.to_bytes(8, "big"), row, doc, len(words), found, float(base[at].sum()), float(bits[at].sum() + link_bits[link].sum(dtype=float))))
                before = len(apart)
                apart += [words[i] for i in np.flatnonzero(at == rest).tolist()]
                apart += trie.junction_keys(joints[link < 0]).to_pylist()
                homes.append(np.full(len(apart) - before, row))
                if len(apart) > _FLUSH:
                    yield rare()
            if whole:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*whole), types)], names)
            if apart:
                yield rare()

    names = ["key", "row", "doc_id", "tokens", "known", "base", "bits"]
    parts = rows.select("row", "doc_id", "text").mapInArrow(add_up, f"key binary, row long, doc_id {kind}, tokens long, known long, base double, bits double")
    known = F.coalesce("known", (~is_junction & (F.col("n") > 0)).cast("long"))
    return (
        parts.join(words.select("key", "n", F.col("base").alias("word_base"), F.col("bits").alias("word_bits")), "key", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("tokens").alias("n_tokens"),
            F.sum(known).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.sum(F.coalesce("base", "word_base")).alias("base_score"),
            (-F.sum(F.coalesce("bits", "word_bits")) * float(np.log10(2))).alias("score"),
        )
        .drop("row")
    )
