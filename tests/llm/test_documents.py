"""Document operators on small rows made up for the tests, against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.llm import digest, encoding, language, lm, packing, pii, simhash, tokens, toxicity, trie
from spindle.llm.components import connected_components
from spindle.llm.forest import near_duplicate_vectors
from spindle.llm.grams import packed
from spindle.llm.neighbours import with_next

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", "   ", "a", "x\x1cy !\x1c x", "a  \n\n x", "İstanbul ΣΑΣ σας'LL", "<|endoftext|>x <|startoftext|>", "é ́x 中文 3４", "\x85a\x0b\x0cb ", "• a•b ••", "a​b  c", "w " * 5000, "y" * 3000, "word... don't, x's' <|endoftext|>. a<|endoftext|> = \u0338 x=\u0338 \u212a.", "\x1c"]


def table(spark, texts, **more):
    """Documents numbered from 0, with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1.0, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    kinds = {str: "string", int: "int"}
    extra = "".join(f", {k} {kinds[type(next(x for x in v if x is not None))]}" for k, v in more.items())
    return spark.createDataFrame(rows, "doc_id long, text string, word string, score double" + extra)


@pytest.mark.parametrize("name, count", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_tokens_equal_the_tokenizer(spark, monkeypatch, name, count):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, name)
    plain = Tokenizer.from_file(path)
    wanted = [plain.encode(t or "", add_special_tokens=False).ids for t in ODD]
    docs = table(spark, ODD)
    if count:
        got = docs.select("doc_id", tokens.token_count_column(docs, F.col("text"), path).alias("n")).orderBy("doc_id").collect()
        assert [r["n"] for r in got] == list(map(len, wanted))
        return
    for block_bytes, bucket_bytes in ((4_000_000, 64_000_000), (500, 900)):
        monkeypatch.setattr(encoding, "_BUCKET_BYTES", bucket_bytes)
        ids = encoding.encode_documents(docs, path, block_bytes=block_bytes)
        got = ids.select("doc_id", "ids", tokens.text_columns(docs, F.col("ids"), path)["text"].alias("back")).orderBy("doc_id").collect()
        assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == wanted
        assert [r["back"] for r in got] == [plain.decode(i, skip_special_tokens=False) for i in wanted]
    assert encoding.encode_documents(docs.limit(0), path).count() == 0


def test_packing_is_whole_and_gapless(spark):
    sizes = [1, 2, 2047, 2048, 2049, 700, 700, 700, 90000, 255, 256]
    docs = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, tokens long")
    pieces = docs.select("doc_id", F.inline(packing.cut_column(F.col("tokens"))))
    packed = packing.pack_pieces(pieces).toPandas()
    for doc, rows in packed.groupby("doc_id"):
        rows = rows.sort_values("start")
        assert rows.start.tolist() == [0, *rows.length.cumsum().tolist()[:-1]] and rows.length.sum() == sizes[doc]
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.offset.tolist() == [0, *rows.length.cumsum().tolist()[:-1]] and rows.length.sum() <= 2048
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_windows_are_nearly_equal():
    lengths = np.random.default_rng(3).integers(1, 700, 400)
    window, sums = packing.balanced_windows(lengths, 60)
    assert np.bincount(window, lengths, 60).tolist() == sums.tolist()
    assert sums.max() - sums.min() < 0.02 * sums.mean()
    assert np.bincount(packing.pack_lengths(lengths, 2048), lengths).max() <= 2048


def reachable(n, linked):
    """Smallest number reachable from each of 0..n-1."""
    low = list(range(n))
    for _ in range(n):
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("crowd", [1, 64])
def test_fingerprint_links_equal_brute_force(spark, monkeypatch, crowd):
    # With a crowd of one, every link runs through shared neighbours.
    monkeypatch.setattr(simhash, "_CROWD", crowd)
    rng = np.random.default_rng(5)
    start = rng.integers(-(2**63), 2**63, 40)
    prints = sorted({int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in start for a, b in rng.integers(0, 62, (4, 2))})
    near = lambda a, b: ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2
    want = reachable(len(prints), [(a, b) for a in range(len(prints)) for b in range(a) if near(a, b)])
    edges = simhash._within(spark.createDataFrame([(p,) for p in prints], "print long"), 2)
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    place = {p: i for i, p in enumerate(prints)}
    assert [place[found.get(p, p)] for p in prints] == want


def test_near_duplicates_of_odd_rows(spark):
    texts = ["The cat sat on the mat today", "the cat  sat on\nthe mat TODAY", None, "", "one two", *ODD]
    rows = simhash.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    assert rows[1]["component_id"] == 0 and rows[3]["component_id"] == 2 and rows[2]["fingerprint"] == 0
    assert simhash.near_duplicates(table(spark, ["a"]).limit(0)).count() == 0


def test_components_follow_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 5), (5, 7), (9, 9)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 5: 5, 7: 5}


def test_digests_tell_edits_from_other_texts():
    first = "".join(f"the {w} of {w}s " for w in ("harbour", "lantern", "meadow", "copper", "violin") * 20)
    edited, other = first[:-300] + "x" * 300, "".join(f"0x{i * 7919:x}; " for i in range(400))
    rows = np.stack([np.frombuffer(bytes.fromhex(digest.digest(t)), np.uint8) for t in (first, edited, other, first)])
    near = digest.likeness(rows[:1].repeat(4, 0), rows)
    assert near[0] == near[3] == 1 and near[1] > near[2]
    assert all(digest.digest(t or "") == digest.digest(t or "") for t in ODD)


def test_next_rows_cross_ranges(spark):
    docs = spark.createDataFrame([(i * 3, f"t{i}") for i in range(50)], "doc_id long, text string")
    got = {r["doc_id"]: r["next_text"] for r in with_next(docs, "doc_id", ["text"]).collect()}
    assert got == {i * 3: f"t{(i - 1) % 50}" for i in range(50)}
    assert with_next(docs.limit(0), "doc_id", ["text"]).count() == 0


def test_language_of_held_out_texts(spark):
    lines = {"en": "the ship left the harbour with the morning tide and the wind", "de": "das schiff verliess den hafen mit der flut und dem wind am morgen", "fr": "le navire a quitté le port avec la marée du matin et le vent"}
    rows = [(" ".join(line.split()[i:] + line.split()[:i]), name) for name, line in lines.items() for i in range(8)]
    model = language.fit_language_model(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    docs = table(spark, ["the wind and the ship", "der wind und das schiff", "le vent et la marée", "123 !", None, ""])
    got = docs.select("doc_id", language.language_column(docs, F.col("text"), model).alias("f")).orderBy("doc_id").collect()
    assert [r["f"]["lang"] for r in got] == ["en", "de", "fr", "und", "und", "und"]
    assert all(0 <= r["f"]["score"] <= 1 for r in got)
    text = "the wind".encode() * 50
    assert model.code_lengths(text) == pytest.approx(model.batch_code_lengths([b"zz", text])[1])


def test_every_language_is_learned(spark):
    finnish = "laiva lähti satamasta aamulla tuulen ja vuoroveden mukana "
    rows = [(finnish * 1000, "fi")] + [("the ship left the harbour with the morning tide", "en")] * 2000 + [(f"das schiff verliess den hafen am morgen {i}", "de") for i in range(50)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_bytes=300)
    assert model.languages == ["de", "en", "fi"]
    assert [found for found, _ in model.predict([finnish, "the harbour", "das schiff"])] == ["fi", "en", "de"]


def test_toxicity_finds_the_marked_word(spark):
    # Made-up labels: texts with the invented insult "grobnik" are toxic.
    rng = np.random.default_rng(1)
    words = ["lamp", "river", "stone", "cloud", "paper", "green", "early", "seven"]
    texts = [" ".join(rng.choice(words, 12)) + (" you grobnik" if i % 4 == 0 else "") for i in range(400)]
    model = toxicity.fit_toxicity_model(table(spark, texts, label=[int(i % 4 == 0) for i in range(400)]))
    docs = table(spark, ["a GROBNIK on the river", "lamp and stone", None, ""])
    got = [r["s"] for r in docs.select(toxicity.toxicity_column(docs, F.col("text"), model).alias("s")).collect()]
    assert got[0] > 0.5 > max(got[1:]) and min(got) >= 0
    assert toxicity.fit_toxicity_model(table(spark, ["a"], label=[1])).score("a") > 0.5


def test_corpus_scores(spark):
    texts = ["the cat sat", "The dog sat  down", "a cat", None, "zebra cat", "the cat sat"]
    taught = [1, 1, 1, 1, 0, None]
    got = lm.corpus_scores(table(spark, texts, taught=taught).withColumn("taught", F.col("taught") == 1), "taught").orderBy("doc_id").collect()
    words = [(t or "").lower().split() + [""] for t in texts]
    seen = Counter(w for ws, t in zip(words, taught) if t for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    assert [r["n_tokens"] for r in got] == list(map(len, words))
    assert [r["n_known"] for r in got] == [sum(w in seen for w in ws) for ws in words]
    assert {r["train_tokens"] for r in got} == {total}
    assert [r["base_score"] for r in got] == pytest.approx([sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in ws) for ws in words])
    assert got[4]["score"] < got[2]["score"] < 0


def plain_bits(text, taught):
    """Code length of a text by contexts of up to five bytes, kept as plain dictionaries."""
    seen = [Counter() for _ in range(trie.ORDER + 1)]
    grams = lambda t: packed(np.frombuffer(bytes(4) + b" " + lm.normal_form(t)[0], np.uint8), trie.ORDER + 1)[5:].tolist()
    for gram in (g for t in taught for g in grams(t)):
        for k in range(trie.ORDER + 1):
            seen[k][gram & (1 << 8 * (k + 1)) - 1] += 1
    keys, counts = (np.array(c, d) for c, d in zip(zip(*seen[-1].items()), (np.uint64, float)))
    escapes = trie.escape_probabilities(trie.escape_counts(keys, counts, range(trie.ORDER + 1)))
    followers = [{} for _ in seen]
    for k, level in enumerate(seen):
        for gram, n in level.items():
            followers[k].setdefault(gram >> 8, {})[gram & 255] = n
    bits = 0.0
    for gram in grams(text):
        excluded = {}
        for k in range(trie.ORDER, -1, -1):
            here = followers[k].get(gram >> 8 & (1 << 8 * k) - 1, {})
            free = {b: n for b, n in here.items() if b not in excluded}
            if free:
                size, new = (int(trie.size_class(np.array([float(v)]))[0]) for v in (sum(free.values()), len(free)))
                escape = escapes[k, size, new]
                if gram & 255 in free:
                    bits -= math.log2((1 - escape) * free[gram & 255] / sum(free.values()))
                    break
                bits -= math.log2(escape)
            excluded = here
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_scores_equal_plain_contexts_for_taught_and_new_texts(spark):
    rng = np.random.default_rng(4)
    words = ["lamp", "river", "riverbank", "early", "earlier", "paper", "7", "İz"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 25))) for _ in range(60)] + ["early riverboat", "", None, "ζ paper", "lamp " * 3000]
    taught = [i % 3 > 0 for i in range(len(texts))]
    docs = table(spark, texts, taught=[int(t) for t in taught]).withColumn("taught", F.col("taught") == 1)
    got = lm.corpus_scores(docs, "taught").orderBy("doc_id").collect()
    lessons = [t or "" for t, known in zip(texts, taught) if known]
    wanted = [-plain_bits(t or "", lessons) * math.log10(2) for t in texts]
    assert [r["score"] for r in got] == pytest.approx(wanted, rel=1e-5)
    assert lm.corpus_scores(docs.limit(0), "taught").count() == 0


def test_scores_depend_on_word_order(spark):
    rng = np.random.default_rng(3)
    pairs = ["silver lamp", "quiet river", "early train", "green paper", "seven stones"]
    texts = [" ".join(rng.choice(pairs, 9)) for _ in range(200)] + ["green paper early train", "paper green train early"]
    docs = table(spark, texts).withColumn("taught", F.col("doc_id") < 200)
    kept, turned = [r["score"] for r in lm.corpus_scores(docs, "taught").orderBy("doc_id").collect()[200:]]
    assert kept > turned + 3


def test_junctions_and_words_hold_each_byte_once():
    normal, words = lm.normal_form("A cat  sat\non the harbour wall\x00 of İstanbul")
    keys = trie.junction_keys(trie.junctions(normal)).to_pylist() + words
    grams, home = trie.key_grams(keys)
    assert sorted(grams) == sorted(packed(np.frombuffer(bytes(4) + b" " + normal, np.uint8), trie.ORDER + 1)[5:])
    assert home.max() < len(keys)


def test_rare_junctions_are_priced_alike(spark, monkeypatch):
    docs = table(spark, ["the cat sat on the mat", "the dog sat on a cat", "a dog on the cat"]).withColumn("taught", F.col("doc_id") < 2)
    scores = lambda: [r["score"] for r in lm.corpus_scores(docs, "taught").orderBy("doc_id").collect()]
    whole = scores()
    monkeypatch.setattr(lm, "SHARED_JUNCTIONS", 1)
    assert scores() == pytest.approx(whole, rel=1e-5)


def test_strict_and_masked_personal_data(spark):
    # Made-up addresses and numbers.
    texts = ["é😀 jo@x.com😀1.2.3.4", "a@b.c_x@y.z 256.1.1.1", "4111 1111 1111 1111, 4111111111111112", "+1 (788) 555-0037)", "nothing at 12:30", None, "9" * 5000]
    found = pii.with_candidates(table(spark, texts))
    rows = found.withColumn("spans", pii.spans_column(F.col("candidates"), pii.fit_span_classifier(found)))
    got = rows.select(pii.written_column(F.col("spans")).alias("s"), pii.masked_column(F.col("text"), F.col("spans")).alias("m")).collect()
    assert [r["s"] for r in got] == ["email:3:11,ip:12:19", "email:0:5,email:5:11", "card:0:19", "phone:0:17", "", "", ""]
    assert got[0]["m"] == "é😀 [EMAIL]😀[IP]" and got[5]["m"] is None


def test_places_in_texts_full_of_addresses(spark):
    # Made-up addresses; more than one block of matches, with text before, between and after.
    texts = ["é " + " 😀, ".join(f"u{i}@example{i % 7}.org" for i in range(n)) + " end" for n in (255, 256, 257, 20000)]
    found = pii.with_candidates(table(spark, texts)).orderBy("doc_id")
    for text, row in zip(texts, found.select(F.transform("candidates", lambda c: F.concat_ws(":", c["start"], c["end"])).alias("places")).collect()):
        assert row["places"] == [f"{m.start()}:{m.end()}" for m in re.finditer(r"[a-z0-9]+@[a-z0-9]+[.]org", text)]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 300)] + 0.2 * rng.normal(size=(300, 16))).astype("float32").tolist()
    vectors[5] = vectors[6]
    labels = [i % 2 for i in range(300)]
    labels[6] = labels[5]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 3, [None] + [1.0] * 15]
    rows = [(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels))] + [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, vectors[0], None)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), leaf_rows=50).orderBy("vec_id").collect()
    units = np.array(vectors, float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    assert [r["n_links"] for r in got[:300]] == (near.sum(axis=1) - 1).tolist()
    assert [r["component_id"] for r in got[:300]] == reachable(300, np.argwhere(near).tolist())
    assert [(r["n_links"], r["component_id"]) for r in got[300:]] == [(0, r["vec_id"]) for r in got[300:]]
