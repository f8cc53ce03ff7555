"""Personal data in texts: weak labelers, reliabilities by expectation-maximisation, a span classifier.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers;
those spans always stay.  Wider patterns propose more.  Four labelers vote on every
span: its format, a gazetteer, the words before it and the characters around it.
Expectation-maximisation over the counts of vote patterns estimates how far each
labeler can be trusted, and a logistic regression on the resulting labels decides about
the proposed spans.  All work on texts is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.functions.binding import bind

KINDS = ("email", "ip", "card", "phone")
VOTES = ("format", "gazetteer", "context", "bounds")
YES, NO, ABSTAIN = 1, 0, 2

# Patterns start only where a run of their first characters starts (or the last match
# ended), and never give characters back, so their time is linear in the text.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HOST = r"[A-Za-z0-9-]++"
_DOT = r" ?(?:\(dot\)|\[dot\]|\{dot\}|<dot>| dot )"
_WIDE = {
    # "at" in brackets with any dot, or plain words for both.
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?(?:\(at\)|\[at\]|\{{at\}}|<at>) ?{_HOST}(?:(?:\.|{_DOT} ?){_HOST})++| at {_HOST}(?:{_DOT} ?{_HOST})++)",
    "ip": r"(?<![0-9A-Fa-f:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9A-Za-z+.-])(?<![0-9][ -])(?:\([0-9]{2,5}\) ?|00?[0-9]{1,5}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9A-Za-z]|[ .-][0-9])",
}
# A text without the needle cannot match, which is cheaper to see than by the pattern.
_NEEDLE = {"email": "@", "phone": "+"}
_SPAN = "struct<start: bigint, end: bigint, hit: string, before: string>"
_BLOCK = 256  # matches placed together
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Top-level domains in common use; first digits of card issuers; calling codes and trunk prefixes.
_DOMAINS = r"(?i)(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|uk|us|ca|ch|at|be|pl|se|jp|cn|in|br|mx|au)$"
_ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[47]|3[0689]|35|6011|62|64|65)"
_CALLING = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?0)"
_CUE = r"(?i)(?:mail|contact|write to|reach|phone|tel|tél|call|fax|mobil|cell|number|card|visa|credit|carte|tarjeta|karte|ip|address|server|host|client)[^A-Za-z0-9\n]{0,8}(?:is |me at |us at |at |on |to |from )?$"
_COUNTER_CUE = r"(?i)(?:version|isbn|issn|order|invoice|token|ref|page|section|chapter|license|build|doi|[$€£=#/])[^A-Za-z0-9\n]{0,4}$"


def _matches(text: Column, pattern: str, needle: str | None) -> Column:
    """Every match with its place in code points and the 40 characters before it.

    Texts between matches and matches alternate, so lengths add up to places.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if needle:
        hits = F.when(F.contains(text, F.lit(needle)), hits)
    both = F.when(F.size(hits) > 0, F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit")))
    return F.coalesce(bind(both, _placed), F.expr(f"cast(array() as array<{_SPAN}>)"))


def _placed(pairs: Column) -> Column:
    """Spans of gaps and matches in turn.

    Adding to an array copies it, so spans are placed within blocks first and blocks
    within the text then.
    """
    start = F.struct(F.lit(0).cast("long").alias("place"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("found"))
    start_blocks = F.struct(F.lit(0).cast("long").alias("place"), F.expr(f"cast(array() as array<array<{_SPAN}>>)").alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["place"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("hit"), F.right(pair["gap"], F.lit(40)).alias("before"))
        return F.when(pair["hit"].isNull(), done).otherwise(F.struct(end.alias("place"), F.concat(done["found"], F.array(span)).alias("found")))

    def moved(done: Column, block: Column) -> Column:
        spans = F.transform(block["found"], lambda s: F.struct((s["start"] + done["place"]).alias("start"), (s["end"] + done["place"]).alias("end"), s["hit"].alias("hit"), s["before"].alias("before")))
        return F.struct((done["place"] + block["place"]).alias("place"), F.concat(done["found"], F.array(spans)).alias("found"))

    starts = F.when(F.size(pairs) > 0, F.sequence(F.lit(1), F.size(pairs), F.lit(_BLOCK)))
    blocks = F.transform(starts, lambda first: F.aggregate(F.slice(pairs, first, F.lit(_BLOCK)), start, step))
    return F.aggregate(blocks, start_blocks, moved, lambda done: F.flatten(done["found"]))


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


_HOLDS: dict[str, Callable[[Column], Column]] = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda hit: _passes_luhn(_digits(hit)),
    "phone": lambda hit: F.length(_digits(hit)).between(9, 15),
}


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, YES).when(no, NO).otherwise(ABSTAIN)


def _judge(kind: str, strict: bool) -> Callable[[Column], Column]:
    """Turns a match into a candidate span with its votes."""
    return lambda span: _judged(kind, strict, span)


def _judged(kind: str, strict: bool, span: Column) -> Column:
    hit, before, holds = span["hit"], span["before"], _HOLDS[kind](span["hit"])
    gazetteer = {
        "email": lambda: _vote(hit.rlike(_DOMAINS), F.lit(True)),
        "ip": lambda: _vote(~hit.rlike("^(?:0|127|255)[.]"), F.lit(True)),
        "card": lambda: _vote(_digits(hit).rlike(_ISSUERS), F.lit(True)),
        "phone": lambda: _vote(hit.rlike(_CALLING), F.lit(False)),
    }[kind]()
    stray = {"email": F.lit(True), "ip": F.lit(True), "card": holds, "phone": holds}[kind]
    return F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), (F.lit(strict) & holds).alias("strict"), F.lit(not strict).alias("proposed"),
        _vote(holds if strict else stray, F.lit(True)).alias("format"), gazetteer.alias("gazetteer"),
        _vote(before.rlike(_CUE), before.rlike(_COUNTER_CUE)).alias("context"),
        _vote((before == "") | before.rlike(r"[\s(\[{<\"':;,|]$"), F.lit(True)).alias("bounds"),
    )


def with_candidates(docs: DataFrame, text: str = "text", name: str = "candidates") -> DataFrame:
    """Adds an array of candidate spans with their votes; a null text has none.

    Proposed spans that overlap a strict one of any kind are left out.  Strict patterns
    that fail their check, such as a card number's, only teach the labelers.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    strict = {k: F.transform(_matches(source, _STRICT[k], _NEEDLE.get(k)), _judge(k, True)) for k in KINDS}
    wide = {k: F.transform(_matches(source, p, None), _judge(k, False)) for k, p in _WIDE.items()}
    found = docs.withColumns({f"_strict_{k}": v for k, v in strict.items()} | {f"_wide_{k}": v for k, v in wide.items()})
    found = found.withColumn("_strict", F.concat(*[F.col(f"_strict_{k}") for k in KINDS])).withColumn("_wide", F.concat(*[F.col(f"_wide_{k}") for k in _WIDE]))
    overlaps = lambda w: F.exists("_strict", lambda s: s["strict"] & (s["start"] < w["end"]) & (w["start"] < s["end"]))
    every = F.concat("_strict", F.filter("_wide", lambda w: ~overlaps(w)))
    return found.withColumn(name, every).drop("_strict", "_wide", *[f"_strict_{k}" for k in KINDS], *[f"_wide_{k}" for k in _WIDE])


def fit_span_classifier(found: DataFrame, candidates: str = "candidates", rounds: int = 50) -> np.ndarray:
    """Weights of the span classifier: for each kind, a bias and one weight for each vote and labeler.

    Only counts of vote patterns reach this function's caller, at most 81 for each kind.
    """
    votes = found.select(F.explode(candidates).alias("c")).groupBy("c.kind", *[f"c.{v}" for v in VOTES]).count().toPandas()
    weights = np.zeros((len(KINDS), 1 + 3 * len(VOTES)))
    weights[:, 0] = -2.0
    for kind, rows in votes.groupby("kind"):
        rows = rows.sort_values(list(VOTES))
        cast, n = rows[list(VOTES)].to_numpy(), rows["count"].to_numpy(float)
        given = cast != ABSTAIN
        # Start from the share of labelers in favour.
        truth = ((cast == YES).sum(axis=1) + 0.5) / (given.sum(axis=1) + 1)
        for _ in range(rounds):
            odds = np.log(((n * truth).sum() + 1) / ((n * (1 - truth)).sum() + 1))
            for j in range(len(VOTES)):
                right = [((n * side)[cast[:, j] == YES].sum() + p) / ((n * side)[given[:, j]].sum() + 4) for side, p in ((truth, 3), (1 - truth, 1))]
                odds = odds + np.where(cast[:, j] == YES, np.log(right[0] / right[1]), np.where(cast[:, j] == NO, np.log((1 - right[0]) / (1 - right[1])), 0.0))
            truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        features = np.concatenate([np.ones((len(rows), 1)), *[(cast[:, [j]] == v).astype(float) for j in range(len(VOTES)) for v in (NO, YES, ABSTAIN)]], axis=1)
        # Logistic regression on the estimated truth by Newton steps with a small penalty.
        w, share = np.zeros(features.shape[1]), n / n.sum()
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
            slope = features.T @ (share * (p - truth)) + 1e-3 * w
            curve = (features * (share * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(len(w))
            w = w - np.clip(np.linalg.solve(curve, slope), -3, 3)
        weights[int(kind)] = w
    return weights


def spans_column(candidates: Column, weights: np.ndarray, least: float = 0.5) -> Column:
    """The spans to report, by kind and start: all strict ones and the proposed ones the classifier accepts."""
    table = F.array(*[F.array(*[F.lit(float(w)) for w in row]) for row in weights])

    def accepted(c: Column) -> Column:
        row = F.get(table, c["kind"])
        total = F.get(row, F.lit(0))
        for j, vote in enumerate(VOTES):
            total = total + F.get(row, c[vote] + 1 + 3 * j)
        return c["strict"] | c["proposed"] & (total >= float(np.log(least / (1 - least))))

    kept = F.filter(candidates, accepted)
    return F.array_sort(F.transform(kept, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"), c["strict"].alias("strict"))))


def written_column(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked_column(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("place"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["place"] + 1).cast("int"), (s["start"] - done["place"]).cast("int"))
        fresh = F.struct(s["end"].alias("place"), F.concat(done["parts"], F.array(gap, F.get(names, s["kind"]))).alias("parts"))
        return F.when(s["start"] >= done["place"], fresh).otherwise(F.struct(F.greatest(done["place"], s["end"]).alias("place"), done["parts"].alias("parts")))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["place"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, rest)).otherwise(text)
