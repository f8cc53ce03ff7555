"""Each document beside its successor, without sorting the whole table in one task."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.session import shuffle_partitions


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` of the row that follows in descending ``order``; the first row follows the last.

    The rows are cut into ranges of ``order``, and the first row of each range is also
    given to the range before it, so every range finds its successors by itself.
    ``order`` should be a unique number; rows that share one, or have none, follow each
    other in any order but stay whole.  A single row follows itself.
    """
    steps = max(2, shuffle_partitions(docs.sparkSession))
    bounds = docs.agg(F.percentile_approx(order, [i / steps for i in range(1, steps)], 10 * steps)).first()[0]
    if bounds is None:
        bounds = []
    bounds = sorted(set(bounds))
    # The number of the range: how many bounds lie below the value; rows without one are last.
    number = F.coalesce(F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(order))), F.lit(0)) if bounds else F.lit(0)
    number = F.when(F.col(order).isNull(), -1).otherwise(number)
    firsts = {r["range"]: r["first"] for r in docs.groupBy(number.alias("range")).agg(F.max(order).alias("first")).collect()}
    ranges = sorted(firsts, reverse=True)
    kept = docs.select(order, *columns, number.alias("_range"), F.lit(False).alias("_extra"))
    if ranges:
        follows = {firsts[r]: ranges[i - 1] for i, r in enumerate(ranges)}
        known = {k: v for k, v in follows.items() if k is not None}
        pairs = docs.sparkSession.createDataFrame(list(known.items()), f"{order} {docs.schema[order].dataType.simpleString()}, _range int") if known else None
        if pairs is not None:
            heads = docs.select(order, *columns).join(F.broadcast(pairs), order)
            # Rows that share the first value would come along more than once; one is enough.
            heads = heads.dropDuplicates([order]) if docs.groupBy(order).count().where("count > 1").limit(1).count() else heads
            kept = kept.unionByName(heads.select(order, *columns, "_range", F.lit(True).alias("_extra")))
    window = Window.partitionBy("_range").orderBy("_extra", F.desc_nulls_last(order))
    following = kept.select("*", *[F.lead(c).over(window).alias(f"next_{c}") for c in columns])
    return following.where("not _extra").drop("_range", "_extra")
