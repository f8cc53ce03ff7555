"""Postings pages stored so that any one of them can be fetched alone.

A page's word and number choose its shard, one folder of the table.  Inside a shard the
pages lie in order, so a lookup opens one folder and skips all other parts of its files.
The pages of a very common word are spread over all shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.session import shuffle_partitions

SHARDS = 64


def _shard(word: Column, page: Column) -> Column:
    return F.pmod(F.xxhash64(word, page.cast("int")), F.lit(SHARDS)).cast("int")


def write_pages(pages: DataFrame, table: str) -> None:
    """Writes word, page, postings; an existing path raises."""
    placed = pages.withColumn("shard", _shard(F.col("word"), F.col("page")))
    ordered = placed.repartitionByRange(shuffle_partitions(pages.sparkSession), "shard", "word", "page")
    ordered.sortWithinPartitions("shard", "word", "page").write.partitionBy("shard").mode("errorifexists").parquet(table)


def _stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema("word string, page int, postings array<struct<doc: string, tf: bigint>>, shard int").parquet(table)


def read_pages(spark: SparkSession, table: str) -> DataFrame:
    """All pages: word, page, postings."""
    return _stored(spark, table).drop("shard")


def read_page(spark: SparkSession, table: str, word: str, page: int) -> DataFrame:
    """The one page of ``word`` with this number, or no row."""
    here = _shard(F.lit(word), F.lit(page))
    return _stored(spark, table).filter((F.col("shard") == here) & (F.col("word") == word) & (F.col("page") == page)).drop("shard")
