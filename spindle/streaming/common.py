"""Stream sources and the append-only table of per-batch counts shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.session import path_exists
from spindle.sources.tables import SCHEMAS


def read_line_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of Parquet files landing anywhere below ``source``, with the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def distinct_lines(stream: DataFrame, key: str) -> DataFrame:
    """The first delivery of each ``key``, however late it arrives.

    No watermark limits how long keys are remembered, since one would also drop first
    deliveries behind it.  The state holds one key per line; on large streams keep it on
    disk with the RocksDB state store.
    """
    return stream.dropDuplicates([key])


def counts_sink(path: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that counts the rows of each micro-batch by ``keys``.

    Each micro-batch has its own folder, which a repeated batch replaces, so that a
    restart counts nothing twice and no stored counts are ever read or rewritten.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
        counts.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_counts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The counts of all micro-batches so far; a key has a row for each batch that held it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def start(writer, checkpoint: str, trigger_once: bool):
    """Starts a stream writer; with ``trigger_once`` it stops after all that has arrived."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()
