"""Sinks for micro-batches that must survive replays.

* :func:`keyed_merge` appends only rows whose key is not stored yet (an anti
  join against the table), so replaying a micro-batch after a failure, or
  receiving a record twice, leaves the table unchanged.
* :func:`merged_records` keeps the counted columns of every record in such a
  table, and :func:`read_counts` counts its rows.
* :func:`delta_counts` appends the per-key counts of each micro-batch tagged
  with its batch id; a replayed batch writes the same rows again, and
  :func:`read_counts` sums each batch once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.sources.tables import read_if_stored


SEQ_BUCKET = "seq_bucket"
SEQ_BUCKET_WIDTH = 1 << 20
#: So many tasks write to a range at most.
WRITERS = 8


def seq_bucket(key: str) -> Column:
    """The storage bucket of a key: consecutive ranges of 2**20 record numbers."""
    return F.floor(F.col(key) / SEQ_BUCKET_WIDTH).cast("bigint")


def keyed_merge(rows: DataFrame, path: str, *keys: str) -> None:
    """Append the rows of ``rows`` whose keys (``seq`` by default) are not yet in the Parquet table at ``path``.

    The table is partitioned by ranges of the last key, a number that grows in the order of
    arrival.  Before the anti join, the stored side is restricted to the ranges this batch touches
    - a short list, fetched to the driver - so Parquet partition pruning keeps
    the cost of a merge proportional to the batch, not to the whole table.  Writers
    are spread by range and a hash of the keys, so each opens few files.
    """
    keys = keys or ("seq",)
    spark = rows.sparkSession
    keyed = rows.withColumn(SEQ_BUCKET, seq_bucket(keys[-1]))
    stored = read_if_stored(spark, path)
    new = keyed
    if stored is not None:
        touched = [r[0] for r in keyed.select(SEQ_BUCKET).distinct().collect()]
        if not touched:
            return
        nearby = stored.select(SEQ_BUCKET, *keys).where(F.col(SEQ_BUCKET).isin(touched))
        new = keyed.join(nearby, [SEQ_BUCKET, *keys], "left_anti")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = new.repartition(parts, SEQ_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(WRITERS)))
    spread.write.mode("append").partitionBy(SEQ_BUCKET).parquet(path)


def read_keyed(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a table written by :func:`keyed_merge`, without its bucket column."""
    return spark.read.parquet(path).select(*columns)


def merged_records(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each micro-batch by ``seq``, whatever the order and number of arrivals."""
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_merge(batch.dropDuplicates(["seq"]), path)

    return write


def delta_counts(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending ``keys + [n, batch_id]`` counts of each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*keys).agg(F.count("*").alias("n")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        counts.write.mode("append").parquet(path)

    return write


def read_counts(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Current totals from a table of records, or of delta counts: each (key, batch) counted once."""
    stored = read_if_stored(spark, path)
    if stored is None:
        return spark.createDataFrame([], schema)
    if "batch_id" not in stored.columns:
        return stored.groupBy(*keys).agg(F.count("*").alias("n"))
    once = stored.dropDuplicates([*keys, "batch_id"])
    return once.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))
