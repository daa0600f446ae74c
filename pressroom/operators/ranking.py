"""Ranking helpers.

``rank_all`` numbers every row by a total order without gathering the rows in
one task: a range-partitioned sort is tagged with its partition ids and
materialised (so sizes and ranks come from the same placement), rows are
numbered within their partition, and each partition's offset is the sum of the
sizes before it - a table with one row per partition, small enough to
broadcast.  ``top_k`` first reduces the input with ``orderBy().limit()`` -
planned as a per-partition top-k followed by a merge - and numbers the k
survivors with a window over those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.session import ensure_checkpoint_dir


def rank_all(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order`` (a total order: ties must be broken)."""
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    return df.orderBy(*order).limit(k).withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: str, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group.  Spark inserts a partial group limit before the shuffle."""
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col(name) <= k)
