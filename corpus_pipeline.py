"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame, which ``run`` writes as Parquet and reads again before the
next step.  All but the last return the columns of ``documents``.  Rows without a
``doc_id`` are dropped first, since no later step could tell them apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm import decontamination, line_dedup, packing, quality, simhash
from pressroom.llm.common import all_columns, columns_of, stored


#: The share of a document's text that must be left without repeated lines.
LEAST_LEFT = 0.2


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = columns_of(spark, folder, "labels", "doc_id", "quality")
    scores = quality.score_quality(docs.select("doc_id", "text"), labels)
    rejected = scores.where(F.col("score") < 0.5).select("doc_id").distinct()
    return docs.where(F.col("doc_id").isNotNull()).join(rejected, "doc_id", "left_anti").select(*all_columns(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one has.

    A document goes if less than ``LEAST_LEFT`` of its text is left: it was a near copy, and what
    remains is scraps that no later step would know for one.
    """
    length = F.length(F.trim("text"))
    left = line_dedup.remove_repeated_lines(docs.select(F.struct(*all_columns(docs)).alias("doc"), "doc_id", "text", length.alias("before")))
    whole = left.where(F.coalesce((F.col("before") == 0) | (length >= LEAST_LEFT * F.col("before")), F.lit(True)))
    return whole.select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*all_columns(docs))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    leaks = decontamination.find_leaks(docs, columns_of(spark, folder, "benchmark", "item_id", "text"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*all_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences, as pieces with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = columns_of(spark, folder, "documents", "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
