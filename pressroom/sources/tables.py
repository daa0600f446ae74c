"""Named input tables.

A *table folder* holds one Parquet data set per table, named ``<table>.parquet``:

* ``article_log``  - the published log: ``seq, topic, log_partition, log_offset, log_time, value``
* ``topical_log``  - a log of the same columns whose articles are worded by theme
* ``upload_files`` - uploaded article files: ``path, body, user_id, received_at``
* ``submissions``  - web form posts
* ``publishers``   - the publisher directory: ``user_id, username``
* ``stop_words``, ``lemmas``, ``lexicon``, ``category_names`` - fixed dictionaries
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ARTICLE_LOG = "article_log"
TOPICAL_LOG = "topical_log"
UPLOAD_FILES = "upload_files"
SUBMISSIONS = "submissions"
PUBLISHERS = "publishers"
STOP_WORDS = "stop_words"
LEMMAS = "lemmas"
LEXICON = "lexicon"
CATEGORY_NAMES = "category_names"

TABLES = (ARTICLE_LOG, TOPICAL_LOG, UPLOAD_FILES, SUBMISSIONS, PUBLISHERS, STOP_WORDS, LEMMAS, LEXICON, CATEGORY_NAMES)

ARTICLE_LOG_SCHEMA = (
    "seq BIGINT, topic STRING, log_partition INT, log_offset BIGINT, log_time TIMESTAMP_NTZ, value STRING"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from a table folder."""
    return spark.read.parquet(table_path(folder, name))


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there.  Any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition an input that arrives in fewer splits than the cluster has cores.

    A table stored as a few unsplittable files (one row group each) would
    otherwise run everything up to its first shuffle in a handful of tasks.
    Partitioning by the table's key is the partitioning the first
    de-duplication or grouping on that key needs anyway, so it costs no extra
    exchange; inputs that already come in enough splits are left as they are.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores, key)
    return df


def article_log(spark: SparkSession, folder: str) -> DataFrame:
    return spread_by_key(read_table(spark, folder, ARTICLE_LOG), "seq")


def topical_log(spark: SparkSession, folder: str) -> DataFrame:
    return spread_by_key(read_table(spark, folder, TOPICAL_LOG), "seq")


def upload_files(spark: SparkSession, folder: str) -> DataFrame:
    return spread_by_key(read_table(spark, folder, UPLOAD_FILES), "path")


def submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SUBMISSIONS)


def publishers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PUBLISHERS)


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STOP_WORDS)


def lemmas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEMMAS)


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEXICON)


def category_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATEGORY_NAMES)
