"""The publisher directory: ``(user_id, username)`` accounts.

The directory is read only through its id and handle; no other account field
is ever selected.  It can live in a database (:func:`read_jdbc`) or as a
Parquet data set; joins against it are left to the optimizer, which
broadcasts it only while its measured size stays under the broadcast
threshold and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.stamps import topic_account


def scan(directory: DataFrame) -> DataFrame:
    """All accounts: ``user_id, username`` unchanged."""
    return directory.select("user_id", "username")


def read_jdbc(spark: SparkSession, url: str, table: str = "users_info", num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read the directory table over JDBC, split into ranges of ``user_id``."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(user_id) AS lo, MAX(user_id) AS hi FROM {table}) b", properties=properties or {})
        .first()
    )
    lo, hi = (bounds["lo"] or 0, bounds["hi"] or 0) if bounds else (0, 0)
    return spark.read.jdbc(
        url, table, column="user_id", lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=num_partitions, properties=properties or {},
    ).select("user_id", "username")


def ids(directory: DataFrame) -> DataFrame:
    return directory.select("user_id")


def lookup(directory: DataFrame, requested: DataFrame, column: str = "user_id") -> DataFrame:
    """Accounts whose id is requested at least once (repeats and NULLs in ``requested`` are harmless)."""
    wanted = requested.select(F.col(column).alias("user_id")).where(F.col("user_id").isNotNull())
    return scan(directory).join(wanted, "user_id", "left_semi")


def new_accounts(directory: DataFrame, handles: DataFrame, column: str = "username") -> DataFrame:
    """One new account per handle, with ids above every existing id and distinct from each other.

    Ids are ``max(user_id) + 1 + monotonically_increasing_id()``: unique without
    a global sort, stable for a given input partitioning.  Only the current
    largest id (one number) is fetched to the driver.
    """
    top = directory.agg(F.max("user_id")).first()[0] or 0
    numbered = handles.select(F.col(column).alias("username"), F.monotonically_increasing_id().alias("_n"))
    return numbered.select((F.lit(int(top)) + 1 + F.col("_n")).alias("user_id"), "username")


def append(directory: DataFrame, handles: DataFrame, path: str, column: str = "username") -> DataFrame:
    """Register ``handles`` in the Parquet directory at ``path`` and return the directory afterwards.

    Existing rows are never rewritten: new accounts are appended as new files.
    """
    spark = directory.sparkSession
    new_accounts(directory, handles, column).write.mode("append").parquet(path)
    return spark.read.parquet(path).select("user_id", "username")


def append_jdbc(handles: DataFrame, url: str, table: str = "users_info", column: str = "username",
                properties: dict[str, str] | None = None) -> None:
    """Register ``handles`` in a database directory; the database's identity column assigns the ids.

    Only the handle is written, so existing ids are never supplied or changed.
    """
    handles.select(F.col(column).alias("username")).write.jdbc(url, table, mode="append", properties=properties or {})


def topic_counts(log: DataFrame) -> DataFrame:
    """Records per topic with the topic's account id: ``topic, n_records, account_id``."""
    return log.select("seq", "topic").dropDuplicates(["seq"]).groupBy("topic").agg(F.count("*").alias("n_records")).withColumn(
        "account_id", topic_account(F.col("topic"))
    )


def unregistered_topics(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Topics whose account has no directory row: ``topic, n_records`` (malformed records included)."""
    counts = topic_counts(log)
    accounts = directory.select(F.col("user_id").alias("account_id"))
    return counts.join(accounts, "account_id", "left_anti").select("topic", "n_records")
