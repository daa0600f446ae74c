"""CSV outputs that are replaced as a whole without deleting anything.

Each write goes to a new version folder below the output path and is then
recorded in an append-only ``_versions`` table; readers take the newest
recorded version.  A replaced output is therefore never visible half-written,
and earlier versions stay until a retention job removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# NULL is written as \N so that NULL and the empty string both survive a round trip.
NULL_MARK = "\\N"


def write(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header row as the new current version; returns the version folder."""
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/v-{version}"
    df.write.option("header", "true").option("nullValue", NULL_MARK).csv(folder)
    spark.createDataFrame([(version, folder)], "version STRING, folder STRING").write.mode("append").parquet(
        f"{path}/_versions"
    )
    return folder


def current_folder(spark: SparkSession, path: str) -> str:
    latest = spark.read.parquet(f"{path}/_versions").agg(F.max_by("folder", "version")).first()
    return latest[0]


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current version with the given schema."""
    reader = spark.read.option("header", "true").option("nullValue", NULL_MARK).schema(schema)
    return reader.csv(current_folder(spark, path))
