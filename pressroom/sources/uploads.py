"""Reading a folder of upload files.

Each file is one upload: its whole text is the body, its path the identity and
its modification time the arrival time (so re-reading the same files yields the
same stamps).  The uploading account comes from the folder layout
``.../user_id=<id>/<file>``; files outside such a folder have no account.
Whole-text reading keeps one file in one row, so very large files should be
split by the uploader or sent as JSON Lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_upload_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``path, body, user_id, received_at`` for every file below ``folder``."""
    raw = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
        .text(folder, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("_modified"),
        )
    )
    account = F.regexp_extract("path", r"/user_id=(-?\d+)/", 1)
    return raw.select(
        "path", "body",
        F.when(account != "", account.cast("bigint")).alias("user_id"),
        F.col("_modified").cast("timestamp_ntz").alias("received_at"),
    )
