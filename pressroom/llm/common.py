"""Small helpers shared by the language-model data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.session import fresh_path
from pressroom.sources.tables import read_table


def columns_of(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a table; any other columns it has are left unread."""
    return read_table(spark, folder, table).select(*columns)


def all_columns(df: DataFrame) -> list[Column]:
    """The columns of ``df``, quoted, so that a name may hold dots."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then start from files that every executor can read again, so a
    lost executor never repeats the work that made them.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup batches that are sorted by ``key`` so that no group is cut by a batch's end.

    One call handles the many small groups of a partition together, at most a
    batch and one group at a time.
    """
    held: list[pd.DataFrame] = []
    for rows in batches:
        if rows.empty:
            continue
        last = rows[key].iloc[-1]
        ended = int(rows[key].ne(last).sum())
        if ended or held and held[-1][key].iloc[-1] != last:
            yield pd.concat([*held, rows.iloc[:ended]], ignore_index=True)
            held = []
        held.append(rows.iloc[ended:])
    if held:
        yield pd.concat(held, ignore_index=True)
