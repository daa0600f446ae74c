"""Routing and publish stamps.

Every account publishes to its own log topic ``<account id>_topic``.  Posts
without an account go to ``-1_topic`` (web forms) or ``0_topic`` (files).  A
publish batch - one upload file or one form post - is stamped once with
``date_time`` (``yyyy-MM-dd_HH:mm:ss``), ``news_id`` (``<topic>_<date_time>``)
and ``publisher_id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FORM_FALLBACK_ID = -1
FILE_FALLBACK_ID = 0


def account_or(user_id: Column, fallback: int) -> Column:
    return F.coalesce(user_id.cast("bigint"), F.lit(fallback).cast("bigint"))


def topic_for(user_id: Column, fallback: int) -> Column:
    return F.concat(account_or(user_id, fallback).cast("string"), F.lit("_topic"))


def stamp_time_text(ts: Column) -> Column:
    """A TIMESTAMP_NTZ as ``yyyy-MM-dd_HH:mm:ss``, seconds truncated, independent of the session zone."""
    text = ts.cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("_"), F.substring(text, 12, 8))


def news_id(topic: Column, date_time: Column) -> Column:
    return F.concat(topic, F.lit("_"), date_time)


def topic_account(topic: Column) -> Column:
    """The account id in ``<id>_topic``; NULL when the topic has another form."""
    digits = F.regexp_extract(topic, r"^(-?\d+)_topic$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))
