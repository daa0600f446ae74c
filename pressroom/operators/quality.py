"""Data-quality reports over the article log.

Copy detection groups records by a SHA-256 digest of the compared text (plus
its length) instead of the text itself, so the shuffle that brings candidate
copies together carries 40 bytes per record rather than whole articles.  A
group is reduced to its smallest ``seq`` with an aggregate and joined back; an
oversized group (one value repeated a million times) stays one row on the
aggregated side, and the adaptive skew-join handling splits the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions import json as J
from pressroom.functions.dates import parse_stamp
from pressroom.functions.stamps import topic_account
from pressroom.operators import records as R

ARTICLE_KEYS = ("title", "content", "category", "publisher_name", "news_id", "date_time", "publisher_id")


def digest(*texts: Column) -> Column:
    """A collision-resistant key for the exact values of ``texts`` (NULL-aware, separator-safe)."""
    parts = [F.concat(F.coalesce(F.sha2(t, 256), F.lit("-")), F.coalesce(F.length(t).cast("string"), F.lit("-"))) for t in texts]
    return F.sha2(F.concat_ws("|", *parts), 256)


def _copies(rows: DataFrame, key: list[str], original: str) -> DataFrame:
    groups = rows.groupBy(*key).agg(F.min("seq").alias(original), F.count("*").alias("_size"))
    return rows.join(groups.where(F.col("_size") > 1), key).drop("_size")


def redelivered_records(log: DataFrame) -> DataFrame:
    """Records repeating an earlier record of the same topic byte for byte: ``seq, topic, original_seq``."""
    keyed = R.log_records(log.select("seq", "topic", digest(F.col("value")).alias("_h")), "seq", "topic", "_h")
    copies = _copies(keyed, ["topic", "_h"], "original_seq")
    return copies.where(F.col("seq") != F.col("original_seq")).select("seq", "topic", "original_seq")


def exact_duplicate_articles(log: DataFrame) -> DataFrame:
    """Valid records sharing the exact title and content: ``seq, group_seq, group_size``."""
    fields = R.nullable_fields(log, ("title", "content"), keep=())
    keyed = fields.where(F.col("title").isNotNull() & F.col("content").isNotNull()).select(
        "seq", digest(F.col("title"), F.col("content")).alias("_h")
    )
    groups = keyed.groupBy("_h").agg(F.min("seq").alias("group_seq"), F.count("*").alias("group_size"))
    return keyed.join(groups.where(F.col("group_size") > 1), "_h").select("seq", "group_seq", "group_size")


def late_arrivals(log: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Valid records accepted more than ``max_delay_seconds`` after their stamped time."""
    fields = R.valid_fields(log, {"_stamp": (R.STRING, "date_time")}, keep=("topic", "log_time"))
    timed = fields.select("seq", "topic", "log_time", parse_stamp(F.col("_stamp")).alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("log_time"))
    return timed.where(delay > max_delay_seconds * 1_000_000).select(
        "seq", "topic", "event_time", "log_time", F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")
    )


def byline_account_mismatch(log: DataFrame) -> DataFrame:
    """Valid records whose decoded publisher_id differs from their topic's account."""
    articles = R.article_table(log).select("seq", "topic", "publisher_id")
    with_account = articles.withColumn("topic_account", topic_account(F.col("topic")))
    return with_account.where(F.col("topic_account") != F.col("publisher_id")).select(
        "seq", "topic", "topic_account", "publisher_id"
    )


_EDGE_SPACE = r"^\s+|\s+\z"


def category_variants(log: DataFrame, names: DataFrame) -> DataFrame:
    """Category values equal to a vocabulary name only after trimming white space and lower-casing."""
    fields = R.nullable_fields(log, ("category",), keep=())
    counts = fields.where(F.col("category").isNotNull()).groupBy("category").agg(F.count("*").alias("n"))
    vocabulary = names.select(F.col("name").alias("canonical"))
    inexact = counts.join(vocabulary, counts["category"] == vocabulary["canonical"], "left_anti")
    normal = F.lower(F.regexp_replace(F.col("category"), _EDGE_SPACE, ""))
    keyed = inexact.withColumn("_k", normal)
    return keyed.join(vocabulary.withColumn("_k", F.lower("canonical")), "_k").select("category", "canonical", "n")


def schema_drift(log: DataFrame) -> DataFrame:
    """Top-level keys beyond the seven article fields: ``key, n_records, n_topics``."""
    keys = R.document_keys(log).where(~F.col("key").isin(*ARTICLE_KEYS))
    return keys.groupBy("key").agg(F.count("*").alias("n_records"), F.count_distinct("topic").alias("n_topics"))


def json_infer(log: DataFrame) -> DataFrame:
    """Every top-level key of valid records with the sorted JSON types it takes and its record count."""
    keys = R.document_keys(log)
    return keys.groupBy("key").agg(F.array_sort(F.collect_set("type")).alias("types"), F.count("*").alias("n_records"))


def merged_schema(log: DataFrame) -> DataFrame:
    """Spark's own merged schema of all valid record documents: one row, ``schema`` as DDL-like text."""
    docs = R.valid_fields(log, {"_d": lambda d: d}, keep=())
    return docs.agg(F.schema_of_variant_agg("_d").alias("schema"))


def daily_category_trend(log: DataFrame) -> DataFrame:
    """Valid records per stamped day and exact category."""
    fields = R.nullable_fields(log, ("date_time", "category"), keep=())
    days = fields.select(F.to_date(parse_stamp(F.col("date_time"))).alias("day"), "category")
    return (
        days.where(F.col("day").isNotNull() & F.col("category").isNotNull())
        .groupBy("day", "category").agg(F.count("*").alias("n"))
    )


def publisher_activity(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Per topic: account, handle (NULL when unregistered), records, valid records and log-time span."""
    values = J.single_value_array("value")
    flagged = J.allow_repeated_keys(log).select("seq", "topic", "log_time", J.document("value", values).isNotNull().alias("_valid"))
    per_topic = (
        flagged.dropDuplicates(["seq"]).groupBy("topic").agg(
            F.count("*").alias("n_records"), F.count_if("_valid").alias("n_valid"),
            F.min("log_time").alias("first_log_time"), F.max("log_time").alias("last_log_time"),
        )
        .withColumn("account_id", topic_account(F.col("topic")))
    )
    handles = directory.select(F.col("user_id").alias("account_id"), "username")
    return per_topic.join(handles, "account_id", "left").select(
        "account_id", "username", "n_records", "n_valid", "first_log_time", "last_log_time"
    )


def approx_distinct_authors(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct bylines per category with mergeable HLL sketches (relative error about 0.8%)."""
    fields = R.nullable_fields(log, ("category", "publisher_name"), keep=())
    byline = F.concat(F.lit("="), F.col("publisher_name"))  # the sketch leaves out empty strings
    return (
        fields.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(byline, lg_config_k)).cast("double").alias("approx_authors"))
    )


def arrival_delays(log: DataFrame) -> DataFrame:
    """Valid records with a well-formed stamp: ``seq, topic, delay_seconds`` (log time minus stamped time)."""
    fields = R.valid_fields(log, {"_stamp": (R.STRING, "date_time")}, keep=("topic", "log_time"))
    timed = fields.select("seq", "topic", "log_time", parse_stamp(F.col("_stamp")).alias("event_time"))
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("log_time")) / F.lit(1_000_000.0)
    return timed.where(F.col("event_time").isNotNull()).select("seq", "topic", delay.alias("delay_seconds"))


def arrival_delay_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: records with a stamp, approximate median, 95th and 99th percentile and largest producer lag.

    Each topic keeps one mergeable quantile sketch (rank error about
    1/accuracy), so a hot topic costs no more memory than a quiet one.
    """
    delays = arrival_delays(log)
    qs = F.percentile_approx("delay_seconds", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    per_topic = delays.groupBy("topic").agg(
        F.count("*").alias("n_records"), qs.alias("_q"), F.max("delay_seconds").alias("max_delay_seconds")
    )
    return per_topic.select(
        "topic", "n_records",
        F.col("_q")[0].alias("p50_delay_seconds"), F.col("_q")[1].alias("p95_delay_seconds"),
        F.col("_q")[2].alias("p99_delay_seconds"), "max_delay_seconds",
    )


COVERAGE_STATUSES = ("exact", "variant", "other", "missing")


def category_coverage(log: DataFrame, names: DataFrame) -> DataFrame:
    """Valid records by how their category matches the vocabulary: ``status, n`` (all four statuses).

    ``exact``: a vocabulary name; ``variant``: a name after trimming white space
    and lower-casing; ``other``: any other value; ``missing``: NULL.  Counting
    happens per distinct category value first, so the join with the
    vocabulary runs on distinct values, not on records.
    """
    fields = R.nullable_fields(log, ("category",), keep=())
    counts = fields.groupBy("category").agg(F.count("*").alias("n"))
    exact = names.select(F.col("name").alias("category"), F.lit(True).alias("_exact"))
    folded = names.select(F.lower("name").alias("_k")).distinct().withColumn("_variant", F.lit(True))
    normal = F.lower(F.regexp_replace(F.col("category"), _EDGE_SPACE, ""))
    tagged = counts.join(exact, "category", "left").withColumn("_k", normal).join(folded, "_k", "left")
    status = (
        F.when(F.col("category").isNull(), "missing")
        .when(F.col("_exact"), "exact")
        .when(F.col("_variant"), "variant")
        .otherwise("other")
    )
    per_status = tagged.groupBy(status.alias("status")).agg(F.sum("n").alias("n"))
    axis = log.sparkSession.createDataFrame([(s,) for s in COVERAGE_STATUSES], "status STRING")
    return axis.join(per_status, "status", "left").select("status", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
