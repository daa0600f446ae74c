"""Words that articles suddenly use more, and publishers that stay."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.functions.dates import parse_stamp
from pressroom.operators import records as R
from pressroom.operators import text as X
from pressroom.operators.ranking import top_k_per_group

WEEKS_BEFORE = 4
#: A task holds an entry for every word of its articles, so it gets so many articles at most, about.
ARTICLES_PER_TASK = 1 << 13
#: Topics of articles that were sent without an account.
WITHOUT_ACCOUNT = ("-1_topic", "0_topic")


def _likelihood_ratio(n: Column, total: Column, n_before: Column, total_before: Column) -> Column:
    """The G statistic of a table of two periods, with and without a word."""
    everything, holding = total + total_before, n + n_before

    def cell(count: Column, period: Column, kind: Column) -> Column:
        return F.when(count > 0, count * F.ln(count * everything / (period * kind))).otherwise(0.0)

    return 2 * (
        cell(n, total, holding) + cell(n_before, total_before, holding)
        + cell(total - n, total, everything - holding) + cell(total_before - n_before, total_before, everything - holding)
    )


def _in_small_parts(log: DataFrame) -> DataFrame:
    """``log`` partitioned by record as the removal of copies needs it, in parts that don't grow with the log."""
    parts = math.ceil(log.count() / ARTICLES_PER_TASK)
    enough = parts <= int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return log if enough else log.repartition(parts, "seq")


def trending_terms(log: DataFrame, stop_words: DataFrame, lemma_table: DataFrame, k: int = 10) -> DataFrame:
    """Each week's ``k`` lemmas whose share of articles rose most against the four weeks before.

    Articles are counted per lemma and week first, so the windows over weeks see no articles.
    Returns ``week`` (its Monday), ``rank, lemma, n, n_before, score``.
    """
    fields = R.valid_fields(_in_small_parts(log), {"text": (R.NULLABLE, "content"), "stamp": (R.STRING, "date_time")}, keep=())
    week = F.trunc(parse_stamp(F.col("stamp")).cast("date"), "week")
    dated = fields.select("seq", "text", week.alias("week")).where(F.col("week").isNotNull())
    terms = X.terms_of(X.tokens_of(dated, ("week",)), stop_words, ("week",))
    lemmas = X.lemmas_of(terms, lemma_table, ("week",)).select("seq", "week", "lemma").distinct()

    day = F.datediff("week", F.lit("1970-01-05").cast("date"))

    def before(window, column: str) -> Column:
        """The sum over the weeks before.  Weeks without articles have no row, so the window counts days."""
        return F.coalesce(F.sum(column).over(window.orderBy(day).rangeBetween(-7 * WEEKS_BEFORE, -7)), F.lit(0))

    weeks = dated.groupBy("week").agg(F.count("*").alias("total"))
    weeks = weeks.withColumn("total_before", before(Window.partitionBy(), "total")).where("total_before > 0")
    counts = lemmas.groupBy("week", "lemma").agg(F.count("*").alias("n"))
    counts = counts.withColumn("n_before", before(Window.partitionBy("lemma"), "n"))
    rising = counts.join(F.broadcast(weeks), "week").where("n * total_before > n_before * total")
    score = F.round(_likelihood_ratio(*map(F.col, ("n", "total", "n_before", "total_before"))), 6)
    ranked = top_k_per_group(rising.withColumn("score", score), "week", k, [F.desc("score"), F.asc("lemma")])
    return ranked.select("week", F.col("rank").cast("int"), "lemma", "n", "n_before", "score")


def publisher_retention(log: DataFrame) -> DataFrame:
    """Of the accounts that started in a month, how many publish in each later month: ``cohort, months_since, accounts, active, share``.

    Records shrink to one row per account and month before anything else; months without activity are filled in.
    """
    sent = R.valid_fields(log, {}, keep=("topic", "log_time")).where(~F.col("topic").isin(*WITHOUT_ACCOUNT))
    months = sent.select("topic", F.trunc(F.col("log_time").cast("date"), "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("topic")).alias("cohort")
    counts = months.select("month", cohort).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    cohorts = counts.withColumn("last", F.max("month").over(Window.partitionBy())).where("cohort = month")
    later = F.explode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("month")
    grid = cohorts.select("cohort", F.col("active").alias("accounts"), later)
    active = F.coalesce("active", F.lit(0))
    return grid.join(counts, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "accounts",
        active.alias("active"), (active / F.col("accounts")).alias("share"),
    )
