"""Sentiment jobs: per-article scores and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.operators import sentiment
from pressroom.sources import tables as T

BINS = 20


def sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.sentiment_scores(T.article_log(spark, folder), T.lexicon(spark, folder))


def sentiment_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.histogram(sentiment_scores(spark, folder), BINS)


def sentiment_bands(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.bands(sentiment_scores(spark, folder))


def sentiment_by_category(spark: SparkSession, folder: str) -> DataFrame:
    scored = sentiment.scored_articles(T.article_log(spark, folder), T.lexicon(spark, folder), carry=("category",))
    return sentiment.mean_by(scored, "category")


def publisher_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    scored = sentiment.scored_articles(T.article_log(spark, folder), T.lexicon(spark, folder), carry=("publisher_name",))
    return sentiment.mean_by(scored, "publisher_name")


def approx_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.quantiles(sentiment_scores(spark, folder))


# Reference SQL (DuckDB) for the jobs above.  Neighbours are read from the full
# token sequence with lag/lead, independently of the job's reduced token rows.

_WORD_RE = r"[\p{L}\p{N}_]+(?:[-'./][\p{L}\p{N}_]+)*|!"

SENTIMENT_SCORES_SQL = r"""
WITH records AS (SELECT DISTINCT ON (seq) * FROM article_log),
valid AS (
  SELECT * FROM records
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                  AND len(json_keys(value)) = len(list_distinct(json_keys(value))) ELSE false END
),
texts AS (
  SELECT seq, CASE WHEN json_type(value, '$.content') = 'VARCHAR' THEN json_extract_string(value, '$.content') END AS content,
         category_text, publisher_text
  FROM (SELECT *, CASE json_type(value, '$.category') WHEN 'VARCHAR' THEN json_extract_string(value, '$.category')
                       WHEN 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.category') AS VARCHAR) END AS category_text,
                  CASE json_type(value, '$.publisher_name') WHEN 'VARCHAR' THEN json_extract_string(value, '$.publisher_name')
                       WHEN 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.publisher_name') AS VARCHAR) END AS publisher_text
        FROM valid)
),
split AS (
  SELECT seq, flatten(list_transform(regexp_extract_all(lower(replace(content, 'İ', 'i' || chr(775))), '""" + _WORD_RE.replace("'", "''") + r"""'),
           lambda t: CASE WHEN length(t) > 3 AND suffix(t, 'n''t') THEN [left(t, length(t) - 3), 'n''t'] ELSE [t] END)) AS t
  FROM texts WHERE content IS NOT NULL
),
tokens AS (SELECT seq, generate_subscripts(t, 1) AS pos, unnest(t) AS tok FROM split),
tagged AS (
  SELECT k.seq, k.pos, k.tok, x.polarity, x.intensity, x.is_modifier FROM tokens k LEFT JOIN lexicon x ON x.word = k.tok
),
around AS (
  SELECT *, lag(tok) OVER w AS p1, lag(tok, 2) OVER w AS p2, lead(tok) OVER w AS n1,
         lag(is_modifier) OVER w AS p1_mod, lag(intensity) OVER w AS p1_int,
         lead(polarity) OVER w AS n1_pol, lead(is_modifier) OVER w AS n1_mod
  FROM tagged WINDOW w AS (PARTITION BY seq ORDER BY pos)
),
valued AS (
  SELECT seq, CASE
    WHEN polarity IS NOT NULL AND NOT is_modifier THEN greatest(-1.0, least(1.0,
         polarity
         * CASE WHEN coalesce(p1_mod, false) THEN p1_int ELSE 1.0 END
         * CASE WHEN (coalesce(p1_mod, false) AND coalesce(p2 IN ('no', 'not', 'never', 'n''t'), false))
                  OR (NOT coalesce(p1_mod, false) AND coalesce(p1 IN ('no', 'not', 'never', 'n''t'), false))
                THEN -0.5 ELSE 1.0 END
         * CASE WHEN coalesce(n1 = '!', false) THEN 1.25 ELSE 1.0 END))
    WHEN is_modifier AND NOT (n1_pol IS NOT NULL AND NOT coalesce(n1_mod, true)) THEN polarity
    END AS v
  FROM around
),
scores AS (
  SELECT t.seq, t.category_text AS category, t.publisher_text AS publisher_name,
         CASE WHEN t.content IS NULL THEN NULL ELSE round(coalesce(m.mean, 0.0), 6) END AS score
  FROM texts t LEFT JOIN (SELECT seq, avg(v) AS mean FROM valued GROUP BY seq) m ON m.seq = t.seq
)
"""

SENTIMENT_SCORES_ONLY_SQL = SENTIMENT_SCORES_SQL + "SELECT seq, score FROM scores"

SENTIMENT_HISTOGRAM_SQL = SENTIMENT_SCORES_SQL + """,
bins AS (SELECT CAST(b AS INTEGER) AS bin, -1.0 + (2.0 * b) / 20 AS lower, -1.0 + (2.0 * (b + 1)) / 20 AS upper
         FROM range(20) r(b))
SELECT bin, lower, upper, (SELECT count(*) FROM scores s WHERE s.score IS NOT NULL
  AND least(((CAST(round(s.score * 1000000) AS BIGINT) + 1000000) * 20) // 2000000, 19) = bin) AS n
FROM bins"""

SENTIMENT_BANDS_SQL = SENTIMENT_SCORES_SQL + """,
present AS (SELECT CAST(round(score * 1000000) AS BIGINT) AS m FROM scores WHERE score IS NOT NULL),
r AS (SELECT min(m) AS lo, max(m) AS hi FROM present),
placed AS (
  SELECT CASE WHEN r.lo = r.hi THEN 2
              WHEN 5 * p.m <= 5 * r.lo + 1 * (r.hi - r.lo) THEN 0
              WHEN 5 * p.m <= 5 * r.lo + 2 * (r.hi - r.lo) THEN 1
              WHEN 5 * p.m <= 5 * r.lo + 3 * (r.hi - r.lo) THEN 2
              WHEN 5 * p.m <= 5 * r.lo + 4 * (r.hi - r.lo) THEN 3 ELSE 4 END AS band
  FROM present p, r
),
labels AS (SELECT * FROM (VALUES (0, 'Very Negative'), (1, 'Negative'), (2, 'Neutral'), (3, 'Positive'),
                                 (4, 'Very Positive')) v(band, label))
SELECT CAST(l.band AS INTEGER) AS band, l.label, (SELECT count(*) FROM placed p WHERE p.band = l.band) AS n FROM labels l"""

SENTIMENT_BY_CATEGORY_SQL = SENTIMENT_SCORES_SQL + (
    "SELECT category, count(score) AS n_scored, avg(score) AS avg_score FROM scores "
    "WHERE category IS NOT NULL GROUP BY category")

PUBLISHER_SENTIMENT_SQL = SENTIMENT_SCORES_SQL + (
    "SELECT publisher_name, count(score) AS n_scored, avg(score) AS avg_score FROM scores "
    "WHERE publisher_name IS NOT NULL GROUP BY publisher_name")
