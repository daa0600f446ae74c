"""Corpus text jobs over article content, titles and bylines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.operators import text
from pressroom.session import fresh_path
from pressroom.sources import tables as T
from pressroom.sources import versioned_csv

FIELD = "content"
SUMMARY_SCHEMA = "seq BIGINT, summary STRING"


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text.corpus_tokens(T.article_log(spark, folder), FIELD)


def corpus_terms(spark: SparkSession, folder: str) -> DataFrame:
    return text.corpus_terms(T.article_log(spark, folder), T.stop_words(spark, folder), FIELD)


def corpus_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    return text.corpus_lemmas(T.article_log(spark, folder), T.stop_words(spark, folder), T.lemmas(spark, folder), FIELD)


def text_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return text.text_summaries(T.article_log(spark, folder), T.stop_words(spark, folder), T.lemmas(spark, folder))


def summaries_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the content summaries as the current CSV version of a summaries output and read it back."""
    summaries = text_summaries(spark, folder)
    path = fresh_path(spark, "summaries")
    versioned_csv.write(summaries, path)
    return versioned_csv.read(spark, path, SUMMARY_SCHEMA)


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return text.term_frequencies(T.article_log(spark, folder), T.stop_words(spark, folder), T.lemmas(spark, folder))


def top_content_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_words(T.article_log(spark, folder), T.stop_words(spark, folder), T.lemmas(spark, folder), "content")


def top_publisher_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_words(
        T.article_log(spark, folder), T.stop_words(spark, folder), T.lemmas(spark, folder), "publisher_name"
    )


def top_title_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_words(T.article_log(spark, folder), T.stop_words(spark, folder), T.lemmas(spark, folder), "title")


def top_words_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_words_per_category(T.article_log(spark, folder), T.stop_words(spark, folder), T.lemmas(spark, folder))


def approx_top_content_words(spark: SparkSession, folder: str) -> DataFrame:
    lemmas = text.corpus_lemmas(T.article_log(spark, folder), T.stop_words(spark, folder), T.lemmas(spark, folder))
    return text.approx_top_words(lemmas, 10)


# Reference SQL (DuckDB) for the jobs above.

_TOKEN_RE = r"[\p{L}\p{N}_]+(?:[-'./][\p{L}\p{N}_]+)*"
_RECORDS_VALID = r"""WITH records AS (SELECT DISTINCT ON (seq) * FROM article_log),
valid AS (
  SELECT * FROM records
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                  AND len(json_keys(value)) = len(list_distinct(json_keys(value))) ELSE false END
)"""


def _field(field: str) -> str:
    return (
        f"CASE json_type(value, '$.{field}') WHEN 'VARCHAR' THEN json_extract_string(value, '$.{field}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.{field}') AS VARCHAR) END"
    )


def _lemma_ctes(field: str, extra: str = "") -> str:
    return lemmatised(f"SELECT seq{extra}, {_field(field)} AS text FROM valid", extra)


def lemmatised(texts: str, extra: str = "") -> str:
    """Common table expressions up to ``lemmatised``, the lemmas in order of the texts that ``texts`` selects."""
    return _RECORDS_VALID + f""",
texts AS ({texts}),
toks AS (
  SELECT seq{extra}, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '{_TOKEN_RE.replace("'", "''")}') AS t FROM texts
),
tokens AS (SELECT seq{extra}, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token FROM toks),
terms AS (
  SELECT seq{extra}, pos, regexp_replace(token, '(''s|n''t|''re|''ve|''ll|''d|''m)$', '') AS term FROM tokens
),
kept AS (
  SELECT * FROM terms WHERE regexp_full_match(term, '\\p{{L}}+') AND term NOT IN (SELECT word FROM stop_words)
),
lemmatised AS (SELECT k.seq{extra.replace(", ", ", k.")}, k.pos, coalesce(l.lemma, k.term) AS lemma
               FROM kept k LEFT JOIN lemmas l ON l.form = k.term)
"""


CORPUS_TOKENS_SQL = _lemma_ctes("content") + "SELECT seq, pos, token FROM tokens"

CORPUS_TERMS_SQL = _lemma_ctes("content") + "SELECT seq, pos, term FROM kept"

CORPUS_LEMMAS_SQL = _lemma_ctes("content") + "SELECT seq, pos, lemma FROM lemmatised"

TEXT_SUMMARIES_SQL = _lemma_ctes("content") + """
SELECT t.seq, CASE WHEN t.text IS NULL THEN NULL ELSE coalesce(s.summary, '') END AS summary
FROM texts t LEFT JOIN (SELECT seq, string_agg(lemma, ' ' ORDER BY pos) AS summary FROM lemmatised GROUP BY seq) s
  ON s.seq = t.seq"""

TERM_FREQUENCIES_SQL = _lemma_ctes("content") + (
    "SELECT lemma, count(*) AS n, min(seq) AS first_seq FROM lemmatised GROUP BY lemma")


def _top_words_sql(field: str) -> str:
    return _lemma_ctes(field) + """,
firsts AS (SELECT lemma, seq, count(*) AS n, min(pos) AS pos FROM lemmatised GROUP BY lemma, seq),
counts AS (SELECT lemma, sum(n) AS n, min(seq) AS first_seq, arg_min(pos, seq) AS first_pos FROM firsts GROUP BY lemma)
SELECT rank, lemma, n FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, first_seq, first_pos) AS INTEGER) AS rank, lemma, CAST(n AS BIGINT) AS n
  FROM counts) WHERE rank <= 10"""


TOP_CONTENT_WORDS_SQL = _top_words_sql("content")
TOP_PUBLISHER_WORDS_SQL = _top_words_sql("publisher_name")
TOP_TITLE_WORDS_SQL = _top_words_sql("title")

TOP_WORDS_PER_CATEGORY_SQL = _lemma_ctes("content", extra=", category").replace(
    "texts AS (SELECT seq, category,", "texts AS (SELECT seq, " + _field("category") + " AS category,"
) + """,
firsts AS (SELECT category, lemma, seq, count(*) AS n, min(pos) AS pos
           FROM lemmatised WHERE category IS NOT NULL GROUP BY category, lemma, seq),
counts AS (SELECT category, lemma, sum(n) AS n, min(seq) AS first_seq, arg_min(pos, seq) AS first_pos
           FROM firsts GROUP BY category, lemma)
SELECT category, rank, lemma, n FROM (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY n DESC, first_seq, first_pos) AS INTEGER) AS rank,
         lemma, CAST(n AS BIGINT) AS n
  FROM counts) WHERE rank <= 5"""
