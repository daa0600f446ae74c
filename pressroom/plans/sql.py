"""Building blocks of the DuckDB reference SQL that states what the jobs return.

The reference statements read the same tables, registered as views under their
table names.  They restate each rule independently of the Spark code (DuckDB's
own JSON reader, its own string functions) so that a comparison checks the
rules rather than repeating the implementation.
"""

from __future__ import annotations

# One row per seq of the log.
RECORDS = "records AS (SELECT DISTINCT ON (seq) * FROM article_log)"

# Records whose value is exactly one JSON object with distinct top-level keys.
VALID = """valid AS (
  SELECT * FROM records
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                  AND len(json_keys(value)) = len(list_distinct(json_keys(value))) ELSE false END
)"""


def nullable(field: str, source: str = "value") -> str:
    """A JSON string as is, other values as JSON text, null or absent as NULL."""
    path = f"'$.{field}'"
    return (
        f"CASE json_type({source}, {path}) WHEN 'VARCHAR' THEN json_extract_string({source}, {path}) "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({source}, {path}) AS VARCHAR) END"
    )


def text_default(field: str, source: str = "value") -> str:
    """A JSON string, else ''."""
    path = f"'$.{field}'"
    return (
        f"CASE WHEN json_type({source}, {path}) = 'VARCHAR' THEN json_extract_string({source}, {path}) ELSE '' END"
    )


def integer_default(field: str, source: str = "value") -> str:
    """A JSON integer without fraction or exponent, else -1."""
    path = f"'$.{field}'"
    return (
        f"CASE WHEN json_type({source}, {path}) IN ('BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract({source}, {path}) AS BIGINT) ELSE -1 END"
    )


def nullable_articles(*fields: str) -> str:
    cols = ", ".join(f"{nullable(f)} AS {f}" for f in fields)
    return f"fields AS (SELECT seq, topic, log_time, {cols} FROM valid)"


ARTICLE_FIELDS = ("news_id", "title", "content", "category", "publisher_name", "publisher_id", "date_time")

DECODED = "decoded AS (SELECT seq, topic, " + ", ".join(
    (integer_default(f) if f == "publisher_id" else text_default(f)) + f" AS {f}" for f in ARTICLE_FIELDS
) + " FROM valid)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def upper_full(expr: str) -> str:
    """Upper-casing with the full mapping of sharp s, as Spark does."""
    return f"upper(replace({expr}, 'ß', 'SS'))"
