"""Log records, validity and field decoding.

The article log export may hold exact copies of a row (same ``seq``, every
column equal).  A *record* is one row per ``seq``.  Removing the copies needs
one shuffle keyed by ``seq``; every operator here performs it only after
projecting to the columns it needs, so the shuffle never carries more than the
requested fields.  The resulting hash partitioning on ``seq`` is then reused by
per-article work downstream (token aggregation, windows over positions, joins
on ``seq``) without a further exchange.

Validity and field rules are those of :mod:`pressroom.functions.json`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions import json as J

_DOC = "_doc"
_RAW = "_raw"  # the record's text, for fields that are not strings
_VALID = "_valid"

# Named field rules: (kind, field).  A decoded table stores each rule's result
# in a column named "<kind>__<field>", so it can stand in for the log.
NULLABLE = "nullable"  # a JSON string as is, other values as JSON text, null/absent as NULL
STRING = "string"  # a JSON string, else NULL
TEXT = "text"  # a JSON string, else ''
INTEGER = "integer"  # a JSON integer without fraction or exponent, else -1

_RULES = {
    NULLABLE: J.nullable_text,
    STRING: J.string_or_null,
    TEXT: J.text_or_empty,
    INTEGER: lambda doc, name: J.integer_or_default(doc, name, -1),
}


def rule_column(rule: tuple[str, str]) -> str:
    return f"{rule[0]}__{rule[1]}"


def _is_decoded(df: DataFrame) -> bool:
    return "value" not in df.columns and _DOC not in df.columns and any("__" in c for c in df.columns)

ARTICLE_COLUMNS = (
    "seq", "topic", "news_id", "title", "content", "category", "publisher_name", "publisher_id", "date_time",
)
ANALYSIS_FIELDS = ("title", "content", "publisher_name", "category", "news_id", "date_time")


def log_records(log: DataFrame, *columns: str) -> DataFrame:
    """One row per ``seq`` with the given log columns (all when none are named)."""
    cols = list(columns) if columns else log.columns
    if "seq" not in cols:
        cols = ["seq", *cols]
    return log.select(*cols).dropDuplicates(["seq"])


def _with_document(log: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    values = J.single_value_array("value")
    return J.allow_repeated_keys(log).select("seq", *keep, "value", values.alias("_values")).select(
        "seq", *keep, J.document("value", F.col("_values")).alias(_DOC), F.col("value").alias(_RAW)
    )


def documents(log: DataFrame, keep: tuple[str, ...] = ("topic", "log_time")) -> DataFrame:
    """Valid records, once per ``seq``, with their parsed JSON document (a VARIANT column).

    Every decoder in this module also accepts this frame in place of the log
    and then skips the parse and the de-duplication.  Persist it to let
    several jobs share one parse, as the analysis report does.
    """
    parsed = _with_document(log_records(log, "seq", *keep, "value"), keep)
    return parsed.where(F.col(_DOC).isNotNull()).select("seq", *keep, _DOC, _RAW)


ANALYSIS_RULES = (
    *[(NULLABLE, f) for f in ("title", "content", "publisher_name", "category", "news_id", "date_time")],
    (STRING, "content"), (STRING, "date_time"),
)


def analysis_table(log: DataFrame, path: str, rules: tuple = ANALYSIS_RULES,
                   keep: tuple[str, ...] = ("topic", "log_time")) -> DataFrame:
    """Decode the valid records once into a columnar table at ``path`` and read it back.

    One column per named rule (``<kind>__<field>``).  Every decoder in this
    module accepts the result in place of the log, and a job then reads only
    the columns it needs (Parquet column pruning) instead of parsing JSON.
    """
    fields = {rule_column(r): r for r in rules}
    valid_fields(log, fields, keep).write.parquet(path)
    return log.sparkSession.read.parquet(path)


def _is_documents(df: DataFrame) -> bool:
    return _DOC in df.columns and "value" not in df.columns


def _once_per_seq(df: DataFrame, deduplicate: bool) -> DataFrame:
    return df.dropDuplicates(["seq"]) if deduplicate else df


def _rule_expr(doc: Column, rule) -> Column:
    if isinstance(rule, tuple):
        kind, field = rule
        if kind == NULLABLE:
            return J.nullable_text(doc, field, F.col(_RAW))
        return _RULES[kind](doc, field)
    return rule(doc)


def valid_fields(
    log: DataFrame,
    fields: Mapping[str, tuple[str, str] | Callable[[Column], Column]],
    keep: tuple[str, ...] = ("topic",),
    deduplicate: bool = True,
    shuffle_first: bool = False,
) -> DataFrame:
    """Valid records, one per ``seq``: ``seq``, the ``keep`` log columns and the decoded ``fields``.

    ``fields`` maps an output name to a named rule ``(kind, field)`` or to a
    function of the record's VARIANT document.  Fields are extracted before
    copies are removed, so only they are shuffled.  Pass ``deduplicate=False``
    for input that is already one row per ``seq`` (a de-duplicated stream).
    Spark removes copies by sorting, at first all that a task reads.  Row groups of a
    stored log can be of any size, so for long fields ``shuffle_first`` leaves that out.

    ``log`` may also be a frame of :func:`documents` (parsed once) or a decoded
    table of :func:`analysis_table`, whose columns serve named rules directly.
    """
    if _is_decoded(log):
        missing = [n for n, r in fields.items() if not isinstance(r, tuple) or rule_column(r) not in log.columns]
        if missing:
            raise ValueError(f"the decoded table has no column for {', '.join(missing)}")
        return log.select("seq", *keep, *[F.col(rule_column(r)).alias(n) for n, r in fields.items()])
    doc = F.col(_DOC)
    exprs = [_rule_expr(doc, rule).alias(name) for name, rule in fields.items()]
    if _is_documents(log):
        return log.select("seq", *keep, *exprs)
    parsed = _with_document(log, keep)
    projected = parsed.select("seq", *keep, *exprs, doc.isNotNull().alias(_VALID))
    spread = projected.repartition("seq") if shuffle_first else projected
    return _once_per_seq(spread, deduplicate).where(F.col(_VALID)).drop(_VALID)


def nullable_fields(
    log: DataFrame, names: tuple[str, ...], keep: tuple[str, ...] = ("topic",), deduplicate: bool = True,
    shuffle_first: bool = False,
) -> DataFrame:
    """Valid records with text fields decoded nullably (JSON text for non-strings, NULL when absent)."""
    return valid_fields(log, {n: (NULLABLE, n) for n in names}, keep, deduplicate, shuffle_first)


def decoded_articles(log: DataFrame, keep: tuple[str, ...] = ("topic",), deduplicate: bool = True) -> DataFrame:
    """Valid records with the seven article fields decoded with defaults ('' and -1)."""
    fields = {name: ((INTEGER if name == "publisher_id" else TEXT), name) for name in J.ARTICLE_FIELDS}
    return valid_fields(log, fields, keep, deduplicate).select("seq", *keep, *J.ARTICLE_FIELDS)


def article_table(log: DataFrame, deduplicate: bool = True) -> DataFrame:
    """The typed article table: ``seq, topic`` and the seven fields with defaults."""
    return decoded_articles(log, deduplicate=deduplicate).select(*ARTICLE_COLUMNS)


def analysis_columns(log: DataFrame) -> DataFrame:
    """Valid records projected to the six text fields used for analysis, NULL when absent."""
    return nullable_fields(log, ANALYSIS_FIELDS, keep=()).select("seq", *ANALYSIS_FIELDS)


def rejects(log: DataFrame, deduplicate: bool = True, keep: tuple[str, ...] = ("topic",)) -> DataFrame:
    """Records whose value is not one JSON object with distinct keys: ``seq, topic, value, reason``."""
    parsed = J.allow_repeated_keys(log).select("seq", *keep, "value", J.single_value_array("value").alias("_values"))
    # A generator keeps the optimizer from copying the parse into the filter, once for each use.
    reason = F.explode(F.array(J.reject_reason("value", F.col("_values")))).alias("reason")
    return _once_per_seq(parsed.select("seq", *keep, "value", reason), deduplicate).where(F.col("reason").isNotNull())


def document_keys(log: DataFrame) -> DataFrame:
    """Top-level keys of valid records: ``seq, topic, key, type`` (JSON type name of the value).

    The key list is extracted before copies are removed, so the shuffle carries
    only ``(key, type)`` pairs, never the document.
    """
    def entries(doc: Column) -> Column:
        as_map = F.variant_get(doc, "$", "map<string,variant>")
        return F.transform(
            F.map_entries(as_map),
            lambda e: F.struct(e["key"].alias("key"), J.json_type_name(e["value"]).alias("type")),
        )

    keyed = valid_fields(log, {"entries": entries})
    return keyed.select("seq", "topic", F.inline("entries"))
