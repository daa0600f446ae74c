"""Decoding article JSON with Spark's VARIANT type.

A log value is *valid* when it is exactly one JSON object whose top-level keys
are distinct.  The value is parsed as the first element of an array that a mark
closes, which rejects content after the first document; a bare parse would silently
ignore it.  Repeated keys are looked for at the top level only: values may repeat theirs,
which needs a setting of the session (:func:`allow_repeated_keys`).

Fields decode in two ways:

* *nullable*: a JSON string as is, any other non-null value as its compact JSON
  text, JSON ``null`` or an absent key as NULL;
* *with defaults*: text fields take a JSON string, else ``''``; ``publisher_id``
  takes a JSON integer (no fraction, no exponent), else ``-1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MALFORMED = "malformed"
NOT_OBJECT = "not_object"
DUPLICATE_KEY = "duplicate_key"

TEXT_FIELDS = ("title", "content", "category", "publisher_name", "news_id", "date_time")
ARTICLE_FIELDS = ("news_id", "title", "content", "category", "publisher_name", "publisher_id", "date_time")

#: Options that make ``from_json`` read JSON and nothing else.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, after its session has been told that objects with repeated keys can be parsed into a VARIANT.

    The parser has no such option of its own.  The last of equal keys counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def single_value_array(value: Column | str) -> Column:
    """``array<variant>`` holding the one JSON value that ``value`` consists of; NULL if it is anything else.

    The parser stops at the end of the first document.  A closing element with the
    text's own hash shows that it got there only at the end of the text.
    """
    value = _as_column(value)
    mark = F.xxhash64(value)
    wrapped = F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]"))
    values = F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")
    end = F.struct(F.size(values).alias("n"), F.try_variant_get(F.get(values, 1), "$", "bigint").alias("mark"))
    return F.when(end == F.struct(F.lit(2).alias("n"), mark.alias("mark")), F.slice(values, 1, 1))


def is_json(value: Column | str) -> Column:
    """Whether ``value`` is one JSON value, repeated keys allowed."""
    value = _as_column(value)
    mark = F.xxhash64(value).cast("string")
    values = F.from_json(F.concat(F.lit("["), value, F.lit(","), mark, F.lit("]")), "array<string>", STRICT)
    return F.coalesce((F.size(values) == 2) & (F.get(values, 1) == mark), F.lit(False))


def repeats(keys: Column) -> Column:
    """Whether an array of keys holds one twice; false for NULL."""
    return F.coalesce(F.size(keys) > F.size(F.array_distinct(keys)), F.lit(False))


def document(value: Column | str, values: Column) -> Column:
    """The object of a valid record (VARIANT), else NULL.  ``values`` is the :func:`single_value_array` of ``value``."""
    first = F.get(values, 0)
    is_object = (F.size(values) == 1) & F.schema_of_variant(first).startswith("OBJECT")
    return F.when(is_object & ~repeats(F.json_object_keys(_as_column(value))), first)


def reject_reason(value: Column | str, values: Column) -> Column:
    """NULL for a valid record, else ``malformed``, ``not_object`` or ``duplicate_key``."""
    value = _as_column(value)
    unread = F.size(values).isNull() | (F.size(values) != 1)
    return (
        F.when(unread & ~is_json(value), F.lit(MALFORMED))
        .when(~F.startswith(F.ltrim(value, F.lit(" \t\r\n")), F.lit("{")), F.lit(NOT_OBJECT))
        .when(repeats(F.json_object_keys(value)), F.lit(DUPLICATE_KEY))
        .when(unread, F.lit(MALFORMED))
    )


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "variant")


def nullable_text(doc: Column, name: str, value: Column | None = None) -> Column:
    """Field ``name`` as text: JSON strings as is, other values as JSON text, null/absent as NULL.

    With the record's own text as ``value``, other values keep their digits and key order.
    """
    x = _field(doc, name)
    kind = F.schema_of_variant(x)
    return (
        F.when(kind == "STRING", F.variant_get(x, "$", "string"))
        .when(x.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .otherwise(F.to_json(x) if value is None else F.from_json(value, StructType().add(name, "string"))[name])
    )


def text_or_empty(doc: Column, name: str) -> Column:
    """Field ``name`` if it is a JSON string, else ``''``."""
    x = _field(doc, name)
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string")).otherwise(F.lit(""))


def integer_or_default(doc: Column, name: str, default: int = -1) -> Column:
    """Field ``name`` if it is a JSON integer without fraction or exponent, else ``default``."""
    x = _field(doc, name)
    return F.when(F.schema_of_variant(x) == "BIGINT", F.variant_get(x, "$", "bigint")).otherwise(F.lit(default))


def json_type_name(x: Column) -> Column:
    """The JSON type of a VARIANT value: array, boolean, null, number, object or string."""
    kind = F.schema_of_variant(x)
    return (
        F.when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def string_or_null(doc: Column, name: str) -> Column:
    """Field ``name`` if it is a JSON string, else NULL."""
    x = _field(doc, name)
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))
