"""Publishing: upload files and form posts become stamped log records.

Upload files hold JSON objects separated by commas without enclosing brackets.
A file is *framed* by removing one final comma (and any white space after it)
and wrapping the body in brackets; it is accepted when the framed text is a
JSON array whose elements are all objects with distinct keys, and otherwise
rejected whole.  Every object of an accepted file is merged with the file's
stamp - stamp keys win, every other key passes through unchanged - and routed
to its account's topic.

Form posts need all four fields (empty strings are allowed); valid posts are
encoded with ``to_json``, so quotes, backslashes and line breaks are escaped.

All steps are row-local: a file or a post never meets another row, so the
jobs run without a shuffle and scale with the number of files and posts.  The
stamp comes from a column of the input (arrival time), so re-running the same
input yields identical records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.functions import json as J
from pressroom.functions import stamps as S
from pressroom.operators.quality import digest

STAMP_KEYS = ("news_id", "date_time", "publisher_id")
FORM_FIELDS = ("title", "content", "category", "publisher_name")

REJECT_NOT_OBJECT_ARRAY = "not_an_array_of_distinct_key_objects"


OBJECTS = "objects"
JSON_LINES = "jsonl"
ARRAY = "array"
BODY_FORMATS = (OBJECTS, JSON_LINES, ARRAY)


def framed_text(body: Column, body_format: str = OBJECTS) -> Column:
    """The body as one JSON array text.

    ``objects`` (the upload default): objects separated by commas, one final
    comma and any white space after it dropped, wrapped in brackets.
    ``jsonl``: one object per non-blank line.  ``array``: the body already is
    an array.
    """
    if body_format == OBJECTS:
        return F.concat(F.lit("["), F.regexp_replace(body, r",\s*\z", ""), F.lit("]"))
    if body_format == JSON_LINES:
        lines = F.filter(F.split(body, r"\r?\n"), lambda line: F.trim(line) != "")
        return F.concat(F.lit("["), F.array_join(lines, ","), F.lit("]"))
    if body_format == ARRAY:
        return body
    raise ValueError(f"body_format must be one of {', '.join(BODY_FORMATS)}")


def _objects(framed: Column, mark: Column, as_maps: Column, texts: Column) -> Column:
    """The texts of the objects of a framed body; NULL if it is not one array of objects with distinct keys."""
    ends = F.coalesce(F.try_element_at(F.get(as_maps, F.size(as_maps) - 1), F.lit("end")) == mark, F.lit(False))
    all_objects = F.forall(as_maps, lambda o: o.isNotNull() & ~J.repeats(F.map_keys(o)))
    none = F.array().cast("array<string>")
    return F.when(framed.rlike(r"\A\s*\[\s*\]\s*\z"), none).when(ends & all_objects, F.slice(texts, 1, F.size(texts) - 1))


def frame_uploads(files: DataFrame, body_format: str = OBJECTS) -> DataFrame:
    """One row per file: ``path, user_id, received_at, body, framed, accepted, objects`` (JSON texts; NULL if rejected).

    A body is parsed with an added last object that holds the text's hash, which shows that the array
    ends where the text does.  It is parsed once into maps, for the keys, and once into texts.  Both pass
    through a generator, since the optimizer would otherwise copy the parse into every filter and column
    that uses them.
    """
    columns = ["path", "user_id", "received_at", "body", "framed"]
    framed = files.select(*columns[:-1], framed_text(F.col("body"), body_format).alias("framed"))
    hashed = framed.select("*", F.xxhash64("framed").cast("string").alias("mark"))
    closing = F.concat(F.lit(',{"end":"'), F.col("mark"), F.lit('"}]'))
    marked = hashed.select("*", F.regexp_replace("framed", F.lit(r"\]\s*\z"), closing).alias("marked"))
    parses = F.struct(
        F.from_json("marked", "array<map<string,string>>", J.STRICT).alias("maps"),
        F.from_json("marked", "array<string>", J.STRICT).alias("texts"),
    )
    parsed = marked.select(*columns, "mark", F.inline(F.array(parses)))
    objects = _objects(*map(F.col, ("framed", "mark", "maps", "texts")))
    return parsed.select(*columns, objects.alias("objects")).withColumn("accepted", F.col("objects").isNotNull())


def upload_scan(files: DataFrame) -> DataFrame:
    return frame_uploads(files).select("path", "user_id", "received_at", "framed", "accepted")


def upload_rejects(files: DataFrame) -> DataFrame:
    """Files rejected whole: ``path, user_id, received_at, body``."""
    return frame_uploads(files).where(~F.col("accepted")).select("path", "user_id", "received_at", "body")


def quarantined_uploads(files: DataFrame) -> DataFrame:
    """Rejected files with a reason, for the quarantine table."""
    return upload_rejects(files).withColumn("reason", F.lit(REJECT_NOT_OBJECT_ARRAY))


def upload_objects(files: DataFrame, body_format: str = OBJECTS) -> DataFrame:
    """One row per object of an accepted file: ``path, user_id, received_at, pos, obj`` (JSON text)."""
    framed = frame_uploads(files, body_format).where(F.col("accepted"))
    return framed.select("path", "user_id", "received_at", F.posexplode("objects").alias("pos", "obj"))


def explode_batch(files: DataFrame) -> DataFrame:
    """Objects of accepted files as JSON text, in file order: ``path, pos, obj``."""
    return upload_objects(files).select("path", F.col("pos").cast("int"), "obj")


def file_stamp(user_id: Column, received_at: Column) -> dict[str, Column]:
    topic = S.topic_for(user_id, S.FILE_FALLBACK_ID)
    date_time = S.stamp_time_text(received_at)
    return {
        "topic": topic,
        "date_time": date_time,
        "news_id": S.news_id(topic, date_time),
        "publisher_id": S.account_or(user_id, S.FILE_FALLBACK_ID),
    }


def form_stamp(user_id: Column, submitted_at: Column) -> dict[str, Column]:
    topic = S.topic_for(user_id, S.FORM_FALLBACK_ID)
    date_time = S.stamp_time_text(submitted_at)
    return {
        "topic": topic,
        "date_time": date_time,
        "news_id": S.news_id(topic, date_time),
        "publisher_id": S.account_or(user_id, S.FORM_FALLBACK_ID),
    }


def merged_value(obj: Column, stamp: dict[str, Column]) -> Column:
    """The object's JSON text without its own stamp keys, plus the stamp."""
    as_map = F.variant_get(F.parse_json(obj), "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, _: ~k.isin(*STAMP_KEYS))
    added = F.create_map(
        F.lit("news_id"), stamp["news_id"].cast("variant"),
        F.lit("date_time"), stamp["date_time"].cast("variant"),
        F.lit("publisher_id"), stamp["publisher_id"].cast("variant"),
    )
    return F.to_json(F.map_concat(kept, added))


def stamped_uploads(files: DataFrame, body_format: str = OBJECTS) -> DataFrame:
    """Objects merged with their file's stamp: ``path, pos, topic, value``."""
    objects = J.allow_repeated_keys(upload_objects(files, body_format))
    stamp = file_stamp(F.col("user_id"), F.col("received_at"))
    return objects.select(
        "path", F.col("pos").cast("int").alias("pos"), stamp["topic"].alias("topic"),
        merged_value(F.col("obj"), stamp).alias("value"),
    )


def merge_stamp(files: DataFrame) -> DataFrame:
    return stamped_uploads(files).select("path", "pos", "value")


def upload_outcomes(files: DataFrame) -> DataFrame:
    """Per uploading account (NULL is one group): files received, accepted, rejected, objects published."""
    framed = frame_uploads(files)
    return framed.groupBy("user_id").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("accepted")).alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
        F.sum(F.when(F.col("accepted"), F.size("objects")).otherwise(0)).cast("bigint").alias("n_objects"),
    )


def _missing_fields() -> Column:
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FORM_FIELDS]))


def validate_submissions(posts: DataFrame) -> DataFrame:
    """``sub_id, errors, valid``: the missing (NULL) fields of each post, in field order."""
    missing = _missing_fields()
    return posts.select("sub_id", missing.alias("errors"), (F.size(missing) == 0).alias("valid"))


def _valid_posts(posts: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for f in FORM_FIELDS:
        cond = cond & F.col(f).isNotNull()
    return posts.where(cond)


def invalid_submissions(posts: DataFrame) -> DataFrame:
    """Posts missing a field, with the names of the missing fields (for the quarantine table)."""
    return posts.withColumn("errors", _missing_fields()).where(F.size("errors") > 0)


def encode_articles(posts: DataFrame) -> DataFrame:
    """``sub_id, value``: the four fields of each valid post as one JSON object."""
    value = F.to_json(F.struct("title", "content", "publisher_name", "category"))
    return _valid_posts(posts).select("sub_id", value.alias("value"))


def publish_submissions(posts: DataFrame) -> DataFrame:
    """Valid posts encoded, routed and stamped: ``sub_id, topic, value``."""
    stamp = form_stamp(F.col("user_id"), F.col("submitted_at"))
    value = F.to_json(F.struct(
        "title", "content", "publisher_name", "category",
        stamp["news_id"].alias("news_id"), stamp["date_time"].alias("date_time"),
        stamp["publisher_id"].alias("publisher_id"),
    ))
    return _valid_posts(posts).select("sub_id", stamp["topic"].alias("topic"), value.alias("value"))


def route_topic(files: DataFrame, posts: DataFrame) -> DataFrame:
    """The topic of every upload file and form post: ``source, source_id, topic``."""
    from_files = files.select(
        F.lit("file").alias("source"), F.col("path").alias("source_id"),
        S.topic_for(F.col("user_id"), S.FILE_FALLBACK_ID).alias("topic"),
    )
    from_posts = posts.select(
        F.lit("form").alias("source"), F.col("sub_id").cast("string").alias("source_id"),
        S.topic_for(F.col("user_id"), S.FORM_FALLBACK_ID).alias("topic"),
    )
    return from_files.unionByName(from_posts)


def stamp_articles(files: DataFrame, posts: DataFrame) -> DataFrame:
    """The publish stamp of every upload file and form post."""
    fs = file_stamp(F.col("user_id"), F.col("received_at"))
    ps = form_stamp(F.col("user_id"), F.col("submitted_at"))
    cols = ("date_time", "news_id", "publisher_id")
    from_files = files.select(
        F.lit("file").alias("source"), F.col("path").alias("source_id"), *[fs[c].alias(c) for c in cols]
    )
    from_posts = posts.select(
        F.lit("form").alias("source"), F.col("sub_id").cast("string").alias("source_id"), *[ps[c].alias(c) for c in cols]
    )
    return from_files.unionByName(from_posts)


def duplicate_submissions(posts: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Double submits: posts repeating an earlier post's account and fields within ``window_seconds``.

    Posts with equal (account, fields) - NULL equal to NULL - form a group;
    ordered by time and id, a gap over the limit starts a new chain, and every
    later post of a chain points at the chain's first post.

    Time is cut into blocks as wide as the limit, so two posts of one block are
    always less than the limit apart and a block holds at most one chain
    start: its first post, unless the block continues the chain of the
    previous non-empty block.  The job therefore needs only per-block
    aggregates (partial, map-side: a flood of identical posts is reduced
    before any shuffle), one scan over the block summaries of each group -
    bounded by the group's active time, not its number of posts - and a join
    of the posts with their block's outcome.
    """
    width = window_seconds * 1_000_000
    group = F.struct("user_id", digest(*[F.col(f) for f in FORM_FIELDS]).alias("fields")).alias("_group")
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("submitted_at"))
    timed = posts.select(group, "sub_id", micros.alias("_us")).withColumn("_block", F.floor(F.col("_us") / width))

    blocks = timed.groupBy("_group", "_block").agg(
        F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us"),
        F.min_by("sub_id", F.struct("_us", "sub_id")).alias("_first_id"),
    )
    across = Window.partitionBy("_group").orderBy("_block")
    continued = F.coalesce(F.col("_first_us") - F.lag("_last_us").over(across) <= width, F.lit(False))
    blocks = blocks.withColumn("_continued", continued)
    starts = F.when(~F.col("_continued"), F.col("_first_id"))
    blocks = blocks.withColumn("_chain_first", F.last(starts, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, 0)))

    joined = timed.join(blocks.select("_group", "_block", "_first_id", "_continued", "_chain_first"), ["_group", "_block"])
    is_chain_start = (F.col("sub_id") == F.col("_first_id")) & ~F.col("_continued")
    return joined.where(~is_chain_start).select("sub_id", F.col("_chain_first").alias("first_sub_id"))
