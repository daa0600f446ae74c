"""What counts as a valid record or upload.  All texts are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from pressroom.operators import ingest, quality, records

NOON = datetime.datetime(2024, 5, 1, 12)


def log_of(spark, *values):
    rows = [(i, "1_topic", NOON, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq LONG, topic STRING, log_time TIMESTAMP_NTZ, value STRING")


def uploads_of(spark, *bodies):
    rows = [(str(i), b, 1, NOON) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "path STRING, body STRING, user_id LONG, received_at TIMESTAMP_NTZ")


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        ('{"title":"x"}', None),
        (' {"title":"x"} ', None),
        ('{"title":"x"}] junk', "malformed"),
        ('{"title":"x"},{"title":"y"}', "malformed"),
        ("1]", "malformed"),
        ('{"title":"x"', "malformed"),
        ("", "malformed"),
        ('[{"b":1,"b":2}]', "not_object"),
        ('"{text"', "not_object"),
        ("null", "not_object"),
        ("['a']", "malformed"),
        ("'x'", "malformed"),
        ("NaN", "malformed"),
        ("[NaN]", "malformed"),
        ('{"a":{"b":1,"b":2}}', None),
        ('{"a":[{"b":1,"b":2}]}', None),
        ('{"a":1,"a":2}', "duplicate_key"),
        ('{"a":1,"a":2} junk', "malformed"),
    ],
)
def test_reject_reason(spark, value, reason):
    log = log_of(spark, value)
    assert [r["reason"] for r in records.rejects(log).collect()] == ([reason] if reason else [])
    assert records.article_table(log).count() == (0 if reason else 1)


def test_other_values_keep_their_text(spark):
    log = log_of(spark, '{"title":1.0}', '{"title":{"b":1,"a":[2]}}', '{"title":true}', '{"title":null}')
    titles = {r["seq"]: r["title"] for r in records.analysis_columns(log).collect()}
    assert titles == {0: "1.0", 1: '{"b":1,"a":[2]}', 2: "true", 3: None}


def test_uploads_are_accepted_whole_or_not_at_all(spark):
    bodies = {
        '{"t":1},{"t":2}': 2,
        '{"t":1},{"t":2},\n': 2,
        " \n": 0,
        "": 0,
        '{"t":1},{"t":2}],{bad': None,
        "{'t':1}": None,
        '{"t":NaN}': None,
        '{"t":Infinity}': None,
        '{"t":1,"t":2}': None,
        '{"t":{"a":1,"a":2}}': 1,
        '{"t":1}]': None,
        '[{"t":1}]': None,
        '{"t":1}\n{"t":2}': None,
        '"{\\"t\\":1}"': None,
        '{"t":1},null': None,
        '{"t":1,"t":2}': None,
    }
    framed = ingest.frame_uploads(uploads_of(spark, *bodies)).select("path", "accepted", F.size("objects").alias("n"))
    got = {r["path"]: r["n"] if r["accepted"] else None for r in framed.collect()}
    assert got == {str(i): n for i, n in enumerate(bodies.values())}


def test_a_body_is_parsed_once_for_keys_and_once_for_texts(spark):
    framed = ingest.frame_uploads(uploads_of(spark, '{"t":1}')).where("accepted")
    assert framed._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2


def test_large_upload(spark):
    body = F.array_join(F.array_repeat(F.concat(F.lit('{"t":"'), F.repeat(F.lit("x"), 1_000_000), F.lit('"}')), 140), ",")
    files = uploads_of(spark, "").withColumn("body", body)
    assert ingest.frame_uploads(files).select("accepted", F.size("objects")).first() == (True, 140)


def test_empty_bylines_are_counted(spark):
    log = log_of(spark, *(f'{{"category":"c","publisher_name":"{name}"}}' for name in ("", "x", "y")))
    assert quality.approx_distinct_authors(log).first()["approx_authors"] == 3
