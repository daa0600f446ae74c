"""Upload framing, stamping, form-post encoding and the upload-folder reader."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from pressroom.operators import ingest

T0 = datetime.datetime(2024, 1, 2, 3, 4, 5)

# Made-up upload bodies, one per framing rule.
BODIES = {
    "two": ('{"t":"1"},{"t":"2"}', True, 2),
    "trailing comma and breaks": ('{"t":"1"},\n{"t":"2"},\n', True, 2),
    "comma then space": ('{"t":"1"}, ', True, 1),
    "json lines": ('{"t":"1"}\n{"t":"2"}', False, 0),
    "malformed tail": ('{"t":"1"},{bad', False, 0),
    "empty": ("", True, 0),
    "blank": ("  \r\n", True, 0),
    "bracketed": ('[{"t":"1"}]', False, 0),
    "duplicate key": ('{"t":"1","t":"2"}', False, 0),
    "null element": ('{"t":"1"},null', False, 0),
    "two commas": ('{"t":"1"},,', False, 0),
}


def _files(spark, bodies, user_id=7):
    rows = [(name, body, user_id, T0) for name, (body, _, _) in bodies.items()]
    return spark.createDataFrame(rows, "path STRING, body STRING, user_id BIGINT, received_at TIMESTAMP_NTZ")


def test_framing_rules(spark):
    files = _files(spark, BODIES)
    accepted = {r.path: r.accepted for r in ingest.upload_scan(files).collect()}
    assert accepted == {name: ok for name, (_, ok, _) in BODIES.items()}
    counts = {r.path: r.n for r in ingest.explode_batch(files).groupBy("path").count().withColumnRenamed("count", "n").collect()}
    assert counts == {name: n for name, (_, ok, n) in BODIES.items() if n}
    rejected = {r.path for r in ingest.upload_rejects(files).collect()}
    assert rejected == {name for name, (_, ok, _) in BODIES.items() if not ok}


def test_stamp_merge_keeps_other_keys(spark):
    body = '{"a":[1,{"b":2}],"n":null,"news_id":9,"publisher_id":"x"}'
    files = spark.createDataFrame([("f", body, 7, T0)], "path STRING, body STRING, user_id BIGINT, received_at TIMESTAMP_NTZ")
    row = ingest.stamped_uploads(files).first()
    assert row.topic == "7_topic" and row.pos == 0
    assert json.loads(row.value) == {
        "a": [1, {"b": 2}], "n": None, "news_id": "7_topic_2024-01-02_03:04:05",
        "date_time": "2024-01-02_03:04:05", "publisher_id": 7,
    }
    anonymous = files.withColumn("user_id", files.user_id.cast("bigint") * None)
    row = ingest.stamped_uploads(anonymous).first()
    assert row.topic == "0_topic" and json.loads(row.value)["publisher_id"] == 0


def test_validation_and_routing(spark):
    # Made-up form posts: one complete, one with empty strings, one missing two fields.
    posts = spark.createDataFrame([
        (1, 5, T0, "T", "C", "Sports", "Ann", 99, "2020-01-01_00:00:00"),
        (2, None, T0, "", "", "", "", None, None),
        (3, 5, T0, None, "C", None, "Ann", None, None),
    ], "sub_id BIGINT, user_id BIGINT, submitted_at TIMESTAMP_NTZ, title STRING, content STRING, category STRING, "
       "publisher_name STRING, client_news_id BIGINT, client_date_time STRING")
    checked = {r.sub_id: (list(r.errors), r.valid) for r in ingest.validate_submissions(posts).collect()}
    assert checked == {1: ([], True), 2: ([], True), 3: (["title", "category"], False)}
    published = {r.sub_id: (r.topic, json.loads(r.value)) for r in ingest.publish_submissions(posts).collect()}
    assert published[1] == ("5_topic", {"title": "T", "content": "C", "publisher_name": "Ann", "category": "Sports",
                                        "news_id": "5_topic_2024-01-02_03:04:05", "date_time": "2024-01-02_03:04:05",
                                        "publisher_id": 5})
    assert published[2][0] == "-1_topic" and published[2][1]["publisher_id"] == -1
    assert 3 not in published


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=20))
def test_encoding_round_trips_any_text(spark, texts):
    rows = [(i, i, T0, t, t[::-1], "c" + t, t + "p", None, None) for i, t in enumerate(texts)]
    posts = spark.createDataFrame(rows, "sub_id BIGINT, user_id BIGINT, submitted_at TIMESTAMP_NTZ, title STRING, "
                                        "content STRING, category STRING, publisher_name STRING, client_news_id BIGINT, "
                                        "client_date_time STRING")
    for r in ingest.encode_articles(posts).collect():
        t = texts[r.sub_id]
        assert json.loads(r.value) == {"title": t, "content": t[::-1], "category": "c" + t, "publisher_name": t + "p"}


def test_double_submits_chain_across_blocks(spark):
    from datetime import timedelta

    # Made-up posts: a long chain every 50 s (crossing many one-minute blocks), a gap,
    # a second chain, NULL fields that must still match, and an unrelated post.
    base = datetime.datetime(2024, 5, 1, 10, 0, 0)
    rows, expected = [], {}
    for i in range(12):
        rows.append((100 + i, 9, base + timedelta(seconds=50 * i), "T", "C", "Sports", "Ann"))
        if i:
            expected[100 + i] = 100
    rows.append((200, 9, base + timedelta(seconds=50 * 11 + 61), "T", "C", "Sports", "Ann"))
    rows.append((201, 9, base + timedelta(seconds=50 * 11 + 121), "T", "C", "Sports", "Ann"))
    expected[201] = 200
    rows.append((300, None, base, None, "C", None, "Bo"))
    rows.append((301, None, base + timedelta(seconds=59), None, "C", None, "Bo"))
    expected[301] = 300
    rows.append((400, 9, base + timedelta(seconds=10), "Other", "C", "Sports", "Ann"))
    posts = spark.createDataFrame(
        [(sid, uid, t, ti, co, ca, pn, None, None) for sid, uid, t, ti, co, ca, pn in rows],
        "sub_id BIGINT, user_id BIGINT, submitted_at TIMESTAMP_NTZ, title STRING, content STRING, category STRING, "
        "publisher_name STRING, client_news_id BIGINT, client_date_time STRING")
    got = {r.sub_id: r.first_sub_id for r in ingest.duplicate_submissions(posts).collect()}
    assert got == expected


def _python_publish(rows):
    """Frame, split and stamp upload rows with Python's json module: {(path, pos): (topic, object)}."""
    import re

    def unique(pairs):
        if len({k for k, _ in pairs}) != len(pairs):
            raise ValueError("duplicate key")
        return dict(pairs)

    out = {}
    for path, body, user_id, received_at in rows:
        framed = "[" + re.sub(r",[ \t\n\x0b\f\r]*\Z", "", body) + "]"
        try:
            objects = json.loads(framed, object_pairs_hook=unique)
        except ValueError:
            continue
        if not all(isinstance(o, dict) for o in objects):
            continue
        account = 0 if user_id is None else user_id
        topic = f"{account}_topic"
        stamp = received_at.strftime("%Y-%m-%d_%H:%M:%S")
        for pos, obj in enumerate(objects):
            merged = {k: v for k, v in obj.items() if k not in ("news_id", "date_time", "publisher_id")}
            merged.update(news_id=f"{topic}_{stamp}", date_time=stamp, publisher_id=account)
            out[(path, pos)] = (topic, merged)
    return out


def test_publish_uploads_matches_python(spark):
    from pressroom.plans import ingest as jobs
    from pressroom.sources import tables as T
    from tests.conftest import folder

    path = folder("sf0.01")
    rows = [tuple(r) for r in T.upload_files(spark, path).select("path", "body", "user_id", "received_at").collect()]
    want = _python_publish(rows)
    got = {(r.path, r.pos): (r.topic, json.loads(r.value)) for r in jobs.publish_uploads(spark, path).collect()}
    assert got == want
    objects = {(r.path, r.pos): json.loads(r.obj) for r in jobs.explode_batch(spark, path).collect()}
    assert set(objects) == set(want)


def test_explicit_body_formats(spark):
    # Made-up bodies: JSON Lines with a CRLF and a blank line, and a bracketed array.
    files = spark.createDataFrame([
        ("lines", '{"t":"1"}\r\n\n{"t":"2"}\n', 3, T0),
        ("array", '[{"t":"1"},{"t":"2"},{"t":"3"}]', 3, T0),
    ], "path STRING, body STRING, user_id BIGINT, received_at TIMESTAMP_NTZ")
    lines = ingest.stamped_uploads(files.where("path = 'lines'"), ingest.JSON_LINES).collect()
    assert sorted(json.loads(r.value)["t"] for r in lines) == ["1", "2"]
    arrays = ingest.stamped_uploads(files.where("path = 'array'"), ingest.ARRAY).collect()
    assert len(arrays) == 3
    assert ingest.upload_objects(files.where("path = 'lines'")).count() == 0


def _python_double_submits(rows, window=60):
    """Chains of equal posts with gaps of at most ``window`` seconds: {sub_id: first_sub_id} for non-first posts."""
    groups = {}
    for sub_id, user_id, at, title in rows:
        groups.setdefault((user_id, title), []).append((at, sub_id))
    out = {}
    for posts in groups.values():
        posts.sort()
        first, previous = None, None
        for at, sub_id in posts:
            if previous is None or (at - previous).total_seconds() > window:
                first = sub_id
            else:
                out[sub_id] = first
            previous = at
    return out


def test_double_submits_match_python_on_random_posts(spark):
    import random
    from datetime import timedelta

    rng = random.Random(3)
    base = datetime.datetime(2024, 5, 1, 10, 0, 0)
    rows = []
    for sub_id in range(400):
        # Made-up posts: few accounts and titles, times on whole and half seconds so ties and exact 60 s gaps occur.
        at = base + timedelta(seconds=rng.choice([0, 30, 60, 90, 120, 181, 240, 300, 301, 360, 500, 560, 620]) + rng.choice([0, 0.5]))
        rows.append((sub_id, rng.choice([1, 2, None]), at, rng.choice(["A", "B", None])))
    posts = spark.createDataFrame(
        [(sid, uid, at, title, "C", "Sports", "Ann", None, None) for sid, uid, at, title in rows],
        "sub_id BIGINT, user_id BIGINT, submitted_at TIMESTAMP_NTZ, title STRING, content STRING, category STRING, "
        "publisher_name STRING, client_news_id BIGINT, client_date_time STRING")
    got = {r.sub_id: r.first_sub_id for r in ingest.duplicate_submissions(posts).collect()}
    assert got == _python_double_submits(rows)
