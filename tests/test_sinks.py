"""Sinks: versioned CSV replacement and the topic-partitioned log store."""

from __future__ import annotations

import tempfile

from pressroom.sources import versioned_csv


def test_csv_write_replaces_current_output(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    first = spark.createDataFrame([(1, "a b"), (2, "")], "seq BIGINT, summary STRING")
    second = spark.createDataFrame([(3, None), (4, "c")], "seq BIGINT, summary STRING")
    versioned_csv.write(first, path)
    assert sorted(versioned_csv.read(spark, path, "seq BIGINT, summary STRING").collect()) == sorted(first.collect())
    versioned_csv.write(second, path)
    assert sorted(versioned_csv.read(spark, path, "seq BIGINT, summary STRING").collect()) == sorted(second.collect())


def test_directory_append_assigns_new_ids(spark):
    from pressroom.plans import feeds
    from pressroom.sources import tables as T
    from tests.conftest import folder

    path = folder("odd")
    before = {(r.user_id, r.username) for r in T.publishers(spark, path).collect()}
    handles = [r.publisher_name for r in T.submissions(spark, path).where("user_id IS NULL AND publisher_name IS NOT NULL").collect()]
    after = [(r.user_id, r.username) for r in feeds.directory_append(spark, path).collect()]
    added = [row for row in after if row not in before]
    assert before <= set(after)
    assert len(after) == len(before) + len(handles)
    assert sorted(name for _, name in added) == sorted(handles)
    top = max(uid for uid, _ in before)
    assert len({uid for uid, _ in added}) == len(added) and all(uid > top for uid, _ in added)
