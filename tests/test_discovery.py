"""Near-duplicates and byline-account components against brute-force versions."""

from __future__ import annotations

import itertools
import json
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from pressroom.operators import similarity
from pressroom.sources.tables import table_path

TOKEN = re.compile(r"[\w]+(?:[-'./][\w]+)*")


def _valid_records(path: str):
    """(seq, topic, object) of valid records, decoded with Python's json module."""
    con = duckdb.connect()
    rows = con.sql(f"SELECT DISTINCT ON (seq) seq, topic, value FROM read_parquet('{table_path(path, 'article_log')}')").fetchall()
    out = []
    for seq, topic, value in rows:
        def no_dupes(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                raise ValueError("duplicate key")
            return dict(pairs)
        try:
            obj = json.loads(value, object_pairs_hook=no_dupes)
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append((seq, topic, obj))
    return out


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _word_set(text: str) -> frozenset:
    # Python's \w also matches combining marks; keep letters, digits and underscore only.
    lowered = text.lower()
    words = re.findall(r"[^\W]+(?:[-'./][^\W]+)*", lowered)
    return frozenset(words)


def test_prose_of_few_words_makes_few_candidates(spark):
    """Unrelated sets that share a quarter of their words are not compared with each other."""
    words = F.transform(F.sequence(F.lit(0), F.lit(59)), lambda i: F.pmod(F.xxhash64("id", i), F.lit(150)))
    sets = spark.range(3000).select("id", F.transform(F.array_distinct(words), lambda w: F.xxhash64(w)).alias("hashes"))
    sketched = sets.select("id", similarity.sketches()("hashes").alias("s")).select("id", "s.keys")
    assert similarity.candidates(sketched).count() < 30
