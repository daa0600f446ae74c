"""All stages of the pipeline on small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from pressroom.session import fresh_path
from tests.conftest import folder


def test_near_copies_leave_no_scraps_and_columns_keep_any_name(spark):
    rng = random.Random(7)
    words = [f"word{i}" for i in range(500)]
    lines = lambda n: [" ".join(rng.choices(words, k=12)) + "." for _ in range(n)]
    texts = [lines(20) for _ in range(12)]
    copies = [[*text[:-1], "one line of its own that nothing else has here"] for text in texts[:6]]
    rows = [(i, "\n".join(text), "x", 1) for i, text in enumerate(texts + copies)] + [(90, None, None, None), (None, "y", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, `a.b` STRING, removed INT")

    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        path = fresh_path(spark, "stage")
        stages[name](spark, docs, folder("sf0.01")).write.parquet(path)
        left = spark.read.parquet(path)
        assert left.columns == docs.columns
        if name == "line dedup":
            assert {r["doc_id"] for r in left.select("doc_id").collect()} >= set(range(12))
            assert left.where(F.col("doc_id").between(12, 17)).count() == 0
