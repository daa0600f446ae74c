"""Resampling, passage removal and hard negatives against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from pressroom.llm import hard_negatives, resampling, suffix_dedup

WORDS = [f"w{i}" for i in range(300)] + ["É", "naïve", "東京"]


def documents(spark, rows):
    """Rows with a further column whose name needs quoting."""
    return spark.createDataFrame([(*row, "x") for row in rows], "doc_id LONG, text STRING, `a.b` STRING")


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def buckets_of(text):
    """Lower-cases A-Z alone, so that other capitals stay as they are."""
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


@pytest.mark.parametrize("block_bytes", [1, 7, 50, 1 << 20])
def test_features_do_not_depend_on_blocks(monkeypatch, block_bytes):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", block_bytes)
    for text in ["", "  ", "One", "a b", "A, b;c d'e É f g 9\x00z ", prose(random.Random(1), 60)]:
        blocks = list(resampling.feature_blocks(text.encode()))
        n_words, buckets = buckets_of(text)
        assert sum(n for n, _ in blocks) == n_words
        assert Counter(b for _, found in blocks for b in found.tolist()) == Counter(buckets)


def test_resampling_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.choice([5, 19, 20, 80]))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, prose(rng, 5000)), (None, prose(rng, 30)), rows[3]]
    target = [prose(random.Random(3), 40), None, rows[7][1]]
    got = resampling.resample(documents(spark, rows), documents(spark, enumerate(target)), percent=10).collect()

    features = [buckets_of(text) for _, text in rows]
    corpus, wanted = Counter(b for _, f in features for b in f), Counter(b for t in target for b in buckets_of(t)[1])
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    expected, eligible = [], []
    for (doc_id, _), (n_words, found) in zip(rows, features):
        weight, score = sum(map(gain, found)), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
            eligible += [(-score, doc_id)] if n_words >= 20 else []
        expected.append((doc_id, len(found), weight, score))
    assert Counter(tuple(r)[:4] for r in got) == Counter(expected)
    drawn = sorted(eligible)[: len(eligible) * 10 // 100]
    assert sorted((r["rank"], r["doc_id"]) for r in got if r["rank"]) == [(i, d) for i, (_, d) in enumerate(drawn, 1)]
    assert resampling.resample(documents(spark, rows).limit(0), documents(spark, [])).count() == 0


def test_suffix_array_equals_sorting():
    rng = random.Random(4)
    for _ in range(200):
        letters = rng.choice([1, 2, 4, 250])
        text = bytes(rng.randint(1, letters) for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 50, 400])))
        found = suffix_dedup.suffix_array(np.frombuffer(text, np.uint8).astype(np.int64), length=10**9)
        assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowded", [suffix_dedup.CROWDED, 3])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    rng = random.Random(5)
    shared = prose(rng, 90)
    rows = [(i, prose(rng, rng.choice([3, 60, 200]))) for i in range(30)]
    rows += [(100 + i, f"{prose(rng, 5)} {shared[i:]} {prose(rng, 30)}") for i in range(12)]
    rows += [(200, None), (201, ""), (202, "a" * 900), (203, "line of one kind\n" * 40), (204, shared[:199]), rows[5], (7, shared), (None, shared)]
    texts = [(text or "").encode() for _, text in rows]
    strings = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - 199):
            gone[i : i + 200] |= strings[text[i : i + 200]] > 1
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[doc_id, len(text), len(text) - len(kept), int((np.diff(gone.astype(int)) == -1).sum()), kept] += 1
    got = suffix_dedup.remove_repeats(documents(spark, rows)).collect()
    assert Counter((*tuple(r)[:4], bytes(r["kept"])) for r in got) == expected
    assert suffix_dedup.remove_repeats(documents(spark, rows).limit(0)).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(600, 1)) + rng.normal(size=(600, 11))).round(2)
    vectors[300:340] = vectors[300]
    labels = rng.integers(0, 4, 600)
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(900, None, [1.0]), (901, 1, None), (902, 1, [float("nan")]), (903, 1, [1.0, None]), (904, 2, [float("inf")]), (905, 9, [1.0] * 11), rows[8]]
    table = hard_negatives.integer_vectors(spark.createDataFrame(rows + odd, "vec_id LONG, label INT, embedding ARRAY<DOUBLE>"))
    got = hard_negatives.mine(table, table.where("vec_id % 20 = 0 OR vec_id > 900")).collect()

    whole = np.floor(256 * np.vstack([vectors, np.ones(11)])).astype(int)
    ids, labels = np.array([*range(600), 905]), np.append(labels, 9)
    expected = set()
    for a in np.flatnonzero((ids % 20 == 0) | (ids > 900)):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            expected |= {(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fit, 1)}
    assert len(got) == len(expected) > 300 and {tuple(r) for r in got} == expected
    assert hard_negatives.mine(table.limit(0), table).count() == 0
