"""De-duplication, decontamination, archives, packing and search against brute force, on small made-up rows."""

from __future__ import annotations

import io
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressroom.llm import decontamination, line_dedup, neighbours, packing, simhash, warc
from pressroom.session import fresh_path

WORDS = [f"w{i}" for i in range(400)]


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id LONG, text STRING")


def test_fingerprint_of_short_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b") == simhash.fingerprint("a  B") != 0


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = [text(rng, 300) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, " ".join([*t.split()[:-1], "changed"])) for i, t in enumerate(base * 3)]
    rows += [(500, None), (501, ""), (3, base[3]), (3, base[3])]
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    prints = np.array([int(r["fingerprint"], 16) for r in got], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= simhash.MAX_DISTANCE
    labels = np.array([r["doc_id"] for r in got])
    while not np.array_equal(labels, lower := np.where(near, labels[None, :], 10**9).min(1)):
        labels = lower
    assert [r["component_id"] for r in got] == labels.tolist()
    assert simhash.near_duplicates(documents(spark, [(1, "x")]).limit(0)).count() == 0


def shingle_set(line):
    words = re.findall(r"[^\W_]+", line.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(2)
    lines = [text(rng, rng.choice([3, 8, 60])) for _ in range(60)]
    lines += [" ".join(["start", *line.split()[1:]]) for line in lines]
    lines += ["All rights reserved.", "all rights (reserved)", "--", ""]
    # A large group of lines that differ by a word, and a chain in which only neighbours are similar.
    group = text(rng, 60).split()
    lines += [" ".join([*group[:i], "x", *group[i + 1 :]]) for i in range(60)]
    lines += [" ".join(group[i : i + 40]) for i in range(20)]
    rows = [(i, "\n".join(rng.sample(lines, 5))) for i in range(160)] + [(190, None), (191, "")]
    seen, expected = [], {}
    for doc_id, t in rows:
        kept = []
        for line in (t or "").split("\n"):
            new = shingle_set(line)
            if not any(len(new & old) >= 0.8 * len(new | old) for old in seen if new):
                kept.append(line)
            seen.append(new)
        expected[doc_id] = None if t is None else "\n".join(kept)
    got = line_dedup.remove_repeated_lines(documents(spark, rows))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected
    assert line_dedup.remove_repeated_lines(got.limit(0)).count() == 0


def test_leaks_with_changed_words_are_found(spark):
    rng = random.Random(3)
    items = [(i, text(rng, 25)) for i in range(20)] + [(90, None), (91, "too short")]
    rows = []
    for i, item in items[:20]:
        words = item.upper().split()
        words[4] = words[16] = "other"
        rows.append((i, f"{text(rng, 200)} {' '.join(words)}, {text(rng, 50)}"))
    rows += [(50 + i, text(rng, 300)) for i in range(20)] + [(80, None), (81, ""), (82, "too short")]
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    found = decontamination.find_leaks(documents(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(20)}
    assert {r["first_word"] for r in found} == {200}
    assert decontamination.find_leaks(documents(spark, rows), benchmark.limit(0)).count() == 0


def test_few_texts_without_hits_are_verified(spark, monkeypatch):
    verified = []

    def texts_with_hits(*args):
        verified.append(chosen(*args))
        return verified[-1]

    chosen = decontamination._texts_with_hits
    monkeypatch.setattr(decontamination, "_texts_with_hits", texts_with_hits)
    item = text(random.Random(5), 25)
    rows = spark.range(2000).select("id", F.when(F.col("id") % 400 == 7, item).otherwise("nothing to be found here"))
    found = decontamination.find_leaks(rows.toDF("doc_id", "text"), spark.createDataFrame([(1, item)], "item_id LONG, text STRING"))
    assert {r["doc_id"] for r in found.collect()} == {7, 407, 807, 1207, 1607}
    assert verified[0].count() < 20


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_archives_read_back_whatever_the_cuts(spark, split_bytes):
    pages = [(i, f"https://a.example/{i}\r\n", f"<p>{'é' * 600}{i % 3}</p>") for i in range(9)] + [(20, None, None), (21, "x", "")]
    path = fresh_path(spark, "warc-test")
    warc.write_archives(warc.capture_records(spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING")), path)
    read = {r["record_id"]: r for r in warc.read_archives(spark, path, split_bytes).collect()}
    assert len(read) == len(pages)
    assert {k for k, r in read.items() if r["record_type"] == "response"} == {f"urn:page:{i}" for i in (6, 7, 8, 20, 21)}
    assert read["urn:page:1"]["refers_to"] == "urn:page:7" and read["urn:page:1"]["payload_bytes"] == 1208
    assert bytes(read["urn:page:8"]["payload"]).decode() == pages[8][2]


@pytest.mark.parametrize("length", [10, 3900, 4100, 300_000])
def test_records_with_long_addresses_are_found(length):
    address = "https://a.example/" + random.Random(length).randbytes(length // 2).hex()
    record = {"record_type": "response", "record_id": "a", "target_uri": address, "payload": b"text", "payload_bytes": 4,
              "payload_digest": "00" * 20}
    data = warc.encode_record(record, "2024-01-01T00:00:00Z") * 3
    cut = len(data) // 3
    found = [r for at in range(0, len(data), cut) for r in warc.records_in_range(io.BytesIO(data), at, at + cut, len(data))]
    assert [r["target_uri"] for r in found] == [address] * 3


def test_magic_inside_a_member_is_no_record():
    record = {"record_type": "response", "record_id": "a", "target_uri": "", "payload": os.urandom(3000) + warc.GZIP_MAGIC * 50,
              "payload_bytes": 3150, "payload_digest": "00" * 20}
    data = warc.encode_record(record, "2024-01-01T00:00:00Z") * 5
    found = [r for at in range(0, len(data), 500) for r in warc.records_in_range(io.BytesIO(data), at, at + 500, len(data))]
    assert [r["payload"] for r in found] == [record["payload"]] * 5


def test_word_ids_equal_the_tokenizer():
    ids = packing.word_ids(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    texts = ["Don't STOP, it's ÉCOLE! İx ΌΣΟΣ a\tb 12a <|endoftext|> “q”\x85z é", "", " \n "]
    expected = [ids.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [i.tolist() for i in ids.encode(texts)] == expected


def test_ids_of_any_mixture_of_characters_equal_the_tokenizer():
    ids = packing.word_ids(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rng = random.Random(5)
    plain, other = "abestmdlrvESTM''_-.,!<|>019 \n éÉßÿ’–…", "²½ªµ\t\r\x00\xa0×÷İıΣσς中अि\u0301\u2028ſ"
    texts = ["".join(rng.choices(plain + other * (i % 2), k=rng.randint(0, 60))) for i in range(3000)]
    texts += ["<|endoftext|> it's I'LL 'tis ,'s ''s 's's don't_x", "word" * 5000]
    expected = ids.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [found.tolist() for found in ids.encode(texts)] == [e.ids for e in expected]


def test_packing_keeps_every_token(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, rng.choice([1, 40, 300, 3000]))) for i in range(60)] + [(90, None), (91, ""), (5, "again")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    pieces = packing.pack(documents(spark, rows), path).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert lengths.max() <= packing.SEQUENCE_TOKENS and (lengths < packing.SEQUENCE_TOKENS).sum() <= 8
    ids = packing.word_ids(path)
    for doc_id, t in rows[:-1]:
        if doc_id != 5:
            own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
            assert [*ids.encode([t or ""])[0].tolist(), packing.END_TOKEN] == np.concatenate(own["ids"].tolist()).tolist()
    assert packing.pack(documents(spark, rows).limit(0), path).count() == 0


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 16))
    vectors[200:260] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None] * 8), (9005, [1.0]), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id LONG, embedding ARRAY<DOUBLE>")
    got = neighbours.nearest(table, table.where("vec_id % 100 = 0 OR vec_id > 9000")).toPandas()
    hits = 0
    for i in range(0, 4000, 100):
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        best = [j for j in np.lexsort((np.arange(4000), distance)) if j != i][:10]
        hits += len(set(best) & set(got[got["query_id"] == i]["vec_id"]))
    assert hits >= 0.9 * 400 and set(got["query_id"]) == set(range(0, 4000, 100))
    assert got[got["query_id"] == 200].sort_values("rank")["vec_id"].tolist() == list(range(201, 211))
