"""Removing long passages that occur more than once, whatever their place in a document.

Every string of 200 bytes that also starts anywhere else is removed, so documents that
only share a paragraph are found too, and cuts fall on bytes, not on lines.  Repeats are
found in a suffix array: suffixes that start alike stand next to each other in it.

The array is built in shards that no repeat can straddle.

* The key of a 200-byte string is the smallest hash of the 64-byte strings in it.  Equal
  strings have equal keys, so a key that occurs once proves its strings unique, and all
  texts of one key go to one shard.  Neighbouring strings mostly share a key and travel
  together, as a *passage*.
* Each shard is sorted by the difference-cover algorithm (:func:`suffix_array`): the
  suffixes at two of every three places are sorted by their first three symbols, the names
  of these triples make a shorter text to sort in the same way, and the remaining
  suffixes are merged in.
* Neighbours in the array are compared over 200 bytes.

Equal passages are sorted as one text that is known to occur twice.  A key with very many
different passages is dealt out again string by string.

Defined results: a null text is empty.  Texts under 200 bytes lose nothing.  Rows that repeat
an id and a text are copies of each other like any others, so both lose all of a long text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.common import columns_of, stored, whole_groups

LENGTH = 200
#: Keys are hashes of strings of so many bytes, a power of two.
GRAM = 64
#: Texts are hashed so many bytes at a time, and a passage holds so many strings at most.
BLOCK_BYTES = 1 << 20
PLACES = 2 * BLOCK_BYTES
PASSAGE_STRINGS = 256
#: A key with more different passages than this is dealt out string by string.
CROWDED = 4096
#: So many keys are sorted together, few enough for a processor's cache.
SORTED_KEYS = 400

MULTIPLIER = 0x9E3779B97F4A7C15


def string_keys(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of the 200-byte string at each place of ``text`` (bytes), and where the first 64 bytes with that hash start."""
    sums, width, factor = text.astype(np.uint64) + np.uint64(1), 1, MULTIPLIER
    while width < GRAM:
        sums = sums[:-width] * np.uint64(factor) + sums[width:]
        width, factor = 2 * width, factor * factor % 2**64
    sums ^= sums >> np.uint64(29)
    sums *= np.uint64(MULTIPLIER)
    sums ^= sums >> np.uint64(32)
    # The lowest bits make way for the place, so that the smallest number tells it.
    smallest = sums & ~np.uint64(PLACES - 1) | np.arange(len(sums), dtype=np.uint64)
    width, grams = 1, LENGTH - GRAM + 1
    while 2 * width <= grams:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[: len(smallest) - (grams - width)], smallest[grams - width :])
    places = (smallest & np.uint64(PLACES - 1)).astype(np.int64)
    return sums[places].view(np.int64), places


def passages_of(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """``start, strings, key, times`` of a text's passages: neighbouring 200-byte strings with the same key.

    ``times`` is 2 if the key's 64 bytes occur more than once in the passage, which may then repeat itself.
    """
    for at in range(0, len(text) - LENGTH + 1, BLOCK_BYTES):
        keys, places = string_keys(np.frombuffer(text, np.uint8, min(BLOCK_BYTES + LENGTH - 1, len(text) - at), at))
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            for first in range(start, end, PASSAGE_STRINGS):
                last = min(first + PASSAGE_STRINGS, end) - 1
                yield at + first, last - first + 1, int(keys[first]), 1 + int(places[first] != places[last])


def _named(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 1 on that order ``keys`` and tell them apart, and the keys' places in this order."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=-1) != 0
    names = np.empty(len(keys), dtype=np.int64)
    names[order] = np.cumsum(new)
    return names, order


def _joined(a: np.ndarray, b: np.ndarray, base: int, room: int) -> np.ndarray:
    """One number for each pair ``a, b`` of numbers below ``base``, in their order; renumbered if ``room`` more don't fit behind."""
    pairs = a * base + b
    return pairs if base * base * room < 2**63 else _named(pairs)[0]


def suffix_array(symbols: np.ndarray, length: int = LENGTH, reach: int = 1) -> np.ndarray:
    """The places of ``symbols`` (positive integers) in the order of the suffixes that start there.

    Suffixes that agree in their first ``length`` bytes may come in any order among
    themselves, so recursion ends where names stand for that many; a symbol stands for ``reach``.
    """
    n, base = len(symbols), int(symbols.max(initial=0)) + 1
    padded = np.concatenate([symbols, np.zeros(4, dtype=np.int64)])
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    if not len(sample):
        return np.arange(n)
    triples = _joined(padded[sample], padded[sample + 1], base, base) * base + padded[sample + 2]
    if reach == 1 and base**3 <= 1 << 24:  # few enough to name them without sorting
        names = np.cumsum(np.bincount(triples) > 0)[triples]
        order = None
    else:
        names, order = _named(triples)
    if order is not None and (3 * reach >= length or names.max() == len(names)):
        sampled = sample[order]
    else:
        sampled = sample[suffix_array(names, length, 3 * reach)]
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    sampled = sampled[sampled < n]

    # A remaining suffix and one of either class are told apart by one or two symbols and the ranks behind them.
    rest, first, second = np.arange(0, n, 3), sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    one = padded[rest] * len(rank) + rank[rest + 1]
    order = np.argsort(one)
    rest, one = rest[order], one[order]
    before = np.searchsorted(padded[first] * len(rank) + rank[first + 1], one)
    both = np.concatenate([second, rest])
    two = _joined(padded[both], padded[both + 1], base, len(rank)) * len(rank) + rank[both + 2]
    before += np.searchsorted(two[: len(second)], two[len(second) :])
    merged = np.full(n, -1)
    merged[np.arange(len(rest)) + np.maximum.accumulate(before)] = rest
    merged[merged < 0] = sampled
    return merged


def repeated_strings(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, whether the 200-byte string at each place also starts elsewhere in ``texts``."""
    joined = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    whole = np.ones(len(joined) - 8, dtype=bool)
    for end in ends:
        whole[max(end - LENGTH + 1, 0) : end] = False
    used = np.bincount(joined[:-8], minlength=256) > 0
    order = suffix_array(np.cumsum(used)[joined[:-8]])
    order = order[whole[order]]
    eights = np.lib.stride_tricks.sliding_window_view(joined, 8).copy().view(np.uint64).ravel()
    same = np.arange(len(order) - 1)
    for at in range(0, LENGTH, 8):
        same = same[eights[order[same] + at] == eights[order[same + 1] + at]]
    repeated = np.zeros(len(joined) - 8, dtype=bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    return [part[: max(len(part) - LENGTH + 1, 0)] for part in np.split(repeated, ends[:-1])]


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    """Where runs of true values start, and where they end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, text in enumerate(batch.column("text")):
            text = text.as_py() or b""
            rows += [(i, start, n, key, times, crc32(text[start : start + n + LENGTH - 1]) >> 1) for start, n, key, times in passages_of(text)]
        row, *columns = np.array(rows, dtype=np.int64).reshape(-1, 6).T
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(row)), *(pa.array(c).cast(t) for c, t in zip(columns, types))],
            ["doc", "start", "strings", "key", "times", "variant"],
        )


def _fingerprint(text: bytes) -> int:
    return int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each document.  Of equal ones in a task, ``nth`` numbers them and only the first has its text."""
    given = Counter()
    for batch in batches:
        rows = []
        for i, (text, passages) in enumerate(zip(batch.column("text"), batch.column("passages"))):
            text = text.as_py()
            for p in passages.as_py():
                parts = [(p["start"], p["strings"])]
                if p["crowded"]:
                    parts = [(p["start"] + at, 1) for at in range(p["strings"])]
                for start, strings in parts:
                    part = text[start : start + strings + LENGTH - 1]
                    passage = _fingerprint(part)
                    key = passage if p["crowded"] else p["key"]
                    given[key, passage] += 1
                    nth = given[key, passage]
                    rows.append((i, start, key, passage, nth, part if nth == 1 else None))
        row, *columns = zip(*rows) if rows else [()] * 6
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(row, pa.int64())), *map(pa.array, columns, types)],
            ["doc", "start", "key", "passage", "nth", "text"],
        )


def _sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where the strings of each passage are repeated.  Rows come by key and passage, those with a text first."""
    passage = ["key", "passage"]
    for groups in whole_groups(batches, "key"):
        for _, rows in groups.groupby((groups["key"] != groups["key"].shift()).cumsum() // SORTED_KEYS):
            first, copied = ~rows.duplicated(passage), rows.duplicated(passage, keep=False)
            flags = repeated_strings(rows.loc[first, "text"].tolist())
            found = rows.loc[first, passage].assign(runs=[_runs(f | c) for f, c in zip(flags, copied[first])])
            yield found[found["runs"].map(len) > 0]


def _identified(documents: DataFrame) -> DataFrame:
    """``doc, text``: the id with a hash of the text, which tells rows of the same id apart, and the text in UTF-8."""
    doc = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    return documents.select(doc.alias("doc"), F.col("text").cast("binary").alias("text"))


def _repeated_keys(passages: DataFrame) -> DataFrame:
    """``key, crowded``: keys that occur more than once; crowded if in very many different passages."""
    counts = stored(passages.groupBy("key").agg(F.sum("times").alias("n")).where("n > 1"), "key-counts")
    often = passages.join(counts.where(F.col("n") > CROWDED).select("key"), "key", "left_semi")
    variants = often.select("key", "variant").distinct().groupBy("key").count()
    crowded = variants.select("key", (F.col("count") > CROWDED).alias("crowded"))
    return stored(counts.join(crowded, "key", "left").select("key", F.coalesce("crowded", F.lit(False)).alias("crowded")), "keys")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc, spans``: where ``doc_id, text`` rows hold repeated 200-byte strings, as unsorted ``first, end`` bytes."""
    docs = _identified(documents)
    doc_type = docs.schema["doc"].dataType.simpleString()
    passages = stored(docs.mapInArrow(_cut, f"doc {doc_type}, start INT, strings INT, key LONG, times INT, variant INT"), "passages")
    suspects = passages.join(_repeated_keys(passages), "key").groupBy("doc").agg(
        F.collect_list(F.struct("start", "strings", "key", "crowded")).alias("passages")
    )
    read = docs.join(suspects, "doc").mapInArrow(
        _read, f"doc {doc_type}, start INT, key LONG, passage LONG, nth INT, text BINARY"
    )
    copies = Window.partitionBy("key", "passage").orderBy(F.col("text").isNull())
    found = (
        read.where("nth <= 2").select("key", "passage", "text").repartition("key")
        .withColumn("copy", F.row_number().over(copies)).where("copy <= 2").drop("copy")
        .mapInPandas(_sort, "key LONG, passage LONG, runs ARRAY<STRUCT<first: LONG, last: LONG>>")
    )
    strings = read.select("doc", "start", "key", "passage").join(found, ["key", "passage"]).select("doc", "start", F.inline("runs"))
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + LENGTH).alias("end"))
    return strings.groupBy("doc").agg(F.collect_set(span).alias("spans"))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, kept, end, n_spans = text.as_py() or b"", [], 0, 0
            for span in sorted(spans.as_py() or [], key=lambda s: s["first"]):
                if span["first"] > end or not n_spans:
                    kept.append(text[end : span["first"]])
                    n_spans += 1
                end = max(end, span["end"])
            kept = b"".join([*kept, text[end:]])
            rows.append((len(text), len(text) - len(kept), n_spans, kept))
        columns = zip(*rows) if rows else [()] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text (``doc_id, text``) without its repeated strings, in UTF-8.

    ``n_spans`` counts the gaps.  ``kept`` is binary, since a gap may start within a character.
    """
    marked = _identified(documents).join(repeated_spans(documents), "doc", "left")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return marked.select("doc.doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {id_type}, n_bytes LONG, n_removed LONG, n_spans LONG, kept BINARY"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without repeated passages, with a digest of it."""
    left = remove_repeats(columns_of(spark, folder, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
