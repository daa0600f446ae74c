"""Near-duplicate documents by SimHash fingerprint, joined through vantage-point trees.

A fingerprint has 64 bits; documents are linked when theirs differ in at most a
few.  Distances of whole fingerprints crowd around 32 bits, where triangle bounds
prune nothing, so the trees are built over the four 16-bit quarters: if two
fingerprints differ in at most ``4 * r + 3`` bits, some quarter differs in at most
``r``.  A vantage-point tree splits the quarter's value space by Hamming distance
to a vantage value.  Every fingerprint has a home shard in each tree; it also
visits each later shard that the triangle inequality cannot rule out within ``r``
and that has a value so near, so both ends of any link meet in a shard, where the
whole fingerprints are compared.

Exact copies share one fingerprint and enter the join once.  A shard reports a
spanning set of links, never all pairs of a group.  Connected components over
these links give the groups.

Defined results: a null or blank text has the fingerprint zero and is linked
like any other; a text of fewer words than a shingle is one shingle.  Repeated
rows stay and fall into the same group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import columns_of, stored, whole_groups
from pressroom.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
QUARTERS = 4
#: Values of a quarter that share a shard.
SHARD_VALUES = 64
#: Shingles hashed at a time, and fingerprints compared at a time.
CHUNK = 1 << 16
COMPARED = 64

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as an unsigned number."""
    words = _WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans[at : at + CHUNK]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@cache
def shard_routes(radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A vantage-point tree over all 16-bit values, as routes.

    Returns each value's home shard, and the later shards it visits: those of
    value ``x`` are ``shards[starts[x]:starts[x + 1]]``.
    """
    home = np.zeros(1 << 16, dtype=np.int32)
    values, shards = [], []
    todo, n = [(np.arange(1 << 16), np.arange(1 << 16))], 0
    while todo:
        members, visitors = todo.pop()
        if len(members) <= SHARD_VALUES:
            home[members] = n
            visitors = visitors[np.bitwise_count(visitors[:, None] ^ members).min(1) <= radius]
            values.append(visitors)
            shards.append(np.full(len(visitors), n))
            n += 1
            continue
        vantage = members[0]
        distance = np.bitwise_count(members ^ vantage)
        middle = min(int(np.median(distance)), int(distance.max()) - 1)
        visiting = np.bitwise_count(visitors ^ vantage).astype(int)
        todo.append((members[distance > middle], visitors[visiting + radius > middle]))
        todo.append((members[distance <= middle], visitors[visiting - radius <= middle]))
    value, shard = np.concatenate(values), np.concatenate(shards)
    later = shard > home[value]
    value, shard = value[later], shard[later]
    order = np.argsort(value, kind="stable")
    return home, np.searchsorted(value[order], np.arange((1 << 16) + 1)), shard[order].astype(np.int32)


def _route(fingerprints: np.ndarray, radius: int) -> pd.DataFrame:
    """Rows ``shard, at_home, fingerprint``: each fingerprint's home and visits in all four trees."""
    home, starts, shards = shard_routes(radius)
    n_shards, out = int(home.max()) + 1, []
    for quarter in range(QUARTERS):
        value = (fingerprints.view(np.uint64) >> np.uint64(16 * quarter)).astype(np.int64) & 0xFFFF
        visits = starts[value + 1] - starts[value]
        first = np.repeat(starts[value] - np.concatenate([[0], np.cumsum(visits)[:-1]]), visits)
        base = quarter * n_shards
        out.append(pd.DataFrame({"shard": base + home[value], "at_home": True, "fingerprint": fingerprints}))
        out.append(
            pd.DataFrame(
                {
                    "shard": base + shards[first + np.arange(len(first))],
                    "at_home": False,
                    "fingerprint": np.repeat(fingerprints, visits),
                }
            )
        )
    return pd.concat(out)


def spanning_links(members: np.ndarray, visitors: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs of members, and of members with visitors, within the distance connect."""
    items = np.concatenate([members, visitors])
    group = np.arange(len(items))
    for at in range(0, len(members), COMPARED):
        near = np.bitwise_count(members[at : at + COMPARED, None] ^ items[None, :]) <= max_distance
        if np.count_nonzero(near) == len(near):  # each only meets itself
            continue
        a, b = np.nonzero(near)
        a += at
        while len(a := a[(apart := group[a] != group[b])]):
            b = b[apart]
            joined = np.arange(len(items))
            np.minimum.at(joined, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
            while (further := joined[joined]).tobytes() != joined.tobytes():
                joined = further
            group = joined[group]
    linked = group != np.arange(len(items))
    return items[group[linked]], items[linked]


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (one column of longs) within the distance."""
    radius = max_distance // QUARTERS

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield _route(rows["fingerprint"].to_numpy(), radius)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "shard"):
            values, at_home = rows["fingerprint"].to_numpy().view(np.uint64), rows["at_home"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(rows["shard"])) + 1), len(rows)]
            for one in map(slice, bounds, bounds[1:]):
                a, b = spanning_links(values[one][at_home[one]], values[one][~at_home[one]], max_distance)
                if len(a):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = fingerprints.mapInPandas(route, "shard INT, at_home BOOLEAN, fingerprint LONG")
    return routed.repartition("shard").sortWithinPartitions("shard").mapInPandas(link, "a LONG, b LONG").distinct()


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``documents`` (``doc_id, text``).

    The component id is the smallest document id that can be reached over links.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in rows["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "fingerprint": prints.view(np.int64)})

    prints = stored(documents.select("doc_id", "text").mapInPandas(hashed, "doc_id LONG, fingerprint LONG"), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_distance))
    members = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(columns_of(spark, folder, "documents", "doc_id", "text"))
