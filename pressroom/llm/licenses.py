"""License scan: phrases that name a license, and text blocks that contain a license notice.

Notices are found by an exact set-similarity join.  Texts are cut into
overlapping blocks, and a block matches a template when it contains at least a
given share of the template's distinct words.  Words are ordered by how many
blocks of the whole corpus have them, rarest first.  A block that reaches the
share must hold one of the template's first (rarest) words, the template's
prefix, so only these are joined.  Blocks with too few template words (length
filter), and matches after which too few words are left in either set (positional
filter), are dropped before the overlap is counted.

Only words that some template has can add to an overlap, so blocks are reduced to
these when the text is read; their number is bounded by the templates.

Defined results: a null text is empty; repeated rows are reported once each.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import columns_of, stored

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices that projects and works carry, and their labels.
TEMPLATES = {
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-notice": "you may not use this file except in compliance with the License. You may obtain a copy of the "
    "License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "gpl-work": "This work is licensed under the GNU General Public License",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
}
#: Share of a template's words that a block must contain.
CONTAINMENT = 0.9
#: Blocks have so many words, or twice those of the longest template, and start half as far apart, so any notice lies within one.
BLOCK_WORDS = 128

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return _WORD.findall((text or "").encode().lower())


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Where the words of a phrase stand one after another, with its label."""
    found, present = [], set(words)
    for phrase, label in phrases.items():
        parts = words_of(phrase)
        if present.issuperset(parts):
            at = -1
            for _ in range(words.count(parts[0])):
                at = words.index(parts[0], at + 1)
                if words[at : at + len(parts)] == parts:
                    found.append((at, label))
    return found


def telling_part(notice: list[bytes], longer: list[bytes]) -> list[bytes]:
    """The part of a notice that a longer one with all its words says differently, with a word on each side.

    This is the whole notice if the longer one has it word for word.
    """
    pairs = set(zip(longer, longer[1:]))
    own = [i for i, pair in enumerate(zip(notice, notice[1:])) if pair not in pairs]
    return notice[max(0, own[0] - 1) : own[-1] + 3] if own else notice


def places_outside(words: list[bytes], part: list[bytes], longer: list[bytes]) -> list[int]:
    """Where ``part`` stands in ``words`` outside of ``longer``."""
    places = lambda wanted: [at for at, _ in phrase_places(words, {b" ".join(wanted).decode(): ""})]
    found = places(part)
    around = places(longer) if found else []
    return [at for at in found if not any(a <= at and at + len(part) <= a + len(longer) for a in around)]


def scan_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Licenses of ``documents`` (``doc_id, text``).

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    notices, score``: places of phrases with their first and last word number,
    the labels of the phrases, and an array of the notices found, each with its
    ``label``, the ``start`` of its block and the ``share`` of its words there.
    The score is 1 with a phrase, else the best share.
    """
    sets = {label: set(words_of(text)) for label, text in templates.items()}
    number = {word: i for i, word in enumerate(sorted(set().union(*sets.values())))}
    in_order = {label: words_of(text) for label, text in templates.items()}
    half = max([BLOCK_WORDS // 2, *map(len, in_order.values())])
    nested = [
        (label, other, telling_part(in_order[label], in_order[other]), in_order[other])
        for label in sets for other in sets if sets[other] > sets[label]
    ]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "n_words", "places", "blocks", "apart"]
        for rows in batches:
            out = []
            for doc_id, text in rows.itertuples(index=False):
                words = words_of(text)
                halves = [set(map(number.get, words[at : at + half])) for at in range(0, len(words), half)]
                blocks = [
                    {"start": i * half, "words": sorted((a | b) - {None})}
                    for i, (a, b) in enumerate(zip(halves, [*halves[1:], set()]))
                ]
                places = [{"at": at, "label": label} for at, label in phrase_places(words, phrases)]
                apart = [
                    {"label": label, "other": other, "at": at}
                    for label, other, part, longer in nested
                    for at in places_outside(words, part, longer)
                ]
                out.append((doc_id, len(words), places, blocks, apart))
            yield pd.DataFrame(out, columns=columns)

    texts = stored(
        documents.select("doc_id", "text")
        .mapInPandas(
            read,
            "doc_id LONG, n_words LONG, places ARRAY<STRUCT<at: LONG, label: STRING>>, "
            "blocks ARRAY<STRUCT<start: INT, words: ARRAY<INT>>>, apart ARRAY<STRUCT<label: STRING, other: STRING, at: INT>>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "license-words",
    )
    blocks = texts.select("row", F.inline("blocks"))
    counted = dict(map(tuple, blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()))
    by_rarity = sorted(number.values(), key=lambda i: (counted.get(i, 0), i))
    rank = {word: r for r, word in enumerate(by_rarity)}
    known = []
    for label, words in sets.items():
        ranks = sorted(rank[number[w]] for w in words)
        needed = math.ceil(containment * len(ranks) - 1e-9)
        wider = [other for other in sets if sets[other] > words]
        known += [(r, i, label, needed, ranks, wider) for i, r in enumerate(ranks[: len(ranks) - needed + 1])]
    prefixes = documents.sparkSession.createDataFrame(known, "word INT, at INT, label STRING, needed INT, template ARRAY<INT>, wider ARRAY<STRING>")
    rank_of = F.array(*(F.lit(rank[i]) for i in range(len(number))))
    in_prefix = sorted({by_rarity[r] for r, *_ in known})
    ordered = blocks.where(F.arrays_overlap("words", F.array(*map(F.lit, in_prefix)))).select(
        "row", "start", F.sort_array(F.transform("words", lambda w: F.get(rank_of, w))).alias("block")
    )
    shared = ordered.select("*", F.posexplode("block").alias("position", "word"))
    left = F.least(F.size("template") - F.col("at"), F.size("block") - F.col("position"))
    share = F.size(F.array_intersect("block", "template")) / F.size("template")
    notices = (
        shared.join(F.broadcast(prefixes), "word")
        .where((F.size("block") >= F.col("needed")) & (F.least("at", "position") + left >= F.col("needed")))
        .select("row", "label", "start", "wider", share.alias("share"))
        .where(F.col("share") >= containment - 1e-9)
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("label", "start", "share", "wider"))).alias("notices"))
    )
    # A notice whose words are all part of a longer one found in the same block is not a notice of its own, unless the
    # block also has it outside the longer one.
    stands_apart = lambda n, m: F.exists(
        "apart",
        lambda a: (a["label"] == n["label"]) & (a["other"] == m["label"])
        & (a["at"] >= n["start"]) & (a["at"] < n["start"] + 2 * half),
    )
    longest = F.filter(
        "notices",
        lambda n: ~F.exists(
            "notices",
            lambda m: (m["start"] == n["start"]) & F.array_contains(n["wider"], m["label"]) & ~stands_apart(n, m),
        ),
    )
    found = texts.join(notices, "row", "left").withColumn("notices", F.transform(longest, lambda n: n.dropFields("wider")))
    none = F.array().cast("array<struct<label: string, start: int, share: double>>")
    notices_found = F.coalesce("notices", none)
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        F.sort_array(F.array_distinct("places.label")).alias("base_labels"),
        notices_found.alias("notices"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or carries."""
    found = scan_licenses(columns_of(spark, folder, "documents", "doc_id", "text"))
    both = F.sort_array(F.array_union("base_labels", "notices.label"))
    return found.withColumns({"labels": F.array_join(both, ","), "base_labels": F.array_join("base_labels", ",")}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )
