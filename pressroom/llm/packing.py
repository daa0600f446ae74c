"""Packing documents into training sequences with lexically related neighbours.

Documents are tokenised once and cut into windows of the sequence length.  Full
windows are sequences already; the shorter rest of each document is packed.
Rests are range-partitioned by their highest token id, which byte-pair vocabularies
give to the rarest token, so texts about the same thing meet, and every task packs
them shard by shard.  A shard holds a BM25 inverted
index of its rests: the longest unused one seeds a sequence, the index ranks the
unused rests by their score for the seed's tokens, and they fill the window in
this order.  The last one is cut where the window ends, and what is left of it
stays in the shard.  An unfinished sequence moves on to the task's next shard, so
each task pads one sequence at most.  Token frequencies for BM25 cover all
documents.

Defined results: a null or empty text is one end token; repeated rows are packed
once each; an empty table gives no rows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pressroom.llm.common import columns_of, stored

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
VOCABULARY = "word_bpe_49k.json"
#: Tokens of the rests that one inverted index covers.
SHARD_TOKENS = 1 << 20
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 200_000
TEXTS_AT_ONCE = 250
#: BM25: saturation of repeated tokens, and weight of a text's length.
K1, B = 1.2, 0.75

PIECE_SCHEMA = (
    "doc_id LONG, start LONG, length LONG, ids ARRAY<INT>, ids_crc32 LONG, doc_tokens LONG, "
    "sequence_id LONG, offset LONG"
)


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def word_encoding(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """The same merges for plain words, each with a zero byte behind it that stands for the end of the word.

    Ids of this vocabulary are in the order of its merges, as ranks have to be.
    """
    letters = byte_of_letter()
    ranks = {
        bytes(letters[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>"): i
        for token, i in vocabulary.items()
        if not token.startswith("<|") and not token.startswith("Ā")
    }
    return tiktoken.Encoding(
        "words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks | {b"\0": vocabulary["Ā"]}, special_tokens={}
    )


class WordIds(dict):
    """Token ids, as packed 32-bit numbers, of words between blanks.

    The tokenizer splits at white space, so a text's ids are those of its words
    in order.  It also lowers letters and splits off digits, punctuation and
    English endings such as 's.  Plain Latin text is split in the same way at once,
    and new units are encoded many at a time: each of them ends with a token that
    ends a word.  Words with other characters go to the tokenizer itself.
    """

    #: Characters that are not plain text, and what may start a special token.
    other = re.compile(r"[^\n -~À-ÖØ-öø-ÿ\u2010-\u2027]|<\|")
    #: In lower-case plain text: an ending, a digit or a run of punctuation.
    mark = re.compile(r"[^a-zß-öø-ÿ \n](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<=\d)|(?<=\D)[!-/:-@\[-`{-~\u2010-\u2027]*)")

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.words = word_encoding(self.tokenizer.get_vocab())
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def __missing__(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = packed = np.array(ids, dtype="<u4").tobytes()
        return packed

    def units(self, text: str) -> list[str]:
        """What the tokenizer splits ``text`` into; words that are not plain stay whole."""
        if not self.other.search(text):
            return self.mark.sub(r" \g<0> ", text.lower()).replace("\n", " ").split(" ")
        words = text.replace("\n", " ").split(" ")
        return [unit for word in words for unit in ([word] if self.other.search(word) else self.units(word))]

    def learn(self, units: set[str]) -> None:
        """Make sure that all plain ``units`` are known."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if new := [unit for unit in units - self.keys() if unit and not self.other.search(unit)]:
            ids = np.array(self.words.encode_ordinary("\0".join(new) + "\0"), dtype="<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            self.update(zip(new, map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        units = list(map(self.units, texts))
        self.learn(set().union(*units))
        return [np.frombuffer(b"".join(map(self.__getitem__, u)), dtype="<u4") for u in units]


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenised(documents: DataFrame, path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as windows ``doc_id, start, length, ids, ids_crc32, doc_tokens``, stored.

    Each task adds one row without a document: for every token, the number of
    its documents that have it, in ``ids``.
    """
    schema = "doc_id LONG, start LONG, length LONG, ids ARRAY<INT>, ids_crc32 LONG, doc_tokens LONG"

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_ids(path)
        having = np.zeros(encode.tokenizer.get_vocab_size(), dtype=np.int32)
        for rows in batches:
            for at in range(0, len(rows), TEXTS_AT_ONCE):
                some, out = rows.iloc[at : at + TEXTS_AT_ONCE], []
                for doc_id, ids in zip(some["doc_id"], encode.encode([t or "" for t in some["text"]])):
                    ids = np.append(ids, np.uint32(END_TOKEN)).astype("<u4")
                    having[np.unique(ids)] += 1
                    for start in range(0, len(ids), sequence_tokens):
                        piece = ids[start : start + sequence_tokens]
                        out.append((doc_id, start, len(piece), piece.view(np.int32), zlib.crc32(piece), len(ids)))
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"])
        yield pd.DataFrame({"doc_id": None, "start": -1, "length": 0, "ids": [having], "ids_crc32": 0, "doc_tokens": 0})

    return stored(documents.select("doc_id", "text").mapInPandas(windows, schema), "windows")


class Shard:
    """BM25 inverted index over the rests of a shard, and which of them are unused."""

    def __init__(self, rests: list[tuple], rarity: np.ndarray) -> None:
        self.rests = rests
        self.lengths = np.array([len(r[2]) for r in rests])
        owner = np.repeat(np.arange(len(rests)), self.lengths)
        pairs, counts = np.unique(np.concatenate([r[2] for r in rests]).astype(np.int64) * len(rests) + owner, return_counts=True)
        self.tokens, self.posted = np.divmod(pairs, len(rests))
        relative = self.lengths / self.lengths.mean()
        self.weights = rarity[self.tokens] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * relative[self.posted]))
        self.starts = np.searchsorted(self.tokens, np.arange(len(rarity) + 1))
        self.unused = np.ones(len(rests), dtype=bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """The unused rests, best score for the tokens of ``seed`` first."""
        tokens = np.unique(self.rests[seed][2])
        files = [slice(a, b) for a, b in zip(self.starts[tokens], self.starts[tokens + 1])]
        scores = np.bincount(
            np.concatenate([self.posted[f] for f in files]),
            np.concatenate([self.weights[f] for f in files]),
            len(self.rests),
        )
        unused = np.flatnonzero(self.unused)
        return unused[np.argsort(-scores[unused], kind="stable")]


def pack_shard(rests: list[tuple], rarity: np.ndarray, room: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Full sequences made of the rests ``(doc_id, start, ids, doc_tokens)``, and the pieces of an unfinished one."""
    shard, sequences = Shard(rests, rarity), []
    for seed in np.argsort(-shard.lengths, kind="stable"):
        if not shard.unused[seed]:
            continue
        shard.unused[seed] = False
        sequence, free = [shard.rests[seed]], room - len(shard.rests[seed][2])
        for found in shard.neighbours(seed) if free else ():
            doc_id, start, ids, doc_tokens = shard.rests[found]
            sequence.append((doc_id, start, ids[:free], doc_tokens))
            if len(ids) > free:
                shard.rests[found] = (doc_id, start + free, ids[free:], doc_tokens)
                free = 0
            else:
                shard.unused[found] = False
                free -= len(ids)
            if not free:
                break
        if free:
            return sequences, sequence
        sequences.append(sequence)
    return sequences, []


def pack(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``documents`` (``doc_id, text``): one row of ``PIECE_SCHEMA`` for each piece of a document.

    A piece has the ids ``start`` to ``start + length`` of its document and lies
    at ``offset`` of its sequence.
    """
    windows = tokenised(documents, tokenizer_path, sequence_tokens)
    of_tasks = windows.where("start = -1").select(F.posexplode("ids").alias("token", "n"))
    having = of_tasks.groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas()["n"].to_numpy(dtype=float)
    n_documents = windows.where("start = 0").count()
    #: One number for each token of the vocabulary.
    rarity = np.log1p((n_documents - having + 0.5) / (having + 0.5))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        next_id = TaskContext.get().partitionId() << 33

        def rows_of(sequences: list[list[tuple]]) -> pd.DataFrame:
            nonlocal next_id
            out = []
            for sequence in sequences:
                offset = 0
                for doc_id, start, ids, doc_tokens in sequence:
                    out.append((doc_id, start, len(ids), ids, zlib.crc32(ids.astype("<u4")), doc_tokens, 2 * next_id + 1, offset))
                    offset += len(ids)
                next_id += 1
            return pd.DataFrame(out, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

        rests, held = [], 0
        for rows in batches:
            for rest in rows[["doc_id", "start", "ids", "doc_tokens"]].itertuples(index=False, name=None):
                rests.append(rest)
                held += len(rest[2])
                if held >= SHARD_TOKENS:
                    full, rests = pack_shard(rests, rarity, sequence_tokens)
                    held = sum(len(r[2]) for r in rests)
                    yield rows_of(full)
        if rests:
            full, unfinished = pack_shard(rests, rarity, sequence_tokens)
            yield rows_of([*full, unfinished] if unfinished else full)

    columns = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]
    complete = windows.where(F.col("length") == sequence_tokens).select(
        *columns, (2 * F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rests = windows.where((F.col("length") < sequence_tokens) & (F.col("start") >= 0))
    together = (
        rests.select("doc_id", "start", "ids", "doc_tokens", F.array_max("ids").alias("rarest"))
        .repartitionByRange("rarest", "doc_id", "start")
        .sortWithinPartitions("rarest", "doc_id", "start", "doc_tokens")
    )
    return complete.unionByName(together.mapInPandas(packed, PIECE_SCHEMA))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences."""
    documents = columns_of(spark, folder, "documents", "doc_id", "text")
    return pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).drop("ids")
