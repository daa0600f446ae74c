"""Chat formatting at token level.

A conversation becomes one token sequence: for every turn

    <|turn|> role <|text|> text <|end|>

The three markers are ids reserved beyond the vocabulary.  Role and text are
encoded on their own as ordinary text, so no text can produce a marker's id.
Where the formatted conversation is written out as text, markers are strings;
control strings inside a text are therefore escaped: ``<|`` becomes ``<\\|``, and
a ``<`` that already has backslashes before the bar gets one more.  This can be
undone exactly.

The loss mask covers the texts of the trained role.  It is the running sum of
+1 at the start and -1 at the end of each of these texts.

Defined results: null roles and texts are empty strings; turns with equal
numbers are ordered by role and text; repeated rows are repeated turns; rows
without a conversation id form one conversation.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A byte-level vocabulary of ranks, and the split pattern that belongs to it.
VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in pieces of this many characters, which bounds the tokenizer's memory.
PIECE_CHARS = 50_000
MARKERS = ("<|turn|>", "<|text|>", "<|end|>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@cache
def tokenizer(folder: str) -> tuple[tiktoken.Encoding, int]:
    """The encoding and its first free id."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), max(ranks.values()) + 2


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    text = escape(text)
    return [i for at in range(0, len(text), PIECE_CHARS) for i in encoding.encode_ordinary(text[at : at + PIECE_CHARS])]


def splice(turns: list[dict], first_reserved: int, trained_role: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of a conversation from its separately encoded turns."""
    turn, text, end = range(first_reserved, first_reserved + 3)
    parts, edges, at = [], [], 0
    for t in turns:
        parts += [[turn], t["role_ids"], [text], t["text_ids"], [end]]
        begin = at + len(t["role_ids"]) + 2
        at = begin + len(t["text_ids"]) + 1
        if t["role"] == trained_role:
            edges += [(begin, 1), (at - 1, -1)]
    ids = np.concatenate([np.asarray(p, dtype=np.int32) for p in parts])
    steps = np.zeros(len(ids) + 1, dtype=np.int8)
    for position, step in edges:
        steps[position] += step
    return ids, np.cumsum(steps[:-1], dtype=np.int8)


def format_conversations(turns: DataFrame, tokenizer_dir: str, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, input_ids, loss_mask`` for each conversation of ``turns`` (``conv_id, turn, role, text``).

    The texts are encoded turn by turn before the turns of a conversation are
    brought together, so a long conversation is encoded by many tasks.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, _ = tokenizer(tokenizer_dir)
        for rows in batches:
            yield rows.assign(
                role_ids=[encode_text(encoding, r) for r in rows["role"]],
                text_ids=[encode_text(encoding, t) for t in rows["text"]],
            )[["conv_id", "turn", "role", "role_ids", "text_ids"]]

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, reserved = tokenizer(tokenizer_dir)
        for rows in batches:
            made = [splice(conversation, reserved, trained_role) for conversation in rows["turns"]]
            yield pd.DataFrame(
                {"conv_id": rows["conv_id"], "input_ids": [m[0] for m in made], "loss_mask": [m[1] for m in made]}
            )

    blank = F.lit("")
    whole = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text"),
    )
    encoded = whole.mapInPandas(
        encode, "conv_id LONG, turn LONG, role STRING, role_ids ARRAY<INT>, text_ids ARRAY<INT>"
    )
    return (
        encoded.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text_ids", "role_ids"))).alias("turns"))
        .mapInPandas(assemble, "conv_id LONG, input_ids ARRAY<INT>, loss_mask ARRAY<TINYINT>")
    )


def read_formatted(formatted: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Decode formatted conversations: ``conv_id, turns, loss_text, formatted_chars``.

    ``turns`` holds roles and texts as they were before escaping, ``loss_text``
    all text under the mask, and ``formatted_chars`` is the length of the
    conversation written out with its markers.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, reserved = tokenizer(tokenizer_dir)
        for rows in batches:
            out = []
            for conv_id, ids, mask in zip(rows["conv_id"], rows["input_ids"], rows["loss_mask"]):
                bounds = np.flatnonzero(ids >= reserved)
                texts = [encoding.decode(ids[a + 1 : b].tolist()) for a, b in zip(bounds, bounds[1:])]
                trained = [
                    encoding.decode(ids[a + 1 : b][mask[a + 1 : b] == 1].tolist()) for a, b in zip(bounds, bounds[1:])
                ]
                chars = sum(map(len, texts)) + sum(len(MARKERS[i - reserved]) for i in ids[bounds])
                turns = [
                    {"role": unescape(role), "text": unescape(text)} for role, text in zip(texts[0::3], texts[1::3])
                ]
                out.append((conv_id, turns, "".join(map(unescape, trained)), chars))
            yield pd.DataFrame(out, columns=["conv_id", "turns", "loss_text", "formatted_chars"])

    return formatted.mapInPandas(
        decode, "conv_id LONG, turns ARRAY<STRUCT<role: STRING, text: STRING>>, loss_text STRING, formatted_chars LONG"
    )
