"""Tokenising and term rules for corpus text.

Tokens are the maximal matches of :data:`TOKEN_PATTERN` in the lower-cased text,
so hyphenated and dotted words (``state-run``, ``u.s``) stay whole.  A *term*
is a token, less one clitic ending, that is made only of letters and is not a
stop word.  Java regular expressions are Unicode-aware for ``\\p{..}`` classes,
so accented, Cyrillic and CJK letters count as letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: letters, digits or underscores, optionally joined by one of - ' . /
TOKEN_PATTERN = r"[\p{L}\p{N}_]+(?:[-'./][\p{L}\p{N}_]+)*"

# Clitic endings removed from a token before the letters-only test.
CLITIC_ENDING = r"(?:'s|n't|'re|'ve|'ll|'d|'m)$"

LETTERS_ONLY = r"^\p{L}+$"

# Sentiment tokens: words as above, and each '!' on its own.
SENTIMENT_TOKEN_PATTERN = TOKEN_PATTERN + "|!"

# A word ending in n't: the n't is split off as its own token for negation.
NEGATION_SUFFIX = r"(?<=[\p{L}\p{N}_])n't(?![-'./]?[\p{L}\p{N}_])"


def tokens(text: Column) -> Column:
    """``array<string>``: the ordered tokens of the lower-cased text (NULL stays NULL)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def sentiment_tokens(text: Column) -> Column:
    """Tokens for scoring: words with ``n't`` split off, and ``!`` marks, in text order."""
    spaced = F.regexp_replace(F.lower(text), NEGATION_SUFFIX, " n't")
    return F.regexp_extract_all(spaced, F.lit(SENTIMENT_TOKEN_PATTERN), 0)


def strip_clitic(token: Column) -> Column:
    return F.regexp_replace(token, CLITIC_ENDING, "")


def is_letters(word: Column) -> Column:
    return word.rlike(LETTERS_ONLY)
