"""Corpus text analytics: tokens, terms, lemmas, summaries and word frequencies.

Text stays in Spark: tokens become rows with ``posexplode`` right after the
records are de-duplicated, so they inherit the records' hash partitioning on
``seq``.  Per-article steps (re-assembling a summary, first occurrences) then
group by ``seq`` without another exchange, and only the compact per-lemma
partial counts cross the network.

The dictionaries (stop words, lemma forms) are joined as ordinary tables; the
optimizer broadcasts them while their measured size is under the broadcast
threshold and falls back to a shuffle join (with skew handling) beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions import text as X
from pressroom.operators import records as R
from pressroom.operators.ranking import top_k, top_k_per_group

TEXT_FIELDS = ("title", "content", "publisher_name")
#: More than the positions in any text.
POSITIONS = 1 << 31


def _check_field(field: str) -> None:
    if field not in TEXT_FIELDS:
        raise ValueError(f"field must be one of {', '.join(TEXT_FIELDS)}")


def field_text(log: DataFrame, field: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid records with one text field decoded nullably: ``seq, <carry...>, text``."""
    _check_field(field)
    names = tuple(dict.fromkeys((field, *carry)))
    fields = R.nullable_fields(log, names, keep=(), shuffle_first=True)
    return fields.select("seq", *carry, F.col(field).alias("text"))


def tokens_of(texts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``seq, <carry...>, pos, token`` for every token of ``text``."""
    return texts.select("seq", *carry, F.posexplode(X.tokens(F.col("text"))).alias("pos", "token"))


def terms_of(tokens: DataFrame, stop_words: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Tokens less a clitic ending, made only of letters, that are not stop words."""
    stripped = tokens.select("seq", *carry, F.col("pos").cast("int").alias("pos"), X.strip_clitic(F.col("token")).alias("term"))
    letters = stripped.where(X.is_letters(F.col("term")))
    stops = stop_words.select(F.col("word").alias("term"))
    return letters.join(stops, "term", "left_anti").select("seq", *carry, "pos", "term")


def lemmas_of(terms: DataFrame, lemma_table: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each term mapped to its noun lemma (the term itself when it has no entry)."""
    forms = lemma_table.select(F.col("form").alias("term"), F.col("lemma").alias("_lemma"))
    joined = terms.join(forms, "term", "left")
    return joined.select("seq", *carry, "pos", F.coalesce("_lemma", "term").alias("lemma"))


def corpus_tokens(log: DataFrame, field: str = "content") -> DataFrame:
    return tokens_of(field_text(log, field)).select("seq", F.col("pos").cast("int"), "token")


def corpus_terms(log: DataFrame, stop_words: DataFrame, field: str = "content") -> DataFrame:
    return terms_of(tokens_of(field_text(log, field)), stop_words)


def corpus_lemmas(log: DataFrame, stop_words: DataFrame, lemma_table: DataFrame, field: str = "content") -> DataFrame:
    return lemmas_of(corpus_terms(log, stop_words, field), lemma_table)


def text_summaries(log: DataFrame, stop_words: DataFrame, lemma_table: DataFrame) -> DataFrame:
    """Per valid record: its content lemmas in order, joined by single spaces ('' without terms, NULL for NULL).

    An article's first row is an anchor that no filter drops, so articles without terms are kept in the same pass.
    """
    texts = field_text(log, "content")
    tokens = F.concat(F.array(F.lit("")), F.coalesce(X.tokens(F.col("text")), F.array().cast("array<string>")))
    rows = texts.select("seq", F.col("text").isNull().alias("_empty"), F.posexplode(tokens).alias("pos", "token"))
    rows = rows.select("seq", "_empty", "pos", X.strip_clitic(F.col("token")).alias("term"))
    kept = rows.where((F.col("pos") == 0) | X.is_letters(F.col("term")))
    terms = kept.join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
    lemmas = lemmas_of(terms, lemma_table, ("_empty",))
    in_order = F.array_sort(F.collect_list(F.when(F.col("pos") > 0, F.struct("pos", "lemma"))))
    summary = F.array_join(F.transform(in_order, lambda s: s["lemma"]), " ")
    return lemmas.groupBy("seq").agg(F.max("_empty").alias("_empty"), summary.alias("summary")).select(
        "seq", F.when(~F.col("_empty"), F.col("summary")).alias("summary")
    )


def lemma_counts(lemmas: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per lemma with the first occurrence: ``<group...>, lemma, n, first_seq, first_pos``.

    A task holds one entry per lemma, however many articles it reads.  For that,
    record number and position are compared as one number, ``seq * 2**31 + pos``.
    """
    seq = F.col("seq").cast("decimal(20,0)")
    counts = lemmas.groupBy(*group, "lemma").agg(
        F.count("*").alias("n"), F.min("seq").alias("first_seq"), F.min(seq * POSITIONS + F.col("pos")).alias("_first")
    )
    first_pos = F.col("_first") - F.col("first_seq").cast("decimal(20,0)") * POSITIONS
    return counts.select(*group, "lemma", "n", "first_seq", first_pos.cast("int").alias("first_pos"))


def term_frequencies(log: DataFrame, stop_words: DataFrame, lemma_table: DataFrame) -> DataFrame:
    counts = lemma_counts(corpus_lemmas(log, stop_words, lemma_table))
    return counts.select("lemma", "n", "first_seq")


def _frequency_order() -> list:
    return [F.desc("n"), F.asc("first_seq"), F.asc("first_pos")]


def top_words(log: DataFrame, stop_words: DataFrame, lemma_table: DataFrame, field: str = "content", k: int = 10) -> DataFrame:
    """The ``k`` most frequent lemmas of a field; ties go to the earlier first occurrence."""
    counts = lemma_counts(corpus_lemmas(log, stop_words, lemma_table, field))
    return top_k(counts, k, _frequency_order()).select(F.col("rank").cast("int"), "lemma", "n")


def top_words_per_category(log: DataFrame, stop_words: DataFrame, lemma_table: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent content lemmas within each non-NULL category."""
    texts = field_text(log, "content", carry=("category",)).where(F.col("category").isNotNull())
    lemmas = lemmas_of(terms_of(tokens_of(texts, ("category",)), stop_words, ("category",)), lemma_table, ("category",))
    counts = lemma_counts(lemmas, group=("category",))
    ranked = top_k_per_group(counts, "category", k, _frequency_order())
    return ranked.select("category", F.col("rank").cast("int"), "lemma", "n")


def approx_top_words(lemmas: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent lemmas from counts only (no first-occurrence tracking): ``lemma, approx_n``.

    Counting is a partial/final hash aggregation whose memory is bounded per
    task (it spills), and the top-k keeps only ``k`` rows per partition.
    """
    counts = lemmas.groupBy("lemma").agg(F.count("*").cast("double").alias("approx_n"))
    return counts.orderBy(F.desc("approx_n"), F.asc("lemma")).limit(k)
