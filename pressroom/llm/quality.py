"""Text quality as a sparse ensemble of rules.

Every text gets a few statistics (share of capitals, of symbols, of distinct
words, ...).  Short decision trees are grown on labelled texts; each path from a
tree's root is a rule, a conjunction of thresholds such as "many capitals and few
distinct words".  A logistic regression with an L1 penalty weighs the rules and
sets most of them to zero.  The remaining ones are compiled into one Spark column
expression, so scoring is a projection over the statistics.

Defined results: a null text scores like an empty one; rows labelled twice count
with their lower label; without labels of both kinds every text scores the
share of good labels, or 0.5 without any.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import columns_of, stored

#: Labelled texts that the rules are learnt from, at most: those with the smallest hash of their id.
TRAINING_ROWS = 20_000
N_TREES = 20
RULE_CONDITIONS = 3
PENALTY = 0.001


def text_statistics(text: Column) -> dict[str, Column]:
    """The statistics of a text by name; shares of an empty text are zero."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(text, r"[ \n]+"), F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1))
    left = lambda dropped: F.length(F.regexp_replace(text, dropped, ""))
    return {
        "log_chars": F.log1p(F.length(text)),
        "capitals": left(r"[^\p{Lu}]+") / chars,
        "symbols": left(r"[\p{L}\p{N}\s.,]+") / chars,
        "digits": left(r"[^0-9]+") / chars,
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(F.size(words)),
        "repeated_words": 1 - F.size(F.array_distinct(words)) / F.size(words),
        "word_chars": F.length(text) / F.size(words),
        "line_words": F.size(words) / F.size(lines),
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
    }


#: ``(statistic, above, threshold)``: the statistic is above the threshold, or is not.
Condition = tuple[str, bool, float]


def tree_rules(forest_text: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """All root paths of the trees in a forest's description, without repeats."""
    rules, path = {}, []
    for line in forest_text.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        elif m := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (names[int(m[3])], m[4] == ">", float(m[5])))]
            rules[tuple(sorted(c for _, c in path))] = None
    return list(rules)


def holds(rule: tuple[Condition, ...]) -> Column:
    """A rule as a boolean column over the statistics."""
    return reduce(and_, (F.col(n) > t if above else F.col(n) <= t for n, above, t in rule))


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of a good text."""

    intercept: float
    weights: dict[tuple[Condition, ...], float]

    def score(self) -> Column:
        terms = (F.when(holds(rule), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.weights.items())
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def fit_rules(labelled: DataFrame, names: list[str]) -> RuleEnsemble:
    """Learn rules from rows with the named statistics and a 0/1 column ``label``."""
    good, n = labelled.agg(F.avg("label"), F.count("*")).first()
    if not n or good in (0.0, 1.0):
        share = min(max(good if n else 0.5, 1e-6), 1 - 1e-6)
        return RuleEnsemble(math.log(share / (1 - share)), {})
    vectors = VectorAssembler(inputCols=names, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="label", numTrees=N_TREES, maxDepth=RULE_CONDITIONS,
        featureSubsetStrategy="onethird", subsamplingRate=0.7, minInstancesPerNode=5, seed=7,
    ).fit(vectors)
    rules = tree_rules(forest.toDebugString, names)
    matrix = labelled.select("label", F.array(*(holds(r).cast("double") for r in rules)).alias("rules"))
    lasso = LogisticRegression(
        featuresCol="fired", labelCol="label", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60
    ).fit(matrix.select("label", array_to_vector("rules").alias("fired")).cache())
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` of all ``documents`` (``doc_id, text``), learnt from ``labels`` (``doc_id, quality``)."""
    found = text_statistics(F.col("text"))
    statistics = stored(documents.select("doc_id", *(c.cast("double").alias(n) for n, c in found.items())), "statistics")
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    sample = stored(
        statistics.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), "labelled"
    )
    return statistics.select("doc_id", fit_rules(sample, list(found)).score().alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """One document in three is kept out of training, to measure the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of the held-out third are not used."""
    labels = columns_of(spark, folder, "labels", "doc_id", "quality").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(columns_of(spark, folder, "documents", "doc_id", "text"), labels)
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
