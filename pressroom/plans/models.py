"""Model jobs: category labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.operators import classifier
from pressroom.sources import tables as T


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Labels for valid records whose category is missing or outside the vocabulary."""
    return classifier.label_outside_vocabulary(T.article_log(spark, folder), T.category_names(spark, folder))
