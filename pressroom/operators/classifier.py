"""Category classifier: learn categories from title and content, label the rest.

Training rows are valid records whose category is exactly a vocabulary name;
records whose category is missing or outside the vocabulary are labelled.  The
model is a Spark ML pipeline - regex tokens of the lower-cased title and
content, hashed term frequencies, IDF weights and multinomial naive Bayes - so
fitting is a distributed aggregation over the training rows and prediction is
a row-local transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import TOKEN_PATTERN
from pressroom.operators import records as R
from pressroom.session import ensure_checkpoint_dir

FEATURES = 1 << 18


def labelled_texts(log: DataFrame, names: DataFrame) -> DataFrame:
    """Valid records with ``seq, category, text, in_vocabulary``."""
    fields = R.nullable_fields(log, ("title", "content", "category"), keep=())
    vocabulary = names.select(F.col("name").alias("category"), F.lit(True).alias("in_vocabulary"))
    texts = fields.select(
        "seq", "category",
        F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit("")))).alias("text"),
    )
    return texts.join(vocabulary, "category", "left").select(
        "seq", "category", "text", F.coalesce("in_vocabulary", F.lit(False)).alias("in_vocabulary")
    )


def pipeline(smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=False),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def fit(training: DataFrame) -> PipelineModel:
    return pipeline().fit(training)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``seq, category, predicted_category, confidence`` for ``rows`` (seq, category, text)."""
    labels = model.stages[0].labels
    # The model's first stage wants a category to look up; the given one is kept as it is.
    scored = model.transform(rows.withColumnRenamed("category", "_given").withColumn("category", F.lit("")))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return to_name.transform(scored).select("seq", F.col("_given").alias("category"), "predicted_category", confidence)


def label_outside_vocabulary(log: DataFrame, names: DataFrame) -> DataFrame:
    """Predicted categories for valid records whose category is missing or not a vocabulary name.

    The texts are stored once, since every step of fitting reads them.
    """
    ensure_checkpoint_dir(log.sparkSession)
    texts = labelled_texts(log, names).checkpoint()
    model = fit(texts.where("in_vocabulary"))
    return predict(model, texts.where(~F.col("in_vocabulary")).select("seq", "category", "text"))
