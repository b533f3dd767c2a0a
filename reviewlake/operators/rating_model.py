"""Predict a review's star rating from its text with a Spark ML pipeline.

Texts mix Japanese and English, so features are hashed character bigrams
(no word segmentation needed) weighted by IDF, fed to a multinomial logistic
regression. Training and scoring run as distributed Spark ML stages on the
JVM. Rows are split into training and held-out sets by a hash of the review
key, so the split is stable across runs and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 16
# One review in this many is held out for evaluation.
HOLDOUT_BUCKETS = 5


def labelled_reviews(fact: DataFrame) -> DataFrame:
    """Current reviews with a 1-5 rating and non-empty text, with a stable split flag."""
    rated = fact.filter(
        F.col("rating").between(1, 5) & F.col("review_text").isNotNull() & (F.trim("review_text") != "")
    )
    bucket = F.pmod(F.xxhash64("facility_id", "review_id"), F.lit(HOLDOUT_BUCKETS))
    return rated.select(
        "facility_id", "review_id", "rating", "review_text",
        (bucket == 0).alias("held_out"),
        F.split(F.lower(F.col("review_text")), "").alias("chars"),
        F.col("rating").cast("double").alias("label"),
    )


def rating_pipeline() -> Pipeline:
    return Pipeline(stages=[
        NGram(n=2, inputCol="chars", outputCol="bigrams"),
        HashingTF(inputCol="bigrams", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(family="multinomial", maxIter=25, regParam=0.01, elasticNetParam=0.0),
    ])


def train_rating_model(labelled: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training rows."""
    return rating_pipeline().fit(labelled.filter(~F.col("held_out")))


def predict_ratings(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Predicted rating per review with the split it belongs to."""
    scored = model.transform(labelled)
    return scored.select(
        "facility_id", "review_id", "rating",
        F.col("prediction").cast("bigint").alias("predicted_rating"),
        F.when(F.col("held_out"), F.lit("held_out")).otherwise(F.lit("train")).alias("split"),
    )
