"""Sentiment classification of review text to identify dissatisfied customers."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from ordermart.functions.times import parse_date
from ordermart.models import training

# Token pattern: a word in any script, including combining marks, or a single symbol such as an emoji.
WORD = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def build_labeled_reviews(reviews: DataFrame, date_filter: Column) -> DataFrame:
    """Return the full ``text`` and ``is_low`` label of distinct reviews that have a message and a score of 1 to 5."""
    valid_reviews = reviews.filter(
        date_filter
        & col("review_score").between(1, 5)
        & (col("review_comment_message") != "")
    )
    return valid_reviews.distinct().select(
        "review_id",
        "order_id",
        (col("review_score") <= 2).alias("is_low"),
        concat_ws(" ", "review_comment_title", "review_comment_message").alias("text"),
    )


def train_review_sentiment(reviews: DataFrame, cutoff: date) -> PipelineModel:
    """Train a text classifier to predict low scores, using reviews created before the cutoff.

    Term frequencies are binary so that very long reviews don't dominate training.
    """
    train_df = build_labeled_reviews(
        reviews, parse_date("review_creation_date") < cutoff
    )
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD, gaps=False),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=2**15, binary=True
        ),
        LogisticRegression(regParam=0.01, standardization=False, maxIter=25),
    ]
    return training.fit(
        stages, train_df.select("text", col("is_low").cast("double").alias("label"))
    )


def score_review_sentiment(
    model: PipelineModel, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``low_probability`` for reviews created on or after the cutoff, keeping the actual label."""
    holdout_df = build_labeled_reviews(
        reviews, parse_date("review_creation_date") >= cutoff
    )
    return training.predict(model, holdout_df, "low_probability").drop("text")
