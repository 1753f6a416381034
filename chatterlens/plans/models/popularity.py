"""Linear regression of tweet favourites on content features and author follower/following counts."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log1p,
    max_by,
    size,
    sqrt,
    struct,
    when,
)

from chatterlens.functions.text import hashtags, mentions, word_count
from chatterlens.operators.joins import lookup_join
from chatterlens.plans.models.fitting import (
    FIRST_TEST_LOAD,
    TrainingResult,
    ModelFolder,
    assign_split,
    with_prediction,
)
from chatterlens.sources.profiles import load_profiles
from chatterlens.sources.tweets import load_tweets, real_tweets
from chatterlens.storage.scratch import Scratch, new_scratch_path, materialise


def train_favourites_model(
    tweets: DataFrame,
    profiles: DataFrame,
    model_dir: str,
    test_start: date = FIRST_TEST_LOAD,
) -> TrainingResult:
    """Train on data loaded before ``test_start`` and predict ``ln(1 + favs)`` for every tweet.

    The normal equation solver fits the model in a single pass. Test RMSE is reported alongside
    a baseline that always predicts the training mean.
    """
    model_store = ModelFolder(tweets.sparkSession, model_dir)
    label = when(col("favs") >= 0, log1p("favs"))
    is_training = col("split") == "train"
    feature_names = list(_feature_columns())
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-3),
    ]
    examples = _with_features(
        tweets, profiles.filter(col("load_date") < test_start)
    ).select(
        "line_id",
        assign_split(label, col("load_date") >= test_start),
        "favs",
        *feature_names,
    )
    is_test = col("split") == "test"

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(when(is_test, (prediction - label) ** 2)))

    with Scratch(tweets.sparkSession) as scratch:
        examples, train_stats = scratch.save_measured(
            examples, mean=avg(when(is_training, label))
        )
        model = model_store.fit(
            stages, examples.filter(is_training).withColumn("label", label)
        )
        metrics = Observation()
        predictions = with_prediction(model, examples, default=0.0).observe(
            metrics,
            count_if(is_test).alias("n_test_rows"),
            rmse(col("prediction")).alias("rmse"),
            rmse(lit(train_stats["mean"])).alias("baseline_rmse"),
        )
        predictions = materialise(
            predictions.select("line_id", "split", "favs", "prediction")
        )
    return model_store.report(predictions, metrics.get)


def predict_favourites(
    model: PipelineModel, tweets: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Score new tweets with a saved model, returning ``line_id`` and ``prediction``."""
    predictions = with_prediction(model, _with_features(tweets, profiles), default=0.0)
    return predictions.select("line_id", "prediction")


def favourites_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict a tweet's favourites from its content and its author's profile."""
    tweets = load_tweets(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    return train_favourites_model(
        tweets, profiles, new_scratch_path(spark, "favourites_model")
    ).rows


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, imputing null counts as 0 with a missing-value indicator."""
    text = col("text")
    return {
        "log_followers": log1p(coalesce("followers", lit(0))),
        "lacks_followers": col("followers").isNull(),
        "log_following": log1p(coalesce("following", lit(0))),
        "lacks_following": col("following").isNull(),
        "log_words": log1p(word_count(text)),
        "log_hashtags": log1p(size(hashtags(text))),
        "log_mentions": log1p(size(mentions(text))),
        "has_link": text.contains("://"),
        "is_reply": col("reply_to").isNotNull(),
    }


def _with_features(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add feature columns, using each author's latest valid follower and following counts."""
    latest_counts = [
        max_by(name, when(col(name) >= 0, struct("load_date", "line_id"))).alias(name)
        for name in ("followers", "following")
    ]
    authors = profiles.groupBy("handle").agg(*latest_counts)
    joined = lookup_join(
        real_tweets(tweets), authors, ["handle"], ["line_id"], how="left"
    )
    return joined.withColumns(_feature_columns())
