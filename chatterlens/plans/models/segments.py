"""Behavioural segmentation of authors using k-means."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.ml import Estimator, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, log, log1p, size, var_pop

from chatterlens.functions.text import hashtags, mentions, word_count
from chatterlens.plans.models.fitting import (
    SEED,
    TrainingResult,
    ModelFolder,
    with_prediction,
)
from chatterlens.sources.tweets import load_tweets, real_tweets
from chatterlens.storage.scratch import Scratch, new_scratch_path, materialise
from chatterlens.storage.tables import write_table

SEGMENTS_SCHEMA = (
    "segment int, n_handles bigint, activity double, wordiness double, tagging double, "
    "mentioning double"
)


def train_segmentation_model(
    tweets: DataFrame, model_dir: str, k: int = 4
) -> TrainingResult:
    """Cluster authors into ``k`` segments by tweet volume and style.

    The features are tweet count and words, hashtags and mentions per tweet, log-transformed and
    standardised over all authors. Writes segment sizes and means to ``<model_dir>/segments``.
    The number of segments is capped at the number of distinct feature vectors.
    """
    model_store = ModelFolder(tweets.sparkSession, model_dir)
    counts = (
        real_tweets(tweets)
        .groupBy("handle")
        .agg(
            count("*").alias("n_tweets"),
            F.sum(word_count("text")).alias("n_words"),
            F.sum(size(hashtags("text"))).alias("n_hashtags"),
            F.sum(size(mentions("text"))).alias("n_mentions"),
        )
    )
    n_tweets = col("n_tweets")
    feature_columns = {
        "activity": log(n_tweets),
        "wordiness": log1p(col("n_words") / n_tweets),
        "tagging": log1p(col("n_hashtags") / n_tweets),
        "mentioning": log1p(col("n_mentions") / n_tweets),
    }
    with Scratch(tweets.sparkSession) as scratch:
        author_features = scratch.save(counts.withColumns(feature_columns))
        n_segments = len(author_features.select(*feature_columns).distinct().take(k))
        model = model_store.fit(
            _build_pipeline_stages(list(feature_columns), n_segments), author_features
        )
        assignments = with_prediction(model, author_features, default=0)
        assignments = materialise(
            assignments.select(
                *author_features.columns, col("prediction").alias("segment")
            )
        )
    means = [avg(name).alias(name) for name in feature_columns]
    segments = assignments.groupBy("segment").agg(count("*").alias("n_handles"), *means)
    write_table(segments, f"{model_dir}/segments", SEGMENTS_SCHEMA)
    metrics = {
        "unexplained_share": _unexplained_variance_ratio(
            assignments, list(feature_columns)
        )
    }
    return model_store.report(assignments.drop(*feature_columns), metrics)


def handle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into four behavioural segments instead of using a fixed tweet threshold."""
    return train_segmentation_model(
        load_tweets(spark, data_dir), new_scratch_path(spark, "segments")
    ).rows


def _build_pipeline_stages(
    feature_names: list[str], n_segments: int
) -> list[Estimator | Transformer]:
    """Return the k-means pipeline stages, or an empty list for fewer than two segments."""
    if n_segments < 2:
        return []
    return [
        VectorAssembler(inputCols=feature_names, outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=n_segments, seed=SEED, initSteps=5, maxIter=50, tol=0.01),
    ]


def _unexplained_variance_ratio(
    assignments: DataFrame, feature_names: Sequence[str]
) -> float | None:
    """Return the ratio of within-segment to total sum of squares for the standardised features."""
    sums_of_squares = array(*(var_pop(name) * count("*") for name in feature_names))
    ss_by_segment = dict(assignments.rollup("segment").agg(sums_of_squares).collect())
    total_ss = ss_by_segment.pop(None, [])
    within_ss = [sum(values) for values in zip(*ss_by_segment.values(), strict=True)]
    ratios = [
        within / total
        for within, total in zip(within_ss, total_ss, strict=True)
        if total
    ]
    return fmean(ratios) if ratios else None
