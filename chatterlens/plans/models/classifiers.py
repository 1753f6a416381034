"""Text classifiers for cohort membership (from tweets) and post type (question or response)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode_outer

from chatterlens.functions.decoding import clean_post_text
from chatterlens.functions.text import words
from chatterlens.plans.models.fitting import (
    TrainingResult,
    ModelFolder,
    evaluate_ranking,
    assign_split,
    collect_term_hashes,
    with_score,
)
from chatterlens.sources.handles import load_handles
from chatterlens.sources.posts import MAINTENANCE_TYPES, is_type, load_posts, type_label
from chatterlens.sources.profiles import in_cohort
from chatterlens.sources.tweets import load_tweets, real_tweets
from chatterlens.storage.scratch import Scratch, new_scratch_path, materialise

TEST_AUTHOR_MODULUS = 5
TEST_START_DATE = date(2023, 10, 1)

_WORD_HASH_BUCKETS = 2**20


def train_cohort_classifier(
    tweets: DataFrame, profiles: DataFrame, folder: str
) -> TrainingResult:
    """Train on tweet text alone to predict each author's probability of Georgia cohort membership.

    Labels come from profiles. One in five labelled authors is held out, by first profile line id.
    """
    model_folder = ModelFolder(tweets.sparkSession, folder)
    labels = profiles.groupBy("handle").agg(
        bool_or(in_cohort()).alias("in_cohort"),
        (F.min("line_id") % TEST_AUTHOR_MODULUS == 0).alias("held_out"),
    )
    is_member = col("in_cohort")
    authors = _author_terms(tweets).join(labels, "handle", "left")
    examples = authors.select(
        "handle", assign_split(is_member, col("held_out")), is_member, "terms"
    )
    return _fit_and_evaluate(model_folder, examples, is_member)


def score_cohort(model: PipelineModel, tweets: DataFrame) -> DataFrame:
    """Return ``handle`` and ``score`` for the authors of new tweets, using a saved cohort model."""
    return with_score(model, _author_terms(tweets)).drop("terms")


def train_post_type_classifier(
    posts: DataFrame, folder: str, test_from: date = TEST_START_DATE
) -> TrainingResult:
    """Train a classifier and predict the probability that each post is a question, not a response.

    Dumps loaded on or after ``test_from`` are held out. Lines with a missing or malformed type are
    also scored, while tags, edits and moderation are excluded.
    """
    model_folder = ModelFolder(posts.sparkSession, folder)
    candidates = posts.filter(col("type_id").isNull() | ~is_type(*MAINTENANCE_TYPES))
    label = type_label()
    split = assign_split(label, col("load_date") >= test_from)
    examples = _post_terms(candidates).select(
        "line_id", split, label.alias("label"), "terms"
    )
    return _fit_and_evaluate(model_folder, examples, col("label") == "Question")


def score_post_types(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Return ``line_id`` and ``score`` for new post lines, using a saved post type model."""
    return with_score(model, _post_terms(posts).select("line_id", "terms")).drop(
        "terms"
    )


def cohort_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Georgia cohort classifier on tweet text and score every author."""
    tweets = load_tweets(spark, data_dir)
    profiles = load_handles(spark, data_dir, "profile_lines")
    return train_cohort_classifier(
        tweets, profiles, new_scratch_path(spark, "cohort_model")
    ).rows


def post_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a question/response classifier and score posts, including those with no valid type."""
    return train_post_type_classifier(
        load_posts(spark, data_dir), new_scratch_path(spark, "type_model")
    ).rows


def _author_terms(tweets: DataFrame) -> DataFrame:
    tokens = real_tweets(tweets).select(
        "handle", explode_outer(words("text")).alias("word")
    )
    return tokens.groupBy("handle").agg(
        collect_term_hashes("word", _WORD_HASH_BUCKETS).alias("terms")
    )


def _post_terms(posts: DataFrame) -> DataFrame:
    return posts.dropna(subset=["text"]).withColumn(
        "terms", words(clean_post_text("text"))
    )


def _build_pipeline_stages() -> list[Estimator | Transformer]:
    """Build a binary bag-of-words logistic regression. Feature hashing keeps its size fixed."""
    return [
        HashingTF(
            inputCol="terms", outputCol="present", binary=True, numFeatures=2**16
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            labelCol="truth",
            family="binomial",
            regParam=1e-4,
            standardization=False,
            maxIter=25,
        ),
    ]


def _fit_and_evaluate(
    model_folder: ModelFolder, examples: DataFrame, label: Column
) -> TrainingResult:
    """Fit on the training split, score every example, and evaluate on the test split."""
    with Scratch(examples.sparkSession) as scratch:
        examples = scratch.save(examples)
        training = examples.filter(col("split") == "train")
        model = model_folder.fit(
            _build_pipeline_stages(), training.withColumn("truth", label.cast("double"))
        )
        scored = materialise(with_score(model, examples).drop("terms"))
    return model_folder.report(
        scored, evaluate_ranking(scored.filter(col("split") == "test"), label)
    )
