"""Tag suggestions for new questions, based on word-tag co-occurrence in earlier questions.

The model is a sparse table of word-tag scores (``votes``) that measure how much a word raises a
tag's probability. Neither the words nor the tags need to fit on one machine, and each question is
scored only against the tags associated with its words, plus the most frequent tags.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    sqrt,
    struct,
    when,
)

from chatterlens.functions.decoding import clean_post_text
from chatterlens.functions.text import words
from chatterlens.functions.values import sum_columns
from chatterlens.operators.joins import lookup_join
from chatterlens.operators.ranking import first_per_key, last_per_key, top_per_group
from chatterlens.plans.models.classifiers import TEST_START_DATE
from chatterlens.plans.models.fitting import TrainingResult, ModelFolder
from chatterlens.sources.posts import (
    QUESTION,
    TAGS,
    TAGS_EDIT,
    is_type,
    extract_tags,
    load_posts,
)
from chatterlens.storage.scratch import Scratch, new_scratch_path, materialise
from chatterlens.storage.tables import write_table

VOTES_SCHEMA = "word string, tag string, score double"
TAGS_SCHEMA = "tag string, share double"

# Standard deviations of chance co-occurrence subtracted from each word-tag count to discount noise.
DEVIATIONS = 2.0

_ORDER_COLUMNS = ["created", "line_id"]


def train_tag_recommender(
    posts: DataFrame, model_dir: str, test_start: date = TEST_START_DATE, k: int = 5
) -> TrainingResult:
    """Train on data loaded before ``test_start`` and suggest ``k`` tags for each test question.

    Test questions are those whose thread has no training records. The model is written to
    ``<model_dir>/votes`` and ``<model_dir>/tags``. Hits against the threads' actual tags are
    reported alongside a baseline of the ``k`` most frequent tags.
    """
    model_store = ModelFolder(posts.sparkSession, model_dir)
    records = posts.dropna(subset=["post_id", "created", "text"]).select(
        "post_id",
        *_ORDER_COLUMNS,
        (col("load_date") < test_start).alias("in_training"),
        when(is_type(QUESTION), col("text")).alias("text"),
        when(is_type(TAGS, TAGS_EDIT), extract_tags()).alias("tags"),
    )
    with Scratch(posts.sparkSession) as scratch:
        records = scratch.save(records)
        train_records = records.filter("in_training")
        _fit(train_records, model_dir, scratch)
        train_post_ids = train_records.select("post_id").distinct()
        test_records = lookup_join(
            records, train_post_ids, ["post_id"], _ORDER_COLUMNS, "left_anti"
        )
        questions = scratch.save(_first_questions(test_records))
        suggestions = materialise(suggest_tags(model_dir, questions, k))
        actual_tags = questions.join(_latest_tags(test_records), "post_id").withColumn(
            "tag", explode("tags")
        )
        baseline_tags = _load_top_tags(posts.sparkSession, model_dir, k)
        metrics = {
            "hits": actual_tags.join(suggestions, ["post_id", "tag"]).count(),
            "baseline_hits": actual_tags.join(broadcast(baseline_tags), "tag").count(),
        }
    return model_store.report(suggestions, metrics)


def suggest_tags(model_dir: str, questions: DataFrame, k: int = 5) -> DataFrame:
    """Suggest ``k`` tags per ``post_id`` from its escaped ``text``, using the saved model."""
    spark = questions.sparkSession
    word_tag_scores = spark.read.schema(VOTES_SCHEMA).parquet(f"{model_dir}/votes")
    prior = struct("tag", col("share").alias("score"))
    frequent_tags = (
        _load_top_tags(spark, model_dir, k).agg(collect_list(prior)).scalar()
    )
    fallback = questions.withColumn("tags", frequent_tags).select(
        "post_id", inline("tags")
    )
    word_matches = lookup_join(
        _explode_words(questions), word_tag_scores, ["word"], ["post_id"]
    )
    candidates = word_matches.select(*fallback.columns).unionByName(fallback)
    scores = candidates.groupBy("post_id", "tag").agg(*sum_columns("score"))
    suggestions = top_per_group(scores, ["post_id"], [desc("score"), "tag"], k)
    return suggestions.select("post_id", "rank", "tag", "score")


def question_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on tagged threads and suggest tags for each new question."""
    return train_tag_recommender(
        load_posts(spark, data_dir), new_scratch_path(spark, "tag_model")
    ).rows


def _fit(records: DataFrame, model_dir: str, scratch: Scratch) -> None:
    thread_tags, stats = scratch.save_measured(_latest_tags(records), n=count("*"))
    tag = explode("tags").alias("tag")
    prior = (count("*") / max(stats["n"], 1)).alias("share")
    tag_priors = thread_tags.select(tag).groupBy("tag").agg(prior)
    tag_priors = write_table(tag_priors, f"{model_dir}/tags", TAGS_SCHEMA)

    question_words = _explode_words(
        scratch.save(_first_questions(records).join(thread_tags, "post_id"))
    )
    cooccurrences = (
        question_words.select("word", tag)
        .groupBy("word", "tag")
        .agg(count("*").alias("together"))
    )
    cooccurrences = lookup_join(
        cooccurrences, question_words.groupBy("word").count(), ["word"], ["tag"]
    )
    expected_count = col("count") * col("share")
    excess_count = col("together") - expected_count - DEVIATIONS * sqrt(expected_count)
    word_tag_scores = lookup_join(
        cooccurrences, tag_priors, ["tag"], ["word"]
    ).withColumn("score", excess_count / (col("count") + DEVIATIONS**2))
    write_table(word_tag_scores.filter("score > 0"), f"{model_dir}/votes", VOTES_SCHEMA)


def _first_questions(records: DataFrame) -> DataFrame:
    questions = records.select("post_id", *_ORDER_COLUMNS, "text").dropna()
    return first_per_key(questions, ["post_id"], _ORDER_COLUMNS).drop(*_ORDER_COLUMNS)


def _latest_tags(records: DataFrame) -> DataFrame:
    tag_revisions = records.select("post_id", *_ORDER_COLUMNS, "tags").dropna()
    return last_per_key(tag_revisions, ["post_id"], _ORDER_COLUMNS).drop(
        *_ORDER_COLUMNS
    )


def _explode_words(questions: DataFrame) -> DataFrame:
    word = explode(array_distinct(words(clean_post_text("text"))))
    return questions.withColumn("word", word).drop("text")


def _load_top_tags(spark: SparkSession, model_dir: str, k: int) -> DataFrame:
    tags = spark.read.schema(TAGS_SCHEMA).parquet(f"{model_dir}/tags")
    return tags.orderBy(desc("share"), "tag").limit(k)
