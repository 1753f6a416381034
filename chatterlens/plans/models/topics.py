"""Topic modelling of tweets, with a topic distribution for each location."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    log2,
    posexplode,
    trim,
)

from chatterlens.functions.text import strip_mentions_and_links, words
from chatterlens.functions.values import concat_in_order, collection_literal
from chatterlens.operators.mixtures import Mixture, fit_mixture, dominant_topic
from chatterlens.operators.ranking import top_per_group
from chatterlens.plans.models.fitting import SEED, TrainingResult, ModelFolder
from chatterlens.sources.profiles import load_profiles, join_home_location
from chatterlens.sources.tweets import load_tweets, real_tweets
from chatterlens.storage.scratch import Scratch, new_scratch_path
from chatterlens.storage.tables import write_table

TOPICS_SCHEMA = "topic int, word string, probability double, peculiarity double"
MIXES_SCHEMA = (
    "location string, topic int, leading_words string, share double, n_tweets bigint"
)

N_TOP_WORDS = 8
TOPIC_MERGE_CORRELATION = 0.25


def train_topic_model(
    tweets: DataFrame,
    profiles: DataFrame,
    model_dir: str,
    max_topics: int = 32,
    max_word_share: float = 0.05,
) -> TrainingResult:
    """Fit a topic model and return one row per location and topic, with the topic's top words.

    Fitting starts with ``max_topics`` topics and merges correlated ones. Only stop words and words
    with a document frequency above ``max_word_share`` are excluded; a tweet with no remaining words
    gets the overall topic distribution. ``share`` is the topic's mean weight in the location's
    tweets, and ``n_tweets`` counts those where it is the dominant topic. Full topic-word
    distributions are written to ``<model_dir>/topics``. The reported metric is the mutual
    information between a word and its tweet's topic, in bits.
    """
    model_store = ModelFolder(tweets.sparkSession, model_dir)
    distinct_words = array_distinct(words(strip_mentions_and_links("text"))).alias(
        "words"
    )
    with Scratch(tweets.sparkSession) as scratch:
        documents, stats = scratch.save_measured(
            real_tweets(tweets).select("line_id", "handle", distinct_words),
            n=count("*"),
        )
        excluded_words = _uninformative_words(documents, max_word_share * stats["n"])
        mixture = fit_mixture(
            documents,
            max_topics,
            SEED,
            scratch,
            excluded_words,
            TOPIC_MERGE_CORRELATION,
        )
        topics = write_table(
            _topic_word_distributions(mixture), f"{model_dir}/topics", TOPICS_SCHEMA
        )
        topic_shares = _topic_shares_by_location(
            join_home_location(mixture.documents, profiles)
        )
        labelled_shares = topic_shares.join(
            broadcast(_top_topic_words(topics)), "topic", "left"
        )
        saved_shares = write_table(labelled_shares, f"{model_dir}/mixes", MIXES_SCHEMA)
    metrics = {
        "bits_per_word": _mutual_information(topics, mixture),
        "converged": mixture.converged,
    }
    return model_store.report(saved_shares, metrics)


def tweet_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on tweets and return each topic's top words and share per location."""
    tweets = load_tweets(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    return train_topic_model(
        tweets, profiles, new_scratch_path(spark, "topic_model")
    ).rows


def _uninformative_words(documents: DataFrame, max_document_count: float) -> DataFrame:
    stop_words = [
        w.replace("'", "") for w in StopWordsRemover.loadDefaultStopWords("english")
    ]
    is_stop_word = array_contains(
        collection_literal(stop_words, "array<string>"), col("word")
    )
    counts = documents.select(explode("words").alias("word")).groupBy("word").count()
    return counts.filter((col("count") > max_document_count) | is_stop_word).select(
        "word"
    )


def _topic_word_distributions(mixture: Mixture) -> DataFrame:
    """Compute P(word | topic) as ``probability`` and P(topic | word) as ``peculiarity``."""
    word_total = aggregate("counts", lit(0.0), lambda acc, n: acc + n).alias("overall")
    topic_size = collection_literal(mixture.sizes, "array<double>")[col("topic")]
    return (
        mixture.words.select("*", word_total)
        .select("word", "overall", posexplode("counts").alias("topic", "n"))
        .filter(col("n") > 0)
        .withColumn("probability", col("n") / topic_size)
        .withColumn("peculiarity", col("n") / col("overall"))
    )


def _top_topic_words(topics: DataFrame) -> DataFrame:
    """Return each topic's top words, ranked by a combination of frequency and exclusivity."""
    relevance = col("probability") * col("peculiarity") ** 2
    topic_label = trim(concat_in_order(concat("word", lit(" ")), "rank")).alias(
        "leading_words"
    )
    top_words = top_per_group(topics, ["topic"], [desc(relevance), "word"], N_TOP_WORDS)
    return top_words.groupBy("topic").agg(topic_label)


def _mutual_information(topics: DataFrame, mixture: Mixture) -> float | None:
    n_words = sum(mixture.sizes) or 1
    topic_prior = collection_literal(
        [size / n_words for size in mixture.sizes], "array<double>"
    )[col("topic")]
    pmi = log2(col("peculiarity") / topic_prior)
    return topics.agg(F.sum(topic_prior * col("probability") * pmi)).first()[0]


def _topic_shares_by_location(documents: DataFrame) -> DataFrame:
    return (
        documents.withColumn("leader", dominant_topic(col("weights")))
        .select("location", "leader", posexplode("weights").alias("topic", "weight"))
        .groupBy("location", "topic")
        .agg(
            avg("weight").alias("share"),
            count_if(col("topic") == col("leader")).alias("n_tweets"),
        )
    )
