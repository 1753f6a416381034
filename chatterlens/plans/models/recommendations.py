"""Hashtag recommendations based on popularity among similar authors.

Authors are clustered by hashtag usage, and every hashtag is ranked within each cluster. This avoids
author-hashtag and hashtag-hashtag cross joins: for an author who has used ``u`` hashtags, the top
``k`` unused ones are always within the first ``u + k`` positions of the cluster's ranking.

Per-author tables use sort-merge join hints. They compress so well on disk that Spark would
otherwise broadcast millions of their rows through the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    sequence,
    sign,
    struct,
    try_element_at,
)

from chatterlens.operators.joins import lookup_join
from chatterlens.operators.mixtures import fit_mixture, dominant_topic
from chatterlens.operators.ordering import explode_positions, with_position
from chatterlens.operators.ranking import top_per_group
from chatterlens.plans.models.fitting import (
    FIRST_TEST_LOAD,
    SEED,
    TrainingResult,
    ModelFolder,
    Metrics,
    collect_term_hashes,
)
from chatterlens.plans.tweets.hashtags import explode_hashtags
from chatterlens.sources.tweets import load_tweets, real_tweets
from chatterlens.storage.scratch import Scratch, new_scratch_path, materialise
from chatterlens.storage.tables import write_table

AUTHOR_CLUSTERS_SCHEMA = "handle string, n_used bigint, taste int"
RANKINGS_SCHEMA = "taste int, position bigint, hashtag string, score double"

_GLOBAL_CLUSTER_ID = -1
_HASHTAG_HASH_BUCKETS = 2**20
_USAGE_KEYS = ["handle", "hashtag"]


def train_hashtag_recommender(
    tweets: DataFrame,
    model_dir: str,
    test_start: date = FIRST_TEST_LOAD,
    k: int = 5,
    n_tastes: int = 32,
) -> TrainingResult:
    """Train on data loaded before ``test_start`` and recommend ``k`` unused hashtags per author.

    Hit rate is evaluated on later loads and reported alongside a global popularity baseline.
    Writes author clusters to ``<model_dir>/tastes`` and their rankings to ``<model_dir>/rankings``.
    """
    model_store = ModelFolder(tweets.sparkSession, model_dir)
    in_training = bool_or(col("load_date") < test_start).alias("in_training")
    with Scratch(tweets.sparkSession) as scratch:
        usage = scratch.save(
            explode_hashtags(real_tweets(tweets)).groupBy(*_USAGE_KEYS).agg(in_training)
        )
        train_usage = usage.filter("in_training")
        test_usage = usage.filter(~col("in_training"))
        authors = scratch.save(
            train_usage.groupBy("handle").agg(
                collect_term_hashes("hashtag", _HASHTAG_HASH_BUCKETS).alias("words"),
                count("*").alias("n_used"),
            )
        )
        mixture = fit_mixture(authors, n_tastes, SEED, scratch, tolerance=0.02)
        authors = mixture.documents.withColumn("taste", dominant_topic(col("weights")))
        authors = write_table(authors, f"{model_dir}/tastes", AUTHOR_CLUSTERS_SCHEMA)
        rankings = _rank_hashtags(train_usage, authors, n_tastes, scratch)
        rankings = write_table(rankings, f"{model_dir}/rankings", RANKINGS_SCHEMA)
        recommendations = scratch.save(
            _top_unused_hashtags(rankings, authors, train_usage, k)
        )
        personalised = recommendations.filter(
            col("taste") != _GLOBAL_CLUSTER_ID
        ).select("handle", "rank", "hashtag", "score")
        metrics = {
            **_compute_hit_rates(recommendations, authors, test_usage),
            "converged": mixture.converged,
        }
        return model_store.report(materialise(personalised), metrics)


def hashtag_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to recommend the hashtags each author is likely to use next."""
    model_dir = new_scratch_path(spark, "taste_model")
    return train_hashtag_recommender(load_tweets(spark, data_dir), model_dir).rows


def _rank_hashtags(
    train_usage: DataFrame, authors: DataFrame, n_tastes: int, scratch: Scratch
) -> DataFrame:
    """Assign every hashtag a ``position`` within each cluster and in the global baseline ranking.

    The score is the hashtag's user count in the cluster, plus a fractional tie-breaker that
    increases with its overall user count.
    """
    user_counts = (
        lookup_join(
            train_usage, authors.hint("merge"), ["handle"], spread_by=["hashtag"]
        )
        .groupBy("hashtag", "taste")
        .count()
        .groupBy("hashtag")
        .agg(
            map_from_entries(collect_list(struct("taste", "count"))).alias("by_taste"),
            F.sum("count").alias("overall"),
        )
        .withColumn(
            "taste", explode(sequence(lit(_GLOBAL_CLUSTER_ID), lit(n_tastes - 1)))
        )
    )
    cluster_user_count = coalesce(try_element_at("by_taste", "taste"), lit(0))
    score = cluster_user_count + col("overall") / (col("overall") + 1)
    scored = user_counts.select("taste", "hashtag", score.alias("score"))
    return with_position(scored, [desc("score"), "hashtag"], ["taste"], scratch)


def _top_unused_hashtags(
    rankings: DataFrame, authors: DataFrame, train_usage: DataFrame, k: int
) -> DataFrame:
    """Return each author's top ``k`` unused hashtags from both the cluster and global rankings."""
    positions = explode_positions(authors, col("n_used") + k).select(
        "handle",
        explode(array("taste", lit(_GLOBAL_CLUSTER_ID))).alias("taste"),
        "position",
    )
    candidates = lookup_join(
        positions, rankings, ["taste", "position"], spread_by=["handle"]
    )
    unused = candidates.join(train_usage.hint("merge"), _USAGE_KEYS, "left_anti")
    return top_per_group(unused, ["handle", "taste"], ["position"], k)


def _compute_hit_rates(
    recommendations: DataFrame, authors: DataFrame, test_usage: DataFrame
) -> Metrics:
    """Compute model and baseline hit rates over training authors who later used a new hashtag.

    An author counts as a hit if at least one of their new hashtags was recommended.
    """
    is_baseline = col("taste") == _GLOBAL_CLUSTER_ID
    hits_per_author = (
        test_usage.join(recommendations.hint("merge"), _USAGE_KEYS, "left")
        .groupBy("handle")
        .agg(
            count_if(~is_baseline).alias("own"), count_if(is_baseline).alias("baseline")
        )
        .join(authors.hint("merge"), "handle", "left_semi")
    )
    rates = hits_per_author.agg(
        count("*").alias("n_testable"),
        avg(sign("own")).alias("hit_rate"),
        avg(sign("baseline")).alias("baseline_hit_rate"),
    )
    return rates.first().asDict()
