"""Retention model that predicts which Q&A users will post again, trained on earlier periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    log1p,
    unix_millis,
    when,
)

from chatterlens.functions.times import SECONDS_PER_DAY
from chatterlens.plans.models.fitting import (
    TrainingResult,
    ModelFolder,
    evaluate_ranking,
    with_score,
)
from chatterlens.sources.posts import load_posts, real_posts
from chatterlens.storage.scratch import Scratch, new_scratch_path, materialise

CUT_OFF = datetime(2023, 10, 1, tzinfo=timezone.utc)
HORIZON = timedelta(days=90)
TRAINING_PERIODS = 3

_FEATURE_COLUMNS = (
    "n_posts",
    "month_posts",
    "quarter_posts",
    "idle_days",
    "age_days",
    "missed_posts",
)


def train_retention_model(
    posts: DataFrame,
    model_dir: str,
    cut_off: datetime = CUT_OFF,
    horizon: timedelta = HORIZON,
) -> TrainingResult:
    """Train a model and score each user's probability of posting within ``horizon`` of ``cut_off``.

    Training uses snapshots at earlier cut-offs, whose labels are all known by ``cut_off``. The
    ``returned`` output column holds the actual outcome and is used only for evaluation.
    """
    model_store = ModelFolder(posts.sparkSession, model_dir)
    cut_offs = [cut_off - period * horizon for period in range(TRAINING_PERIODS + 1)]
    stages = [
        VectorAssembler(
            inputCols=[f"log_{name}" for name in _FEATURE_COLUMNS], outputCol="features"
        ),
        LogisticRegression(family="binomial", regParam=1e-3, maxIter=25, tol=1e-4),
    ]
    label = col("returned")
    with Scratch(posts.sparkSession) as scratch:
        snapshots = scratch.save(_build_user_snapshots(posts, cut_offs, horizon))
        train_snapshots = snapshots.filter(col("cut_off") < cut_off)
        model = model_store.fit(
            stages, train_snapshots.withColumn("label", label.cast("double"))
        )
        scored = with_score(model, snapshots.filter(col("cut_off") == cut_off))
        scored = materialise(
            scored.select("user_id", "n_posts", "last_post", label, "score")
        )
    return model_store.report(scored, evaluate_ranking(scored, label))


def score_retention(
    model: PipelineModel, posts: DataFrame, cut_off: datetime
) -> DataFrame:
    """Score users as of ``cut_off`` with a saved model, returning ``user_id`` and ``score``."""
    return with_score(model, _build_user_snapshots(posts, [cut_off], HORIZON)).select(
        "user_id", "score"
    )


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on posting activity to predict which Q&A users will post again."""
    return train_retention_model(
        load_posts(spark, data_dir), new_scratch_path(spark, "return_model")
    ).rows


def _build_user_snapshots(
    posts: DataFrame, cut_offs: Sequence[datetime], horizon: timedelta
) -> DataFrame:
    """Compute point-in-time features and the retention label per user and cut-off in one pass."""
    offset_seconds = (unix_millis("created") - unix_millis("cut_off")) / 1000
    in_horizon = (offset_seconds >= 0) & (offset_seconds < horizon.total_seconds())
    days_ago = when(offset_seconds < 0, -offset_seconds / SECONDS_PER_DAY)
    return (
        real_posts(posts)
        .select("user_id", "created")
        .withColumn("cut_off", explode(lit(list(cut_offs))))
        .groupBy("user_id", "cut_off")
        .agg(
            bool_or(in_horizon).alias("returned"),
            F.max(when(offset_seconds < 0, col("created"))).alias("last_post"),
            count(days_ago).alias("n_posts"),
            count_if(days_ago <= 30).alias("month_posts"),
            count_if(days_ago <= 90).alias("quarter_posts"),
            F.min(days_ago).alias("idle_days"),
            F.max(days_ago).alias("age_days"),
        )
        .filter(col("n_posts") > 0)
        .withColumn("missed_posts", _missed_posts())
        .withColumns({f"log_{name}": log1p(name) for name in _FEATURE_COLUMNS})
    )


def _missed_posts() -> Column:
    """Return the expected post count since a user's last post, at their historical posting rate."""
    active_days = col("age_days") - col("idle_days")
    return col("idle_days") * col("n_posts") / (active_days + 30)
