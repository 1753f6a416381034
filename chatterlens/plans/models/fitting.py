"""Shared utilities for model training, scoring and persistence."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    lit,
    pmod,
    sort_array,
    when,
)

from chatterlens.functions.values import ColumnOrName
from chatterlens.storage.files import SharedPath

SEED = 7
FIRST_TEST_LOAD = date(2024, 4, 15)
METRICS_FILE = "quality.json"

Metrics = Mapping[str, float | None]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A model's scored rows and evaluation metrics."""

    rows: DataFrame
    quality: Metrics


class ModelFolder:
    """Output folder for one fitted model and its metrics. It must not already exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = SharedPath(spark, folder)
        self._folder.require_absent()
        self._findings: dict[str, bool] = {}

    def fit(
        self, stages: Sequence[Estimator | Transformer], examples: DataFrame
    ) -> PipelineModel:
        """Fit and save a pipeline, then return it reloaded. It has no stages if the input is empty.

        Unlike the in-memory model, the saved one has no training summary, which references the
        session and so cannot always be serialised to the executors.
        """
        if examples.isEmpty():
            _log.warning("no examples to learn %s from", self._folder)
            stages = []
        model = Pipeline(stages=list(stages)).fit(examples)
        for stage in model.stages:
            if isinstance(stage, LogisticRegressionModel):
                self._findings["converged"] = (
                    stage.summary.totalIterations < stage.getMaxIter()
                )
            elif isinstance(stage, KMeansModel):
                self._findings["converged"] = stage.summary.numIter < stage.getMaxIter()
        model.save(f"{self._folder}/model")
        return load_model(str(self._folder))

    def report(self, scored: DataFrame, metrics: Metrics) -> TrainingResult:
        """Log and save the metrics, along with whether an iterative fit converged."""
        metrics = {**metrics, **self._findings}
        (self._folder / METRICS_FILE).write_json(metrics)
        _log.info("the model in %s reaches %s", self._folder, metrics)
        return TrainingResult(scored, metrics)


def load_model(folder: str) -> PipelineModel:
    """Load the model that a training job saved in ``folder``, for scoring new data."""
    return PipelineModel.load(f"{folder}/model")


def assign_split(label: Column, is_test: Column) -> Column:
    """Build the ``split`` column: ``unlabelled`` for null labels, else ``test`` or ``train``."""
    split = when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")
    return split.alias("split")


def with_prediction(model: PipelineModel, df: DataFrame, default: float) -> DataFrame:
    """Add the model's ``prediction``, or ``default`` if it had no training data."""
    return (
        model.transform(df)
        if model.stages
        else df.withColumn("prediction", lit(default))
    )


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the positive class probability, or 0.5 if the model had no training data."""
    score = vector_to_array(col("probability"))[1] if model.stages else lit(0.5)
    return model.transform(df).select(*df.columns, score.alias("score"))


def evaluate_ranking(scored: DataFrame, label: Column) -> Metrics:
    """Return the test row count and, if both classes are present, the ROC AUC."""
    score_and_labels = scored.select("score", label.cast("double").alias("label"))
    n_rows, positive_rate = score_and_labels.agg(count("*"), avg("label")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = (
        evaluator.evaluate(score_and_labels)
        if n_rows and 0 < positive_rate < 1
        else None
    )
    return {"n_test_rows": n_rows, "area_under_roc": auc}


def collect_term_hashes(term: ColumnOrName, n_buckets: int) -> Column:
    """Aggregate a group's terms into a sorted array of at most ``n_buckets`` distinct hashes."""
    return sort_array(collect_set(pmod(F.hash(term), lit(n_buckets))))
