"""Tip model jobs: features, training, scoring, inspection and what-if scoring.

``train_tip_model`` always trains anew and saves the model at its path. The
jobs that need a model load the one saved for their source folder, so they
give the same answers until it is trained again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.ml import features, model_reports, scenarios, tip_model
from faresight.ml.tip_model import TrainedModel
from faresight.operators.harmonize import CANONICAL_COLUMNS
from faresight.sources.locations import warehouse_path
from faresight.sources.tables import whatif_requests
from faresight.sources.trips import canonical_trips

def default_model_path(spark: SparkSession, source_dir: str) -> str:
    """Where the model of a source folder is saved; every source has a path of its own."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return warehouse_path(spark, "models", f"tip_forest-{source}")


def model_and_trips(spark: SparkSession, source_dir: str, model_path: str | None = None,
                    columns: Sequence[str] = features.MODEL_INPUTS) -> TrainedModel:
    """The model saved for the source folder, with these columns of its trips; if there is none yet, it is trained first.

    A model trained here keeps its split trips persisted, as splitting them
    again takes as long as reading and shuffling every trip.
    """
    path, trips = model_path or default_model_path(spark, source_dir), canonical_trips(spark, source_dir)
    if not tip_model.is_saved(spark, path):
        return tip_model.train_tip_model(trips, path, columns=columns)
    return tip_model.load_trained(trips, path, columns=columns)


def trained_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> TrainedModel:
    """The model saved for the source folder, for jobs that do not read its trips."""
    trained = model_and_trips(spark, source_dir, model_path)
    trained.release()
    return trained


def time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.with_time_features(canonical_trips(spark, source_dir))


def category_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.category_index(canonical_trips(spark, source_dir))


def feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.feature_rows(canonical_trips(spark, source_dir))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return tip_model.with_split(canonical_trips(spark, source_dir))


def split_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return tip_model.split_sizes(canonical_trips(spark, source_dir))


def train_tip_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Trains the tip model, saves it at ``model_path`` and reports its test metrics."""
    path = model_path or default_model_path(spark, source_dir)
    trained = tip_model.train_tip_model(canonical_trips(spark, source_dir), path)
    try:
        report = tip_model.evaluation(trained.model, trained.train, trained.test).collect()
    finally:
        trained.release()
    return spark.createDataFrame(report, tip_model.EVALUATION_SCHEMA)


def score_test_trips(spark: SparkSession, source_dir: str, model_path: str | None = None,
                     view: str = "scored_trips") -> DataFrame:
    """The test trips with their predicted tips, which SQL can also query as ``view``."""
    trained = model_and_trips(spark, source_dir, model_path)
    tip_model.score(trained.model, trained.test).createOrReplaceTempView(view)
    return spark.table(view)


def evaluate_tip_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    return tip_model.regression_metrics(score_test_trips(spark, source_dir, model_path))


def fit_tip_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = canonical_trips(spark, source_dir)
    stages = features.fit_feature_stages(trips)
    rows = stages.transform(features.model_rows(trips)).select("features", features.LABEL)
    return tip_model.fit_tip_linear(rows)


def tree_nodes(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    trained = trained_model(spark, source_dir, model_path)
    return tip_model.tree_nodes(spark, trained.path)


def tip_feature_importance(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """How much each feature contributes to the trained forest's splits."""
    return tip_model.feature_importance(trained_model(spark, source_dir, model_path).model)


def save_and_reload_tip_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Saves the model over its path again, loads it back and scores the test trips with both."""
    trained = model_and_trips(spark, source_dir, model_path)
    tip_model.save_model(trained.model, trained.path)
    reloaded = tip_model.load_model(trained.path)
    return tip_model.compare_reloaded(trained.model, reloaded, trained.test)


def feature_preview(spark: SparkSession, source_dir: str, fit_rows: int = 20, show_rows: int = 10) -> DataFrame:
    """Feature stages fitted on ``fit_rows`` training trips, applied to ``show_rows`` of them.

    The sample is taken once (a limit may pick other rows each time it runs),
    so the stages are fitted and shown on the same trips.
    """
    train, _ = tip_model.train_and_test(canonical_trips(spark, source_dir))
    picked = features.model_rows(train).limit(fit_rows)
    sample = spark.createDataFrame(picked.collect(), picked.schema)
    stages = features.fit_feature_stages(sample)
    return stages.transform(sample).limit(show_rows).select(
        "PickupDateTime", "RateCode", "PaymentType", *features.feature_columns(), features.LABEL)


def score_month_trips(spark: SparkSession, source_dir: str, year: int = 2017, month: int = 12,
                      model_path: str | None = None) -> DataFrame:
    """Scores one folder month with the model loaded from its saved path."""
    path = trained_model(spark, source_dir, model_path).path
    model = tip_model.load_model(path)
    trips = canonical_trips(spark, source_dir).where((F.col("year") == year) & (F.col("month") == month))
    return tip_model.score(model, trips).drop("features")


def whatif_request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return scenarios.request_validation(whatif_requests(spark, source_dir))


def build_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    return scenarios.build_scenarios(whatif_requests(spark, source_dir))


def what_if_tips(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    trained = trained_model(spark, source_dir, model_path)
    return scenarios.what_if_tips(trained.model, whatif_requests(spark, source_dir))


def scored_trips_report(spark: SparkSession, source_dir: str, model_path: str | None = None,
                        view: str = "scored_test_trips") -> DataFrame:
    """Publishes the scored test trips as ``view`` and reports through it how well tips are predicted."""
    trained = model_and_trips(spark, source_dir, model_path, CANONICAL_COLUMNS)
    model_reports.publish_scored_trips(trained.model, trained.test, view)
    return model_reports.scored_trips_report(spark, view)


def compare_tip_models(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Compares the forest with the linear model and saves the better one at ``model_path``."""
    path = model_path or f"{default_model_path(spark, source_dir)}-better"
    return model_reports.compare_tip_models(canonical_trips(spark, source_dir), path)


def backtest_tip_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicts the tips of each year with a model of all years before it."""
    return model_reports.backtest_tip_model(canonical_trips(spark, source_dir))
