"""How well tips are predicted: by payment type and hour, year after year, and by one model or another."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.ml.features import FEATURES, LABEL, MODEL_INPUTS, fit_feature_stages, model_rows
from faresight.ml.tip_model import evaluation, fit_tip_model, forest, linear, regression_metrics, save_model, with_split

REPORT = f"""SELECT PaymentType, PickupHour, count(*) AS trips, avg({LABEL}) AS avg_tip, avg(prediction) AS avg_prediction,
  avg(abs(prediction - {LABEL})) AS mae, sqrt(avg(pow(prediction - {LABEL}, 2))) AS rmse
FROM {{view}} GROUP BY PaymentType, PickupHour"""
COMPARISON = "model string, test_rows bigint, rmse double, mae double, r2 double, chosen boolean"
BACKTEST = "test_year int, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double"


def publish_scored_trips(model: PipelineModel, trips: DataFrame, view: str) -> DataFrame:
    """Names, as ``view``, the complete trips with all their columns, their features and ``prediction``."""
    scored = model.transform(model_rows(trips))
    added = [c for c in (*FEATURES, "prediction") if c not in trips.columns]
    scored.select(*trips.columns, *added).createOrReplaceTempView(view)
    return trips.sparkSession.table(view)


def scored_trips_report(spark: SparkSession, view: str) -> DataFrame:
    """Trips, mean tip, mean prediction and errors for each payment type and pickup hour, read from the view."""
    return spark.sql(REPORT.format(view=view))


def compare_tip_models(trips: DataFrame, model_path: str) -> DataFrame:
    """Fits the forest and the linear model on the same training trips, and saves the one with the smaller test error.

    Both read one persisted copy of the model rows. On a tie the forest is chosen.
    """
    split = with_split(trips).select(*MODEL_INPUTS, "split")
    stages = fit_feature_stages(split.where("split = 'train'").drop("split"))
    rows = stages.transform(model_rows(split)).select("features", LABEL, "split").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
        fitted = {"forest": forest().fit(train), "linear": linear().fit(train)}
        found = {name: regression_metrics(model.transform(test)).first() for name, model in fitted.items()}
    finally:
        rows.unpersist()
    chosen = min(found, key=lambda name: float("inf") if found[name]["rmse"] is None else found[name]["rmse"])
    save_model(PipelineModel(stages=[*stages.stages, fitted[chosen]]), model_path)
    return trips.sparkSession.createDataFrame([(name, *m, name == chosen) for name, m in found.items()], COMPARISON)


def backtest_tip_model(trips: DataFrame) -> DataFrame:
    """For each folder year, the error of a forest trained on the trips of all years before it.

    Test trips have a rate code and payment type that occur in the training
    years. The trips are read once; there is one model a year.
    """
    rows = model_rows(trips.select(*MODEL_INPUTS, "year")).persist(StorageLevel.MEMORY_AND_DISK)
    found = []
    try:
        years = sorted(r["year"] for r in rows.select("year").distinct().collect())
        for year in years[1:]:
            train, test = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
            result = evaluation(fit_tip_model(train), train, test).first()
            if result["test_rows"]:
                found.append((year, *(result[c] for c in ("train_rows", "test_rows", "rmse", "baseline_rmse"))))
    finally:
        rows.unpersist()
    return trips.sparkSession.createDataFrame(found, BACKTEST)
