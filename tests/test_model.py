"""Tip model: split, indexes, forest, linear fit, tree table, reload and what-if scoring."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from faresight.jobs import model as model_jobs
from faresight.ml import features, tip_model
from faresight.operators.harmonize import CANONICAL_SCHEMA
from faresight.plans import trip_stats
from faresight.sources.trips import canonical_trips


@pytest.fixture(scope="module")
def trips(spark, sf_tiny):
    return canonical_trips(spark, sf_tiny)


@pytest.fixture(scope="module")
def trained(spark, sf_tiny, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "tip_forest")
    return model_jobs.trained_model(spark, sf_tiny, path)


def _trip(spark, **values):
    row = {f.name: None for f in CANONICAL_SCHEMA.fields}
    row.update(values)
    return tuple(row[f.name] for f in CANONICAL_SCHEMA.fields)


def test_split_is_complete_disjoint_and_near_weights(trips):
    split = tip_model.with_split(trips)
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = trips.count()
    assert counts["train"] + counts["test"] == total
    assert abs(counts["train"] / total - 0.7) <= 3 / total ** 0.5


def _split_fingerprint(df):
    """Per split: row count and the sum of row hashes, a fingerprint of the split's row multiset."""
    rows = df.select(F.xxhash64(*[F.col(c) for c in df.columns if c != "split"]).alias("h"), "split")
    return sorted(tuple(r) for r in rows.groupBy("split").agg(
        F.count(F.lit(1)), F.sum(F.col("h").cast("decimal(38,0)"))).collect())


def test_split_ignores_partitioning(trips):
    one = _split_fingerprint(tip_model.with_split(trips.coalesce(1)))
    many = _split_fingerprint(tip_model.with_split(trips.repartition(7)))
    assert one == many


def test_repeated_trips_are_split_like_all_others(spark):
    # 30 % of the rows are one trip, with more copies than one step writes out.
    rows = spark.range(30_000).selectExpr("IF(id % 10 < 3, -1, id) AS a", "CAST(NULL AS string) AS b")
    one, many = (_split_fingerprint(tip_model.with_split(r)) for r in (rows.coalesce(1), rows.repartition(7, "a")))
    assert one == many
    counts = {name: n for name, n, _ in one}
    assert sum(counts.values()) == 30_000
    assert abs(counts["train"] / 30_000 - 0.7) <= 3 / 30_000 ** 0.5


def test_every_source_keeps_its_own_model(spark):
    assert model_jobs.default_model_path(spark, "/data/a") != model_jobs.default_model_path(spark, "/data/b")
    assert model_jobs.default_model_path(spark, "/data/a") == model_jobs.default_model_path(spark, "/data/a/")


def test_scored_trips_can_be_queried_by_name(spark, sf_tiny, trained):
    scored = model_jobs.score_test_trips(spark, sf_tiny, trained.path, view="scored_for_test")
    assert spark.sql("SELECT count(prediction) FROM scored_for_test").first()[0] == scored.count() > 0


def test_category_index_ranks_by_count_then_label(spark):
    rows = [_trip(spark, RateCode=v, PaymentType="Cash") for v in ("z", "z", "b", "a")]
    df = spark.createDataFrame(rows, CANONICAL_SCHEMA)
    got = {r["value"]: r["idx"] for r in features.category_index(df).where(F.col("feature") == "RateCode").collect()}
    assert got == {"z": 0.0, "a": 1.0, "b": 2.0}
    fitted = features.fit_feature_stages(df).stages[1]
    assert list(fitted.labelsArray[0]) == ["z", "a", "b"]


def test_feature_rows_drop_incomplete_trips(spark):
    t = dt.datetime(2017, 3, 5, 14, 30)
    rows = [
        _trip(spark, PickupDateTime=t, FareAmount=10.0, PassengerCount=1, TripDistance=2.0, TipAmount=1.0,
              RateCode="Standard rate", PaymentType="Cash"),
        _trip(spark, PickupDateTime=None, FareAmount=10.0, PassengerCount=1, TripDistance=2.0, TipAmount=1.0,
              RateCode="Standard rate", PaymentType="Cash"),
        _trip(spark, PickupDateTime=t, FareAmount=float("nan"), PassengerCount=1, TripDistance=2.0, TipAmount=1.0,
              RateCode="Standard rate", PaymentType="Cash"),
        _trip(spark, PickupDateTime=t, FareAmount=9.0, PassengerCount=2, TripDistance=1.0, TipAmount=None,
              RateCode="JFK", PaymentType="Credit card"),
    ]
    out = features.feature_rows(spark.createDataFrame(rows, CANONICAL_SCHEMA)).collect()
    assert len(out) == 1
    assert out[0]["features"] == [14.0, 1.0, 10.0, 1.0, 2.0, 0.0, 0.0]


def test_forest_beats_the_mean_and_predictions_stay_in_range(trained):
    metrics = tip_model.evaluation(trained.model, trained.train, trained.test).first()
    assert metrics["rmse"] < metrics["baseline_rmse"]
    tips = features.model_rows(trained.train).agg(F.min("TipAmount").alias("lo"), F.max("TipAmount").alias("hi")).first()
    scored = tip_model.score(trained.model, trained.test)
    bounds = scored.agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).first()
    assert tips["lo"] - 1e-9 <= bounds["lo"] and bounds["hi"] <= tips["hi"] + 1e-9


def test_metrics_match_a_direct_computation(trained):
    scored = tip_model.score(trained.model, trained.test).select("TipAmount", "prediction").toPandas()
    got = tip_model.regression_metrics(tip_model.score(trained.model, trained.test)).first()
    err = scored["prediction"] - scored["TipAmount"]
    assert got["rows"] == len(scored)
    assert got["rmse"] == pytest.approx(float(np.sqrt((err ** 2).mean())), rel=1e-9)
    assert got["mae"] == pytest.approx(float(err.abs().mean()), rel=1e-9)
    sst = float(((scored["TipAmount"] - scored["TipAmount"].mean()) ** 2).sum())
    assert got["r2"] == pytest.approx(1 - float((err ** 2).sum()) / sst, rel=1e-7)


def test_tree_nodes_form_binary_trees(spark, trained):
    nodes = tip_model.tree_nodes(spark, trained.path).toPandas()
    assert sorted(nodes["tree_id"].unique()) == list(range(20))
    assert nodes["depth"].max() <= 5
    for _, tree in nodes.groupby("tree_id"):
        assert (tree["depth"] == 0).sum() == 1
        assert tree["is_leaf"].sum() == (~tree["is_leaf"]).sum() + 1
        inner = tree[~tree["is_leaf"]]
        assert inner["feature"].between(0, 6).all()
        assert (inner["threshold"].notna() | inner["categories"].notna()).all()


def test_reloaded_model_predicts_identically(spark, trained):
    tip_model.save_model(trained.model, trained.path)
    reloaded = tip_model.load_model(trained.path)
    pairs = tip_model.compare_reloaded(trained.model, reloaded, trained.test)
    assert pairs.count() == tip_model.score(trained.model, trained.test).count()
    assert pairs.where(F.col("prediction") != F.col("reloaded_prediction")).count() == 0


def test_linear_fit_matches_least_squares(spark, trips):
    stages = features.fit_feature_stages(trips)
    rows = stages.transform(features.model_rows(trips)).select("features", "TipAmount")
    got = {r["term"]: r["coefficient"] for r in tip_model.fit_tip_linear(rows).collect()}
    data = rows.toPandas()
    x = np.array([list(v) for v in data["features"]])
    design = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(design, data["TipAmount"].to_numpy(), rcond=None)
    assert got["intercept"] == pytest.approx(coef[0], abs=1e-6)
    for name, value in zip(features.FEATURES, coef[1:]):
        assert got[name] == pytest.approx(value, abs=1e-6)


def test_average_of_ratios_example(spark):
    rows = [_trip(spark, FareAmount=f, TripDistance=d) for f, d in ((10.0, 2.0), (9.0, 3.0), (7.0, 0.0), (None, 1.0))]
    got = trip_stats.avg_fare_per_distance(spark.createDataFrame(rows, CANONICAL_SCHEMA)).first()[0]
    assert got == 4.0


def test_score_month_uses_the_saved_model(spark, sf_tiny, trained):
    out = model_jobs.score_month_trips(spark, sf_tiny, 2017, 12, trained.path)
    assert "prediction" in out.columns and "features" not in out.columns
    assert os.path.isdir(trained.path.replace("file:", ""))


def test_feature_importance_covers_every_feature(trained):
    rows = tip_model.feature_importance(trained.model).collect()
    assert sorted(r["feature"] for r in rows) == sorted(features.FEATURES)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert [r["importance"] for r in rows] == sorted((r["importance"] for r in rows), reverse=True)


def test_metrics_of_no_rows_are_null_even_in_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        empty = spark.createDataFrame([], "TipAmount double, prediction double")
        row = tip_model.regression_metrics(empty).first()
        two = spark.createDataFrame([(1.0, 2.0), (3.0, 2.5)], "TipAmount double, prediction double")
        got = tip_model.regression_metrics(two).first()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert row["rows"] == 0 and row["rmse"] is None and row["mae"] is None and row["r2"] is None
    assert got["rmse"] == pytest.approx(0.625 ** 0.5) and got["mae"] == 0.75 and got["r2"] == pytest.approx(0.375)
