"""Model reports on invented trips whose tips follow simple rules."""

import random

import pytest
from faresight.jobs import model as jobs
from faresight.ml import tip_model
from faresight.ml.model_reports import backtest_tip_model, compare_tip_models
from faresight.sources.trips import canonical_trips


def tipped(spark, like, tip, years=(2012, 2013, 2014), n=600):
    """Canonical trips with a tip made from the payment type and fare."""
    draw, rows = random.Random(3), []
    for i in range(n):
        payment, fare = draw.choice(["Cash", "Credit card", "Dispute"]), draw.uniform(3, 60)
        rows.append((f"2012-05-0{draw.randrange(1, 8)} {draw.randrange(10, 24)}:00:00", draw.randrange(1, 5), draw.uniform(1, 9), payment, fare, tip(payment, fare), years[i % len(years)]))
    made = spark.createDataFrame(rows, "PickupDateTime string, PassengerCount int, TripDistance double, PaymentType string, FareAmount double, TipAmount double, year int")
    made = made.withColumn("PickupDateTime", made["PickupDateTime"].cast("timestamp_ntz"))
    return made.selectExpr(*(f.name if f.name in made.columns else f"cast({repr('Standard rate') if f.name == 'RateCode' else 'null'} as {f.dataType.simpleString()}) as {f.name}" for f in like.schema))


@pytest.fixture(scope="module")
def like(spark, sf_tiny):
    return canonical_trips(spark, sf_tiny)


def test_linear_tips_choose_the_linear_model_and_it_is_saved(spark, like, tmp_path):
    trips = tipped(spark, like, lambda _, fare: 1 + fare / 5)
    found = {r.model: r for r in compare_tip_models(trips, f"{tmp_path}/better").collect()}
    assert found["linear"].chosen and not found["forest"].chosen and found["linear"].rmse < 1e-6
    assert found["linear"].test_rows == found["forest"].test_rows > 0 and found["forest"].mae <= found["forest"].rmse
    loaded = tip_model.load_model(f"{tmp_path}/better")
    assert tip_model.regression_metrics(tip_model.score(loaded, trips)).first()["rmse"] < 1e-6


def test_later_years_do_not_change_earlier_backtests(spark, like):
    trips = tipped(spark, like, lambda payment, _: {"Cash": 0.0, "Credit card": 5.0, "Dispute": 9.0}[payment])
    found = [tuple(r) for r in backtest_tip_model(trips).collect()]
    assert [r[:3] for r in found] == [(2013, 200, 200), (2014, 400, 200)]
    assert all(rmse < baseline for *_, rmse, baseline in found)
    assert [tuple(r) for r in backtest_tip_model(trips.where("year < 2014")).collect()] == found[:1]


def test_report_adds_up_to_the_evaluation(spark, sf_tiny, tmp_path):
    path = f"{tmp_path}/forest"
    report = jobs.scored_trips_report(spark, sf_tiny, path, view="scored_for_report").toPandas()
    whole = jobs.evaluate_tip_model(spark, sf_tiny, path).first()
    assert report["trips"].sum() == whole["rows"]
    assert abs((report["trips"] * report["mae"]).sum() / whole["rows"] - whole["mae"]) < 1e-9
    assert abs((report["trips"] * report["rmse"] ** 2).sum() / whole["rows"] - whole["rmse"] ** 2) < 1e-9
    assert {"Vendor", "PickupDateTime", "TotalAmount", "prediction"} <= set(spark.table("scored_for_report").columns)


@pytest.mark.parametrize("job", [jobs.score_test_trips, jobs.evaluate_tip_model, jobs.scored_trips_report])
def test_trips_are_split_once_for_training_and_scoring(spark, sf_tiny, tmp_path, job):
    found = job(spark, sf_tiny, f"{tmp_path}/forest")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    rows = found.count()
    spark.catalog.clearCache()
    assert "InMemoryRelation" in plan
    assert job(spark, sf_tiny, f"{tmp_path}/forest").count() == rows
