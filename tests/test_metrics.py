"""Error measures of scored trips and hours of the wall clock."""

import datetime as dt

from faresight.ml.tip_model import regression_metrics
from faresight.streaming.jobs import WALL_CLOCK_HOUR


def test_r2_of_a_constant_tip_is_null(spark):
    scored = spark.createDataFrame([(1.1, 1.0 + i / 7) for i in range(1000)], "TipAmount double, prediction double")
    assert regression_metrics(scored).first().r2 is None


def test_an_hour_that_clocks_skip_stays_itself(spark):
    # Clocks in New York, the tests' time zone, went from 2:00 to 3:00 on this day.
    row = spark.sql(f"select {WALL_CLOCK_HOUR} as hour from (select timestamp_ntz'2017-03-12 02:30:00' as PickupDateTime)").first()
    assert row.hour == dt.datetime(2017, 3, 12, 2)
