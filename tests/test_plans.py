"""Physical plans: pruning, pushdown, broadcast lookups and shuffle-free harmonising."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from faresight.jobs import writes
from faresight.operators.harmonize import harmonize_legacy, harmonize_zoned
from faresight.plans import trip_stats
from faresight.sources.raw import LEGACY, ZONED, read_raw_table
from faresight.sources.trips import canonical_trips, read_zones


def _plan(df) -> str:
    """The formatted physical plan, as explain() prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_harmonising_does_not_shuffle(spark, sf_tiny):
    legacy = harmonize_legacy(read_raw_table(spark, sf_tiny, LEGACY))
    assert "Exchange" not in _plan(legacy)
    zoned = harmonize_zoned(read_raw_table(spark, sf_tiny, ZONED), read_zones(spark, sf_tiny))
    plan = _plan(zoned)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = _plan(trip_stats.trips_by_month(canonical_trips(spark, sf_tiny)))
    assert "ReadSchema: struct<year:int,month:int>" in plan
    assert "LessThan(year,2016)" in plan


def test_heatmap_skips_the_zoned_era(spark, sf_tiny):
    plan = _plan(trip_stats.pickup_heatmap(canonical_trips(spark, sf_tiny)))
    assert "trips_zoned" not in plan
    assert "EqualTo(year,2014)" in plan and "EqualTo(month,2)" in plan


def test_month_filter_prunes_table_partitions(spark, sf_tiny, tmp_path):
    table = writes.ingest(spark, sf_tiny, str(tmp_path / "trips"), "trips_plan_test")
    plan = _plan(trip_stats.pickup_heatmap(table))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan
    assert "GreaterThanOrEqual(PickupLongitude" in plan and "LessThanOrEqual(PickupLatitude" in plan
    scanned = table.where((F.col("year") == 2014) & (F.col("month") == 2))
    assert len(scanned.inputFiles()) < len(table.inputFiles())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_ignore_ansi_mode(spark, sf_tiny, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        got = trip_stats.avg_fare_per_distance(canonical_trips(spark, sf_tiny)).first()[0]
        rows = canonical_trips(spark, sf_tiny).count()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got is not None and rows > 0


def test_hot_keys_are_combined_before_the_shuffle(spark, sf_tiny):
    trips = canonical_trips(spark, sf_tiny)
    for query in (trip_stats.trips_by_pickup_zone, trip_stats.trips_by_payment, trip_stats.heatmap_all_months):
        plan = _plan(query(trips))
        assert "partial_count" in plan
        # The plan's overview lists operators top-down: an aggregate sits below the shuffle.
        overview = plan.split("\n\n")[0].splitlines()
        shuffle = next(i for i, line in enumerate(overview) if "+- Exchange (" in line)
        assert any("HashAggregate" in line for line in overview[shuffle + 1:])
