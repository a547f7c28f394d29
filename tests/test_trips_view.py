"""The published view gives the canonical trips, whoever reads it and whenever files arrive."""

import shutil

import pytest
from faresight.jobs import trips
from faresight.sources.trips_view import publish_trips_view


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_view_equals_canonical_trips_under_other_settings(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    expected = trips.unified_trips(spark, source)
    july = trips.trips_in_month(spark, source).count()
    publish_trips_view(spark, source, "published_trips")
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    reader = spark.newSession()
    for zone, strict in (("Asia/Tokyo", "true"), ("America/Sao_Paulo", "false")):
        reader.conf.set("spark.sql.session.timeZone", zone)
        reader.conf.set("spark.sql.ansi.enabled", strict)
        found = spark.createDataFrame([], expected.schema).union(expected)
        seen = reader.table("published_trips")
        assert seen.schema == expected.schema
        rows = sorted(map(str, seen.collect()))
        assert rows == sorted(map(str, found.collect()))
        assert reader.sql("select * from published_trips where year = 2009 and month = 7").count() == july
    assert before == {k: spark.conf.get(k) for k in before}


def test_later_files_show_without_a_new_definition(spark, sf_tiny, tmp_path):
    for name in ("trips_legacy", "trips_tpep", "trips_zoned", "taxi_zones"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{sf_tiny}/{name}.parquet", tmp_path / f"{name}.parquet" / "first.parquet")
    n = publish_trips_view(spark, str(tmp_path), "growing_trips").count()
    more = trips.harmonize_tpep_trips(spark, sf_tiny).count()
    shutil.copy(f"{sf_tiny}/trips_tpep.parquet", tmp_path / "trips_tpep.parquet" / "second.parquet")
    spark.catalog.refreshByPath(str(tmp_path / "trips_tpep.parquet"))
    assert spark.table("growing_trips").count() == n + more
    assert publish_trips_view(spark, sf_tiny, "growing_trips").count() == n
