"""Written tables: ingest, month refresh, resumable ingest, compaction, clean-up, quarantine, fetch."""

import datetime as dt
import io
import os
import urllib.request

import pytest
from pyspark.sql import functions as F

from faresight.jobs import table_log, writes
from faresight.operators import maintenance
from faresight.plans import raw_checks
from faresight.sources import fetch, landing, trip_table
from faresight.sources.raw import LEGACY, TPEP, ZONED, read_raw_table
from faresight.sources.tables import landing_lines
from faresight.sources.trips import canonical_trips, read_zones


def _fingerprint(df):
    """Row count and sum of row hashes: equal for equal row multisets."""
    cols = [F.col(c) for c in sorted(df.columns)]
    return tuple(df.select(F.xxhash64(*cols).cast("decimal(38,0)").alias("h")).agg(
        F.count(F.lit(1)), F.sum("h")).first())


def _month_fingerprints(df):
    cols = [F.col(c) for c in sorted(df.columns)]
    rows = df.select("year", "month", F.xxhash64(*cols).cast("decimal(38,0)").alias("h"))
    return {(r[0], r[1]): (r[2], r[3]) for r in rows.groupBy("year", "month").agg(
        F.count(F.lit(1)), F.sum("h")).collect()}


@pytest.fixture(scope="module")
def canonical(spark, sf_tiny):
    return canonical_trips(spark, sf_tiny)


def test_ingest_round_trip_and_rerun(spark, sf_tiny, canonical, tmp_path):
    path = str(tmp_path / "trips")
    first = writes.ingest(spark, sf_tiny, path, "trips_ingest_test")
    assert first.columns == canonical.columns
    assert _fingerprint(first) == _fingerprint(canonical)
    partitions = {r[0] for r in spark.sql("SHOW PARTITIONS trips_ingest_test").collect()}
    months = {f"year={r['year']}/month={r['month']}" for r in canonical.select("year", "month").distinct().collect()}
    assert partitions == months
    again = writes.ingest(spark, sf_tiny, path, "trips_ingest_test")
    assert _fingerprint(again) == _fingerprint(canonical)
    assert spark.table("trip_rate_codes").count() == 7


def test_ingest_ignores_time_zone_and_ansi(spark, sf_tiny, canonical, tmp_path):
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.ansi.enabled", "true" if ansi == "false" else "false")
        out = writes.ingest(spark, sf_tiny, str(tmp_path / "trips"), "trips_settings_test")
        got = _fingerprint(out)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert got == _fingerprint(canonical)


def test_refresh_replaces_only_incoming_months(spark, sf_tiny, canonical, tmp_path):
    path = str(tmp_path / "trips")
    writes.ingest(spark, sf_tiny, path, "trips_refresh_test")
    incoming = landing.parse_landing_lines(landing_lines(spark, sf_tiny), read_zones(spark, sf_tiny)).drop(
        "file_path", "line_no")
    refreshed = trip_table.refresh_months(spark, "trips_refresh_test", path, incoming)
    got, old, new = _month_fingerprints(refreshed), _month_fingerprints(canonical), _month_fingerprints(incoming)
    assert new, "the landed lines should hold at least one month"
    for month in set(old) | set(new):
        assert got.get(month) == (new[month] if month in new else old.get(month))
    twice = trip_table.refresh_months(spark, "trips_refresh_test", path, incoming)
    assert _month_fingerprints(twice) == got


def test_resume_finishes_without_duplicates(spark, canonical, tmp_path):
    path, progress = str(tmp_path / "trips"), str(tmp_path / "progress")
    partial = trip_table.resume_ingest(canonical, "trips_resume_test", path, progress, batch_months=10, max_batches=3)
    assert 0 < partial.select("year", "month").distinct().count() <= 30
    # A batch that was written but never recorded is redone without duplicating it.
    stray = canonical.where(trip_table.in_months([(2017, 12)]))
    trip_table.overwrite_months(stray, path)
    done = trip_table.resume_ingest(canonical, "trips_resume_test", path, progress, batch_months=10)
    assert _fingerprint(done) == _fingerprint(canonical)
    again = trip_table.resume_ingest(canonical, "trips_resume_test", path, progress, batch_months=10)
    assert _fingerprint(again) == _fingerprint(canonical)


def test_no_task_compacts_several_months(spark):
    rows = spark.range(4000).selectExpr("id", "cast(2009 + id % 8 as int) as year", "cast(1 + id div 8 % 12 as int) as month")
    months = {(y, m): 1 + m % 3 for y in range(2009, 2017) for m in range(1, 13)}
    tasks = maintenance.in_pieces(rows, months).groupBy(F.spark_partition_id().alias("task")).agg(
        F.count_distinct("year", "month").alias("months"), F.count("*").alias("rows")).collect()
    assert len(tasks) == sum(months.values()) and {t["months"] for t in tasks} == {1}
    assert sum(t["rows"] for t in tasks) == 4000


def test_compaction_keeps_rows_and_cleanup_spares_live_files(spark, canonical, tmp_path):
    path = str(tmp_path / "dataset")
    canonical.repartition(6).write.partitionBy("year", "month").parquet(path)
    trip_table.register_table(spark, "trips_compact_test", path)
    before = maintenance.list_files(spark, path)
    fragmented = maintenance.fragmented_partitions(before, 1 << 30).count()
    assert fragmented > 0
    summary = maintenance.compact(spark, "trips_compact_test", path, 1 << 30)
    assert summary.count() == fragmented
    assert summary.where(F.col("files_after") >= F.col("files_before")).count() == 0
    assert _fingerprint(spark.table("trips_compact_test")) == _fingerprint(canonical)
    # Nothing is old enough yet; a month later only the replaced files are.
    assert maintenance.cleanup_candidates(spark, "trips_compact_test", path).count() == 0
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=30)
    planned = [r["object_path"] for r in maintenance.cleanup_candidates(spark, "trips_compact_test", path, later).collect()]
    assert planned
    for file in planned:
        os.remove(file.replace("file:", "", 1))
    assert _fingerprint(spark.table("trips_compact_test")) == _fingerprint(canonical)
    assert maintenance.cleanup_candidates(spark, "trips_compact_test", path, later).count() == 0
    # With the old files gone, a refresh of one month, a resumed ingest and a new registration keep all others.
    month = canonical.where("year = 2017 AND month = 12")
    refreshed = trip_table.refresh_months(spark, "trips_compact_test", path, month)
    assert _fingerprint(refreshed) == _fingerprint(canonical)
    progress = str(tmp_path / "progress")
    canonical.groupBy("year", "month").agg(F.count("*").alias("rows")).write.parquet(progress)
    assert _fingerprint(trip_table.resume_ingest(canonical, "trips_compact_test", path, progress)) == _fingerprint(canonical)
    assert _fingerprint(trip_table.register_table(spark, "trips_compact_again", path)) == _fingerprint(canonical)


def test_untouched_table_in_a_folder_with_a_blank_has_nothing_to_clean(spark, canonical, tmp_path):
    path = str(tmp_path / "a b" / "trips")
    trip_table.write_dataset(canonical.where("year = 2017"), path)
    trip_table.register_table(spark, "trips_blank_test", path)
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=30)
    assert maintenance.cleanup_candidates(spark, "trips_blank_test", path, later).count() == 0


def test_cleanup_aborts_when_a_referenced_file_is_missing(spark, canonical, tmp_path):
    path = str(tmp_path / "dataset")
    canonical.where(F.col("year") == 2017).write.partitionBy("year", "month").parquet(path)
    trip_table.register_table(spark, "trips_missing_test", path)
    victim = maintenance.referenced_files(spark, "trips_missing_test").first()[0]
    folder = os.path.dirname(victim.replace("file:", "", 1))
    for name in os.listdir(folder):
        os.remove(os.path.join(folder, name))
    with pytest.raises(RuntimeError):
        maintenance.cleanup_candidates(spark, "trips_missing_test", path)


def test_log_cleanup_spares_live_files(spark, sf_small):
    candidates = writes.vacuum_table(spark, sf_small)
    assert candidates.where(F.col("reason").isin("removed", "untracked")).count() == candidates.count()
    live = table_log.live_table_files(spark, sf_small).select("file_path").collect()
    assert not [c for c in candidates.collect() if any(c["object_path"].endswith("/" + r["file_path"]) for r in live)]


def test_quarantine_and_cast_failures_agree(spark, data_root):
    source = os.path.join(data_root, "odd")
    raw = {"A": read_raw_table(spark, source, LEGACY), "B": read_raw_table(spark, source, TPEP),
           "C": read_raw_table(spark, source, ZONED)}
    bad = raw_checks.quarantined_rows(raw)
    failures = raw_checks.cast_failure_report(raw)
    exploded = bad.select("era", F.explode("bad_columns").alias("column_name")).groupBy("era", "column_name").count()
    got = {(r[0], r[1]): r[2] for r in exploded.collect()}
    want = {(r["era"], r["column_name"]): r["failures"] for r in failures.collect()}
    assert got == want
    good = {r["era"]: r["good_rows"] for r in raw_checks.loadable_counts(raw).collect()}
    for era, df in raw.items():
        assert good[era] + bad.where(F.col("era") == era).count() == df.count()


def test_fetch_lands_files_atomically_and_reports_failures(spark, tmp_path):
    remote = tmp_path / "remote"
    remote.mkdir()
    # Made-up file contents for the test: one data file and one error page.
    (remote / "good.csv").write_text("a,b\n1,2\n")
    (remote / "error.csv").write_text("<?xml version='1.0'?><Error>NoSuchKey</Error>\n")
    files = {"good.csv": f"file://{remote}/good.csv", "error.csv": f"file://{remote}/error.csv",
             "absent.csv": f"file://{remote}/absent.csv"}
    status = fetch.fetch_files(fetch.side_manifest(spark, files, str(tmp_path / "landed")), str(tmp_path / "status"))
    rows = {os.path.basename(r["dest"]): r for r in status.collect()}
    assert rows["good.csv"]["error"] is None and rows["good.csv"]["size_bytes"] == 8
    assert rows["error.csv"]["error"] is not None and rows["absent.csv"]["error"] is not None
    landed = sorted(os.listdir(tmp_path / "landed"))
    assert landed == ["good.csv"]


def test_a_download_cut_short_leaves_no_file(tmp_path, monkeypatch):
    class CutShort(io.BytesIO):
        status, headers = 200, {"Content-Length": "1000"}

    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: CutShort(b"a,b\n1,2\n"))
    _, size, _, error = fetch._fetch_one("https://example.invalid/trips.csv", str(tmp_path / "landed" / "trips.csv"))
    assert size == 8 and "8 of 1000" in error
    assert os.listdir(tmp_path / "landed") == []


def test_month_manifest_covers_every_month(spark, tmp_path):
    manifest = fetch.month_manifest(spark, "https://example.invalid/trips_%d-%02d.csv", str(tmp_path))
    assert manifest.count() == 108
    first = manifest.where((F.col("year") == 2009) & (F.col("month") == 1)).first()
    assert first["url"].endswith("trips_2009-01.csv") and first["dest"].endswith("year=2009/month=01/yellow-2009-01.csv")


def test_file_inventory_lists_landed_csv_with_partitions(spark, tmp_path):
    for year, month in ((2009, 1), (2017, 12)):
        folder = tmp_path / f"year={year}" / f"month={month:02d}"
        folder.mkdir(parents=True)
        (folder / f"yellow-{year}-{month:02d}.csv").write_text("a,b\n1,2\n")
    (tmp_path / "_SUCCESS").write_text("")
    rows = {(r["year"], r["month"], r["size_bytes"]) for r in maintenance.list_files(spark, str(tmp_path), "*.csv").collect()}
    assert rows == {(2009, 1, 8), (2017, 12, 8)}


def test_resume_into_a_new_folder_never_reads_an_old_one(spark, canonical, tmp_path):
    first = trip_table.resume_ingest(canonical.where(F.col("year") == 2009), "trips_resume_reuse",
                                     str(tmp_path / "a"), str(tmp_path / "a-progress"))
    assert first.count() == canonical.where(F.col("year") == 2009).count()
    second = trip_table.resume_ingest(canonical, "trips_resume_reuse", str(tmp_path / "b"), str(tmp_path / "b-progress"))
    assert _fingerprint(second) == _fingerprint(canonical)
