"""Streaming jobs: raw trips and what-if submissions processed as they land.

Every job reads its source with Structured Streaming's file source and a
declared schema, keeps its progress in a checkpoint folder, and runs with
an ``availableNow`` trigger: it processes everything that has landed, in
as many micro-batches as ``max_files_per_trigger`` asks, and stops. Run
again with the same checkpoint, it continues where it stopped; with a
processing-time trigger the same plan runs continuously.

Sinks are exactly-once. Row streams use the Parquet file sink, whose
commit log ignores output of a batch that never committed. Running
aggregates are written by ``foreachBatch`` into one folder per batch id,
overwritten if that batch is replayed after a restart, so a replay never
adds rows twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.jobs.model import trained_model
from faresight.ml.scenarios import session_predictions
from faresight.operators.harmonize import harmonize_legacy, harmonize_tpep, harmonize_zoned
from faresight.sources.locations import checkpoint_path, warehouse_path
from faresight.sources.raw import LEGACY, TPEP, ZONED, Layout, era_of
from faresight.sources.trips import read_zones

WHATIF_SCHEMA = (
    "request_id bigint, session_id string, requested_at timestamp_ntz, time_of_day string, "
    "day_of_week string, passengers string, fare_amount string, distance string, payment_type string"
)

# Built from the date and the hour, because date_trunc would go through the session's time zone.
WALL_CLOCK_HOUR = "cast(cast(PickupDateTime as date) as timestamp_ntz) + make_dt_interval(0, hour(PickupDateTime))"


def source_glob(path: str) -> str:
    """The path as the file source watches it: a folder as is, a single file as a one-file glob."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files; a batch takes all that has landed unless a limit is given."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_glob(path))


def raw_stream(spark: SparkSession, source_dir: str, layout: Layout, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw era table as a stream, with its declared all-text schema."""
    return read_stream(spark, f"{source_dir.rstrip('/')}/{layout.table}.parquet", layout.schema, max_files_per_trigger)


def _run_id(job: str) -> str:
    return f"{job}-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"


def _locations(spark: SparkSession, job: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    run = _run_id(job)
    return output or warehouse_path(spark, "streams", run), checkpoint or checkpoint_path(spark, run)


def run_available(writer) -> None:
    """Starts a stream that processes what has landed, waits for it, and lets errors surface."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_zoned_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends canonical zoned trips to a table partitioned by year and month, exactly once."""
    trips = harmonize_zoned(raw_stream(spark, source_dir, ZONED, max_files_per_trigger), read_zones(spark, source_dir))
    run_available(
        trips.writeStream.format("parquet").partitionBy("year", "month")
        .option("checkpointLocation", checkpoint).option("path", table_path)
    )
    return spark.read.parquet(table_path)


def stream_ingest_zoned_trips(spark: SparkSession, source_dir: str, table_path: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    table_path, checkpoint = _locations(spark, "zoned-ingest", table_path, checkpoint)
    return ingest_zoned_stream(spark, source_dir, table_path, checkpoint)


def _write_batch(folder: str):
    """foreachBatch sink writing each batch under its batch id, replacing a replayed batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def canonical_months_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(year, month) of every canonical trip of all three raw streams (zoned rows multiply by zone matches)."""
    zones = read_zones(spark, source_dir)
    legacy = harmonize_legacy(raw_stream(spark, source_dir, LEGACY, max_files_per_trigger))
    tpep = harmonize_tpep(raw_stream(spark, source_dir, TPEP, max_files_per_trigger))
    zoned = harmonize_zoned(raw_stream(spark, source_dir, ZONED, max_files_per_trigger), zones)
    return legacy.select("year", "month").unionByName(tpep.select("year", "month")).unionByName(
        zoned.select("year", "month"))


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the highest batch id written under ``folder``."""
    written = spark.read.parquet(folder)
    last = written.agg(F.max("batch").alias("batch"))
    return written.join(last, "batch", "left_semi").drop("batch")


def trips_by_month_stream(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trip counts per folder month; the state (one row per month) lives in the checkpoint."""
    counts = canonical_months_stream(spark, source_dir, max_files_per_trigger).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"))
    run_available(
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(output))
    )
    return latest_batch(spark, output).select(era_of("year", "month").alias("era"), "year", "month", "trips")


def stream_trips_by_month(spark: SparkSession, source_dir: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "month-counts", output, checkpoint)
    return trips_by_month_stream(spark, source_dir, output, checkpoint)


def zone_hourly_stream(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Pickups per hour and pickup zone, counting late rows too.

    No watermark is set because a late row must still count; the state
    therefore keeps one row per (hour, zone) seen. Each batch writes only
    the groups it changed (update mode), and the current count of a group is
    its largest written count, since counts only grow.
    """
    trips = harmonize_zoned(raw_stream(spark, source_dir, ZONED, max_files_per_trigger), read_zones(spark, source_dir))
    hourly = (
        trips.where(F.col("PickupDateTime").isNotNull())
        .groupBy(F.expr(WALL_CLOCK_HOUR).alias("window_start"),
                 "PickupBorough", "PickupZone")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    run_available(
        hourly.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(output))
    )
    return spark.read.parquet(output).groupBy("window_start", "PickupBorough", "PickupZone").agg(
        F.max("trips").alias("trips"))


def stream_zone_hourly_counts(spark: SparkSession, source_dir: str, output: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "zone-hourly", output, checkpoint)
    return zone_hourly_stream(spark, source_dir, output, checkpoint)


def what_if_stream(spark: SparkSession, source_dir: str, model, output: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Scores submissions as they land and appends each session's scenarios with predictions."""
    requests = read_stream(spark, f"{source_dir.rstrip('/')}/whatif_requests.parquet", WHATIF_SCHEMA,
                           max_files_per_trigger)
    scored = session_predictions(model, requests)
    run_available(
        scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    )
    return spark.read.parquet(output)


def stream_what_if_tips(spark: SparkSession, source_dir: str, output: str | None = None,
                        checkpoint: str | None = None, model_path: str | None = None) -> DataFrame:
    model = trained_model(spark, source_dir, model_path).model
    output, checkpoint = _locations(spark, "what-if", output, checkpoint)
    return what_if_stream(spark, source_dir, model, output, checkpoint)
