"""The canonical trips table: writing, registering, refreshing and resuming it.

The table is Parquet partitioned by folder ``year`` and ``month`` at a path
the caller names, registered in the catalog under a name. Writes ask
adaptive execution to rebalance rows by partition, so a large month is
split into several files of the advisory size instead of landing in one
task, and small months are packed together.

Month-level updates use dynamic partition overwrite: Spark writes new
files to a hidden staging folder and swaps in whole partition folders at
commit, so readers never see a half-written month and a rerun replaces the
same months with the same rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from faresight.sources.lookups import payment_types_frame, rate_codes_frame, vendors_frame

PARTITION_COLUMNS = ("year", "month")


def _rebalanced(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", *PARTITION_COLUMNS)


# Where months live that compaction moved out of the table's folder; a NULL location means back in it.
MOVES_SCHEMA = "year int, month int, location string, moved_at bigint"


def _moves_path(path: str) -> str:
    return f"{path.rstrip('/')}-maintenance/locations"


def record_moves(spark: SparkSession, path: str, moves: list[tuple[int, int, str | None]]) -> None:
    """Notes the folder in which each month (year, month, location) of the table at ``path`` lives from now on."""
    if moves:
        now = time.time_ns()
        rows = [(*move, now) for move in moves]
        spark.createDataFrame(rows, MOVES_SCHEMA).coalesce(1).write.mode("append").parquet(_moves_path(path))


def month_locations(spark: SparkSession, path: str) -> dict[tuple[int, int], str | None]:
    """Where each month lives that ever left the table's folder; None if it is back (at most one per calendar month)."""
    try:
        moves = spark.read.schema(MOVES_SCHEMA).parquet(_moves_path(path))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = moves.groupBy(*PARTITION_COLUMNS).agg(F.max_by("location", "moved_at").alias("location"))
    return {(r["year"], r["month"]): r["location"] for r in latest.collect()}


def moved_months(spark: SparkSession, path: str) -> dict[tuple[int, int], str]:
    """The months that live outside the table's folder, with their folders."""
    return {month: location for month, location in month_locations(spark, path).items() if location}


def set_location(spark: SparkSession, name: str, year: int, month: int, location: str) -> None:
    """Points one month of a registered table to a folder."""
    month_of = f"PARTITION (year={year}, month={month})"
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {month_of} LOCATION '{quoted}'")
    spark.sql(f"ALTER TABLE {name} {month_of} SET LOCATION '{quoted}'")


def recover_partitions(spark: SparkSession, name: str, path: str) -> None:
    """Registers every month of the table at ``path``: those in its folder, and moved ones where they live now.

    A month that moved back is pointed to its folder again, as a lasting
    catalog would still lead to the other one.
    """
    spark.catalog.recoverPartitions(name)
    for (year, month), location in month_locations(spark, path).items():
        set_location(spark, name, year, month, location or f"{path.rstrip('/')}/year={year}/month={month}")
    spark.catalog.refreshTable(name)


def write_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replaces a partitioned Parquet table at ``path`` registered as ``name``, and reads it back."""
    spark = df.sparkSession
    (
        _rebalanced(df).write.mode("overwrite").format("parquet")
        .partitionBy(*PARTITION_COLUMNS).option("path", path).saveAsTable(name)
    )
    record_moves(spark, path, [(*month, None) for month in moved_months(spark, path)])
    recover_partitions(spark, name, path)
    return spark.table(name)


def write_lookups(spark: SparkSession, root: str, prefix: str = "trip_") -> list[str]:
    """Writes the vendor, payment and rate code tables beside the trips; returns their names."""
    names = []
    for suffix, frame in (("vendors", vendors_frame(spark)), ("payment_types", payment_types_frame(spark)),
                          ("rate_codes", rate_codes_frame(spark))):
        name = f"{prefix}{suffix}"
        frame.coalesce(1).write.mode("overwrite").format("parquet").option("path", f"{root}/{name}").saveAsTable(name)
        names.append(name)
    return names


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Names an existing partitioned dataset in the catalog and registers its partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    try:
        recover_partitions(spark, name, path)
    except AnalysisException:
        if set(PARTITION_COLUMNS) <= set(spark.table(name).columns):
            raise
        # A dataset without partition folders has nothing to register.
    return spark.table(name)


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces the whole dataset at ``path`` (one destination), partitioned by year and month."""
    spark = df.sparkSession
    _rebalanced(df).write.mode("overwrite").format(fmt).partitionBy(*PARTITION_COLUMNS).save(path)
    record_moves(spark, path, [(*month, None) for month in moved_months(spark, path)])


def overwrite_months(df: DataFrame, path: str) -> None:
    """Replaces exactly the (year, month) partitions present in ``df``; others stay untouched."""
    (
        _rebalanced(df).write.mode("overwrite").format("parquet")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS).save(path)
    )
    moved = moved_months(df.sparkSession, path)
    if moved:
        written = df.where(in_months(list(moved))).select(*PARTITION_COLUMNS).distinct().collect()
        record_moves(df.sparkSession, path, [(r["year"], r["month"], None) for r in written])


def refresh_months(spark: SparkSession, name: str, path: str, incoming: DataFrame) -> DataFrame:
    """Merges incoming trips into the table: their months are replaced, all others kept."""
    overwrite_months(incoming, path)
    recover_partitions(spark, name, path)
    return spark.table(name)


# Progress log of a resumable ingest: one row per finished folder month.
PROGRESS_SCHEMA = "year int, month int, rows bigint"


def finished_months(spark: SparkSession, progress_path: str) -> DataFrame:
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PROGRESS_SCHEMA)


def month_batches(months: list[tuple[int, int]], batch_months: int) -> list[list[tuple[int, int]]]:
    ordered = sorted(months)
    return [ordered[i:i + batch_months] for i in range(0, len(ordered), batch_months)]


def in_months(months: list[tuple[int, int]]):
    """Predicate on the partition columns for a list of (year, month) pairs."""
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond


def create_partitioned_table(spark: SparkSession, name: str, path: str, schema) -> None:
    """Registers ``name`` as the Parquet table partitioned by year and month at ``path``.

    Any earlier registration of the name is replaced (the files stay), so the
    name never points at another run's folder.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (year, month) LOCATION '{path}'")


def resume_ingest(trips: DataFrame, name: str, path: str, progress_path: str,
                  batch_months: int = 12, max_batches: int | None = None) -> DataFrame:
    """Writes the months not yet recorded as finished, batch by batch, recording each batch.

    A batch is written with dynamic partition overwrite and recorded only
    after its commit, so a stop at any point leaves recorded months complete
    and at most one batch to redo; redoing it replaces, never duplicates,
    its months. ``max_batches`` bounds the work of one run (the rest waits
    for the next run). The month list has at most one row per calendar
    month, so it is read on the driver; each batch's rows never leave the
    executors.
    """
    spark = trips.sparkSession
    sizes = trips.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    pending = sizes.join(finished_months(spark, progress_path).select(*PARTITION_COLUMNS),
                         list(PARTITION_COLUMNS), "left_anti")
    counts = {(r["year"], r["month"]): r["rows"] for r in pending.collect()}
    for done, batch in enumerate(month_batches(list(counts), batch_months)):
        if max_batches is not None and done >= max_batches:
            break
        overwrite_months(trips.where(in_months(batch)), path)
        record = [(y, m, counts[(y, m)]) for y, m in batch]
        spark.createDataFrame(record, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(progress_path)
    create_partitioned_table(spark, name, path, trips.schema)
    recover_partitions(spark, name, path)
    return spark.table(name)
