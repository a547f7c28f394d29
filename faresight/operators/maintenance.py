"""Compaction and clean-up of a partitioned Parquet table registered in the catalog.

Compaction rewrites each fragmented partition (two or more files below the
target size) into a new folder beside the table's and then repoints that
catalog partition to it, so readers of the table switch from the old files to
the new ones in one catalog change and never see both. Because a catalog
partition has a single location, a fragmented partition is rewritten whole.
Where each month lives now is recorded with the table (see
:mod:`faresight.sources.trip_table`), and replaced files with the time they
were replaced.

Clean-up lists the files that no partition references: replaced files once
their replacement is older than the retention, and never-referenced leftovers
(failed writes) once their modification time is. It refuses to run when a
referenced file is missing from storage. It deletes nothing itself: whoever
runs the table decides what to do with the list.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from faresight.sources.trip_table import in_months, record_moves, set_location

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
DEFAULT_RETENTION_HOURS = 168
_PARTITION_IN_PATH = r"/year=([0-9]+)/month=([0-9]+)/"
REPLACED_SCHEMA = "uri string, replaced_at timestamp"
COMPACTED_SCHEMA = "year int, month int, files_before bigint, files_after bigint"


def normalize_uri(path) -> F.Column:
    """One spelling for local file URIs ('file:///x' and 'file:/x' are the same file)."""
    return F.regexp_replace(path, r"^file:/+", "file:/")


def _utc_now() -> dt.datetime:
    """The current instant (time-zone aware, so the session zone cannot shift it)."""
    return dt.datetime.now(dt.timezone.utc)


def list_files(spark: SparkSession, root: str | list[str], pattern: str = "*.parquet") -> DataFrame:
    """Every file under ``root`` matching ``pattern`` with size, modification time and partition.

    With ``pattern="*.csv"`` it is the inventory of landed trip files.
    ``uri`` is the file's name as Spark reports it for the rows of a table.

    Only file metadata is read. Spark's listing skips names starting with
    '_' or '.', so commit markers and staging folders never appear; a file
    deleted after listing is skipped rather than failing the job.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern).option("ignoreMissingFiles", "true").load(root)
        .select(normalize_uri(F.col("path")).alias("path"), F.col("length").alias("size_bytes"),
                F.col("modificationTime").alias("modified_at"), normalize_uri(F.col("_metadata.file_path")).alias("uri"))
    )
    return listing.select(
        "path", "size_bytes", "modified_at",
        F.regexp_extract("path", _PARTITION_IN_PATH, 1).try_cast("int").alias("year"),
        F.regexp_extract("path", _PARTITION_IN_PATH, 2).try_cast("int").alias("month"),
        "uri",
    )


def table_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every data file in the table's folder and in the one for its compacted months."""
    try:
        return list_files(spark, [root, _compacted_path(root)])
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return list_files(spark, root)


def referenced_files(spark: SparkSession, name: str) -> DataFrame:
    """(uri, year, month) of the files that hold the table's rows; no column of the files is read."""
    spark.catalog.refreshTable(name)
    return spark.table(name).select(
        normalize_uri(F.col("_metadata.file_path")).alias("uri"), "year", "month").distinct()


def fragmented_partitions(files: DataFrame, target_bytes: int) -> DataFrame:
    """(year, month) holding two or more files smaller than ``target_bytes``, with their total size."""
    return (
        files.where(F.col("size_bytes") < target_bytes)
        .groupBy("year", "month").agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
        .where(F.col("files") >= 2)
    )


def _replaced_path(root: str) -> str:
    return f"{root.rstrip('/')}-maintenance/replaced"


def _compacted_path(root: str) -> str:
    return f"{root.rstrip('/')}-compacted"


def _per_month(rows: DataFrame) -> dict[tuple[int, int], int]:
    """Row count of each month; at most one entry per calendar month."""
    return {(r["year"], r["month"]): r["count"] for r in rows.groupBy("year", "month").count().collect()}


def in_pieces(rows: DataFrame, pieces: dict[tuple[int, int], int]) -> DataFrame:
    """The rows of the given months, each month dealt over as many tasks of its own as ``pieces`` says.

    Tasks are numbered, not hashed, so no task ever gets the pieces of several
    months. The numbers are joined: a lookup written into the expression
    outgrows what Spark can compile once there are many months.
    """
    firsts = accumulate(pieces.values(), initial=0)
    places = [(*month, first, count) for (month, count), first in zip(pieces.items(), firsts)]
    numbered = rows.sparkSession.createDataFrame(places, "year int, month int, _first int, _pieces int")
    task = (F.col("_first") + F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_pieces"))).cast("int")
    dealt = rows.join(F.broadcast(numbered), ["year", "month"]).select(*rows.columns, task.alias("_task"))
    return dealt.repartitionById(sum(pieces.values()), "_task").drop("_task")


def compact(spark: SparkSession, name: str, root: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrites fragmented partitions of table ``name`` (stored under ``root``) into fewer files.

    Returns one row per rewritten partition with the file counts before and
    after. Rows are counted before and after the rewrite and the swap is
    skipped for any partition whose count differs.
    """
    live = table_objects(spark, root).join(referenced_files(spark, name), "uri", "left_semi")
    pieces = {(r["year"], r["month"]): max(1, -(-int(r["bytes"]) // target_bytes))
              for r in fragmented_partitions(live, target_bytes).collect()}
    if not pieces:
        return spark.createDataFrame([], COMPACTED_SCHEMA)
    target = f"{_compacted_path(root)}/{_utc_now().strftime('%Y%m%d%H%M%S%f')}"
    rows = spark.table(name).where(in_months(list(pieces)))
    out = in_pieces(rows, pieces)
    out.write.mode("errorifexists").format("parquet").partitionBy("year", "month").save(target)

    before, after = _per_month(rows), _per_month(spark.read.parquet(target))
    swapped = [month for month in pieces if before[month] == after.get(month)]
    if not swapped:
        return spark.createDataFrame([], COMPACTED_SCHEMA)
    # The old files are noted before the swap, while the table still leads to them.
    old = live.join(F.broadcast(spark.createDataFrame(swapped, "year int, month int")), ["year", "month"], "left_semi")
    files_before, files_after = _per_month(old), _per_month(list_files(spark, target))
    old.select("uri", F.lit(_utc_now()).alias("replaced_at")).coalesce(1).write.mode("append").parquet(_replaced_path(root))
    folders = [(y, m, f"{target}/year={y}/month={m}") for y, m in swapped]
    record_moves(spark, root, folders)
    for folder in folders:
        set_location(spark, name, *folder)
    spark.catalog.refreshTable(name)
    return spark.createDataFrame([(*month, files_before[month], files_after[month]) for month in swapped], COMPACTED_SCHEMA)


def _replaced_files(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(REPLACED_SCHEMA).parquet(_replaced_path(root))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], REPLACED_SCHEMA)


def _abort_if_files_are_missing(spark: SparkSession, name: str, files: DataFrame, live: DataFrame) -> None:
    """Fails unless storage lists every live file and every registered month has one."""
    lost = live.join(files, "uri", "left_anti").first()
    if lost:
        raise RuntimeError(f"clean-up aborted: live file missing from storage: {lost['uri']}")
    registered = spark.sql(f"SHOW PARTITIONS {name}").select(
        F.regexp_extract("partition", r"year=([0-9]+)", 1).try_cast("int").alias("year"),
        F.regexp_extract("partition", r"month=([0-9]+)", 1).try_cast("int").alias("month"))
    empty = registered.join(live, ["year", "month"], "left_anti").first()
    if empty:
        raise RuntimeError(f"clean-up aborted: partition year={empty['year']}/month={empty['month']} has no data file in storage")


def cleanup_candidates(spark: SparkSession, name: str, root: str, now: dt.datetime | None = None,
                       retention_hours: int = DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Files of the table that can be deleted, with the reason ('removed' or 'untracked'); fails when a live file is lost."""
    cutoff = F.lit((now or _utc_now()) - dt.timedelta(hours=retention_hours))
    files, live = table_objects(spark, root), referenced_files(spark, name)
    _abort_if_files_are_missing(spark, name, files, live)
    replaced = _replaced_files(spark, root).groupBy("uri").agg(F.max("replaced_at").alias("replaced_at"))
    unused = files.join(live, "uri", "left_anti").join(replaced, "uri", "left")
    reason = (
        F.when(F.col("replaced_at") <= cutoff, "removed")
        .when(F.col("replaced_at").isNull() & (F.col("modified_at") <= cutoff), "untracked")
    )
    return unused.select(F.col("path").alias("object_path"), "size_bytes", reason.alias("reason")).where("reason IS NOT NULL")
