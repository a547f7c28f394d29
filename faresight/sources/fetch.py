"""Fetching monthly trip files and the zone reference files in parallel.

A manifest is a DataFrame with one row per file: where to fetch it from
(``url``) and where to put it (``dest``). The fetch runs in tasks, at most
``concurrency`` at a time, so the partition count caps the load on the
remote host. Each file is written under a temporary name and renamed into
place only after a complete, successful download, so a retried task or a
failed fetch never leaves a half-written or error page file at ``dest``.
The status rows are written to a table once and read back, so acting on
the result twice never fetches twice.

Paths and URLs may use any scheme that urllib (source) and pyarrow's file
systems (destination) understand, so the destination can be shared
storage all workers see.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATUS_SCHEMA = (
    "year int, month int, url string, dest string, http_status int, size_bytes bigint, "
    "first_line string, error string"
)
STATUS = pa.schema([
    ("year", pa.int32()), ("month", pa.int32()), ("url", pa.string()), ("dest", pa.string()), ("http_status", pa.int32()),
    ("size_bytes", pa.int64()), ("first_line", pa.string()), ("error", pa.string()),
])
# Trip file months offered by the public trip record archive.
FIRST_YEAR, LAST_YEAR = 2009, 2017
CHUNK_BYTES = 1 << 20


def month_manifest(spark: SparkSession, url_template: str, root: str, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR) -> DataFrame:
    """One row per month: its URL (``url_template`` with %d year and %02d month) and its folder path.

    Months are generated as sequences, so the manifest is built without a join.
    """
    months = spark.range(1).select(F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")) \
        .select(F.col("year").cast("int"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return months.select(
        "year", F.col("month").cast("int").alias("month"),
        F.format_string(url_template, "year", "month").alias("url"),
        F.format_string(f"{root.rstrip('/')}/year=%d/month=%02d/yellow-%d-%02d.csv",
                        "year", "month", "year", "month").alias("dest"),
    )


def side_manifest(spark: SparkSession, files: dict[str, str], root: str) -> DataFrame:
    """Manifest of reference files: name -> URL, each saved as ``root/name``."""
    rows = [(None, None, url, f"{root.rstrip('/')}/{name}") for name, url in files.items()]
    return spark.createDataFrame(rows, "year int, month int, url string, dest string")


def save_chunks(chunks: Iterable[bytes], dest: str, announced: Callable[[], int | None]) -> tuple[int, str, str | None]:
    """Writes the chunks to ``dest`` once all have come and look like data; returns bytes, first line and error.

    ``announced`` is asked for the expected bytes when all have come. A file that is empty, cut short or an error page leaves nothing behind.
    """
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(dest)
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temp = f"{parent}/.{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.part"
    first, size = b"", 0
    try:
        with filesystem.open_output_stream(temp) as out:
            for chunk in chunks:
                if size == 0:
                    first = chunk.split(b"\n", 1)[0]
                out.write(chunk)
                size += len(chunk)
        first_line = first.decode("utf-8", errors="replace").rstrip("\r")
        if first_line.lstrip("\ufeff").startswith("<"):
            return size, first_line, "error page instead of data"
        expected = announced()
        if expected is not None and size != expected:
            return size, first_line, f"cut short: {size} of {expected} bytes arrived"
        if size == 0:
            return size, first_line, "empty file"
        filesystem.move(temp, path)
        return size, first_line, None
    finally:
        if filesystem.get_file_info(temp).type != fs.FileType.NotFound:
            filesystem.delete_file(temp)


def _fetch_one(url: str, dest: str) -> tuple[int | None, int, str | None, str | None]:
    """Downloads one file; returns status, bytes, first line, error."""
    import http.client
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=60) as response:
            status = getattr(response, "status", None) or 200
            if status != 200:
                return status, 0, None, "error page instead of data"
            announced = response.headers.get("Content-Length")
            chunks = iter(lambda: response.read(CHUNK_BYTES), b"")
            return status, *save_chunks(chunks, dest, lambda: None if announced is None else int(announced))
    except urllib.error.HTTPError as err:
        return err.code, 0, None, f"http status {err.code}"
    except (http.client.HTTPException, OSError) as err:
        return None, 0, None, str(err)


def _fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        results = [_fetch_one(url, dest) for url, dest in zip(batch["url"], batch["dest"])]
        out = batch[["year", "month", "url", "dest"]].copy()
        out["http_status"] = [r[0] for r in results]
        out["size_bytes"] = [r[1] for r in results]
        out["first_line"] = [r[2] for r in results]
        out["error"] = [r[3] for r in results]
        yield out


def fetch_files(manifest: DataFrame, status_path: str, concurrency: int = 8) -> DataFrame:
    """Fetches every manifest row in tasks and returns the status rows, written once to ``status_path``."""
    spark = manifest.sparkSession
    spread = manifest.repartition(concurrency, "dest")
    spread.mapInPandas(_fetch_batches, STATUS_SCHEMA).write.mode("errorifexists").parquet(status_path)
    return spark.read.parquet(status_path)


def _save_blocks(blocks: Iterator[tuple], dest: str) -> tuple[int, int, str | None, str | None]:
    """Saves the file made of the blocks (announced bytes, body); returns status, bytes, first line, error."""
    announced = 0
    first = next(blocks, None)
    if first is None:
        return 404, 0, None, "http status 404"

    def bodies() -> Iterator[bytes]:
        nonlocal announced
        for size, body in chain([first], blocks):
            announced += size.as_py()
            yield body.as_py()

    return 200, *save_chunks(bodies(), dest, lambda: announced)


def _save_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Status rows of files whose blocks follow each other, each file behind a row that only names it."""
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    for dest, own in groupby(rows, lambda row: row[0].as_py()):
        _, url, year, month, *_ = (value.as_py() for value in next(own))
        result = _save_blocks((row[4:] for row in own), dest)
        yield pa.RecordBatch.from_pylist([dict(zip(STATUS.names, (year, month, url, dest, *result), strict=True))], schema=STATUS)


def fetch_blocks(blocks: DataFrame, manifest: DataFrame, status_path: str) -> DataFrame:
    """Saves the manifest's files from a server's blocks (url, block_id, announced_bytes, body); returns the status rows.

    A file is its blocks in the order of their ids. They are streamed, so a
    task holds a batch of blocks at a time, never a whole file. The manifest,
    a row for each wanted file, goes to all tasks.
    """
    spark = manifest.sparkSession
    wanted = manifest.select("dest", "url", "year", "month")
    found = blocks.join(F.broadcast(wanted), "url").select(*wanted.columns, "announced_bytes", "body", "block_id")
    files = wanted.selectExpr("*", "0L as announced_bytes", "cast(null as binary) as body", "cast(null as long) as block_id")
    ordered = files.union(found).repartition("dest").sortWithinPartitions("dest", F.col("block_id").asc_nulls_first()).drop("block_id")
    ordered.mapInArrow(_save_batches, STATUS_SCHEMA).write.mode("errorifexists").parquet(status_path)
    return spark.read.parquet(status_path)
