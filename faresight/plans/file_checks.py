"""Checks over the fetch log of landed trip files.

``landed_files`` holds one row per fetch attempt. A file's state is its
latest attempt: the greatest ``landed_at``, ties broken by the greatest
``attempt_id``. That is found with one hash aggregate (the maximum of a
struct ordered by those two fields), not a sort, so a file retried many
times costs no more than one retried once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.csv_text import header_names
from faresight.sources.raw import era_of, layout_for_era

_ATTEMPT_FIELDS = ("attempt_id", "year", "month", "source_url", "http_status", "size_bytes", "landed_at", "header_line")


def latest_attempts(landed: DataFrame) -> DataFrame:
    """One row per file_path: its latest attempt's fields plus ``attempts``."""
    latest = F.max(F.struct(F.col("landed_at").alias("_at"), F.col("attempt_id").alias("_id"),
                            *[F.col(c) for c in _ATTEMPT_FIELDS]))
    return (
        landed.groupBy("file_path")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("attempts"))
        .select("file_path", *[F.col(f"_l.{c}").alias(c) for c in _ATTEMPT_FIELDS], "attempts")
    )


def landed_file_inventory(landed: DataFrame) -> DataFrame:
    return latest_attempts(landed).select(
        "file_path", "attempt_id", "year", "month", "http_status", "size_bytes", "landed_at", "attempts")


def fetch_failures(landed: DataFrame) -> DataFrame:
    """Files whose latest attempt did not land real data, with the first failing reason."""
    status, header = F.col("http_status"), F.col("header_line")
    reason = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .when(header.startswith("<"), "error_page")
        .when((F.col("size_bytes") == 0) | header.isNull(), "empty")
    )
    return (
        latest_attempts(landed)
        .select("file_path", "attempt_id", "http_status", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def era_assignment(landed: DataFrame) -> DataFrame:
    return latest_attempts(landed).select("file_path", "year", "month", era_of("year", "month").alias("era"))


def expected_names(era: Column) -> Column:
    """Lower-cased expected raw column names of an era, in file order (one map literal, looked up)."""
    entries = []
    for code in ("A", "B", "C", "D"):
        names = ", ".join(f"'{c.lower()}'" for c in layout_for_era(code).columns)
        entries.append(f"'{code}', array({names})")
    return F.try_element_at(F.expr(f"map({', '.join(entries)})"), era)


def header_status(header: Column, era: Column) -> Column:
    """'ok', 'reordered' or 'mismatch' for a header line against its era's layout."""
    names = F.transform(header_names(header), lambda n: F.lower(n))
    expected = expected_names(era)
    return (
        F.when(names == expected, "ok")
        .when(F.array_sort(names) == F.array_sort(expected), "reordered")
        .otherwise("mismatch")
    )


def header_check(landed: DataFrame) -> DataFrame:
    """Header status of every file whose latest attempt returned data (status 200)."""
    latest = latest_attempts(landed).where((F.col("http_status") == 200) & F.col("header_line").isNotNull())
    era = era_of("year", "month")
    return latest.select("file_path", era.alias("era"), header_status(F.col("header_line"), era).alias("status"))
