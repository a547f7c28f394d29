"""Reading newly landed raw CSV text into trips.

``landing_lines`` holds the text of landed files as (file_path, line_no,
line) rows; line 1 of each file is its header. Headers are few (one per
file) and are attached to the data lines with a broadcast join whose size
is proven by a count; data lines are never shuffled. Every other step is
a column expression, so parsing stays inside the JVM's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.functions.casts import DECIMAL_PATTERN, INTEGER_PATTERN, quote, to_ts
from faresight.functions.csv_text import field_count, fields, header_names, is_blank
from faresight.operators.harmonize import harmonize_legacy, harmonize_tpep, harmonize_zoned
from faresight.plans.file_checks import header_status
from faresight.sources.raw import LEGACY, TPEP, ZONED, era_of, with_header

_PATH_YEAR = r"year=([0-9]{4})/"
_PATH_MONTH = r"month=([0-9]{1,2})/"


def folder_year(path) -> F.Column:
    return F.regexp_extract(path, _PATH_YEAR, 1).try_cast("int")


def folder_month(path) -> F.Column:
    return F.regexp_extract(path, _PATH_MONTH, 1).try_cast("int")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header text, lower-cased names, field count, folder month and era."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_path", F.col("line").alias("header"))
    year, month = folder_year(F.col("file_path")), folder_month(F.col("file_path"))
    return headers.select(
        "file_path", "header",
        header_names(F.col("header")).alias("header_names"),
        F.transform(header_names(F.col("header")), lambda n: F.lower(n)).alias("header_keys"),
        field_count(F.col("header")).alias("header_fields"),
        year.alias("year"), month.alias("month"), era_of(year, month).alias("era"),
    )


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with flags: data (after line 1), blank, malformed."""
    out = with_header(lines, file_headers(lines), "left")
    blank = is_blank(F.col("line"))
    data = F.col("line_no") > 1
    width_differs = F.col("header_fields").isNull() | (field_count(F.col("line")) != F.col("header_fields"))
    return out.select(
        "*",
        (data & ~blank).alias("is_data"),
        (data & blank).alias("is_blank"),
        (data & ~blank & width_differs).alias("malformed"),
    )


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Per file: data lines, ignored blank lines and malformed data lines."""
    return classified_lines(lines).groupBy("file_path").agg(
        F.count(F.when(F.col("is_data"), 1)).alias("data_lines"),
        F.count(F.when(F.col("is_blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("malformed"), 1)).alias("malformed"),
    )


def well_formed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines whose width matches the header, with parsed field values."""
    return (
        classified_lines(lines)
        .where(F.col("is_data") & ~F.col("malformed"))
        .withColumn("fields", fields(F.col("line")))
    )


def _raw_layout_rows(parsed: DataFrame, layout, eras: tuple[str, ...]) -> DataFrame:
    """Parsed lines of some eras projected onto a raw layout by header name (any case)."""
    cols = [
        f"element_at(fields, CAST(array_position(header_keys, '{c.lower()}') AS INT)) AS {quote(c)}"
        for c in layout.columns
    ]
    return parsed.where(F.col("era").isin(*eras)).selectExpr(
        *cols, "year", "month", "file_path", "line_no")


def parse_landing_lines(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Canonical trips from landed text, tagged with file_path and line_no.

    Malformed lines are dropped, and so are whole files whose header does
    not match their era's layout ('ok' and 'reordered' headers are read,
    fields mapped by name ignoring case).
    """
    parsed = well_formed_lines(lines).where(
        header_status(F.col("header"), F.col("era")).isin("ok", "reordered"))
    keep = ("file_path", "line_no")
    legacy = harmonize_legacy(_raw_layout_rows(parsed, LEGACY, ("A",)), keep=keep)
    tpep = harmonize_tpep(_raw_layout_rows(parsed, TPEP, ("B",)), keep=keep)
    zoned = harmonize_zoned(_raw_layout_rows(parsed, ZONED, ("C", "D")), zones, keep=keep)
    return legacy.unionByName(tpep).unionByName(zoned)


def infer_file_schema(lines: DataFrame) -> DataFrame:
    """A type for every header column of every file, from its non-empty values.

    'int' when every value is a 32-bit integer, else 'double' when every
    value is a decimal number, else 'timestamp' when every value is a valid
    'YYYY-MM-DD HH:MM:SS', else (or with no values) 'string'. Values are
    exploded per line and reduced per (file, position) with map-side
    partial aggregation.
    """
    values = well_formed_lines(lines).select(
        "file_path", F.posexplode(F.slice(F.col("fields"), 1, F.col("header_fields"))).alias("pos", "value"))
    v = F.trim(F.col("value"))
    present = F.col("value").isNotNull()
    stats = values.groupBy("file_path", "pos").agg(
        F.bool_and(F.when(present, v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull())).alias("all_int"),
        F.bool_and(F.when(present, v.rlike(DECIMAL_PATTERN))).alias("all_dec"),
        F.bool_and(F.when(present, to_ts(F.col("value")).isNotNull())).alias("all_ts"),
    )
    names = file_headers(lines).select("file_path", F.posexplode("header_names").alias("pos", "column_name"))
    kind = (
        F.when(F.col("all_int"), "int").when(F.col("all_dec"), "double")
        .when(F.col("all_ts"), "timestamp").otherwise("string")
    )
    return names.join(stats, ["file_path", "pos"], "left").select(
        "file_path", (F.col("pos") + 1).cast("int").alias("position"), "column_name", kind.alias("inferred_type"))


def peek_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every file, unchanged."""
    return lines.where(F.col("line_no") <= n).select("file_path", "line_no", "line")
