"""Validation of the raw era tables: repeated rows and values that fail their casts.

Nothing here removes rows from the trips: the canonical table keeps
repeats and turns bad values into NULL. These reports say how much of
that happened, per era and folder month or per column, so the source can
be fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.casts import quote
from faresight.operators.harmonize import CANONICAL_SCHEMA, CASTS_BY_ERA, cast_sql

_TYPES = {f.name: f.dataType for f in CANONICAL_SCHEMA.fields}


def checked_casts(era: str) -> dict[str, str]:
    """Raw column -> SQL text of its lenient canonical cast, for the columns the era casts."""
    return {raw: cast_sql(raw, _TYPES[canonical]) for raw, canonical in CASTS_BY_ERA[era].items()}


def cast_fails_sql(raw: str, cast: str) -> str:
    """SQL text: a non-NULL raw value whose cast is NULL (blank-only text included)."""
    return f"({quote(raw)} IS NOT NULL AND ({cast}) IS NULL)"


def duplicate_groups(raw: DataFrame, era: str) -> DataFrame:
    """Per folder month of one raw table: groups of identical rows and their extra copies.

    Only hashes of all rows are shuffled. Rows whose hash repeats are then
    grouped on every column (NULL equal to NULL), as different rows may share
    a hash. Partial aggregation collapses copies inside each task before each
    shuffle, so a heavily repeated row costs one row per task.
    """
    hashed = raw.withColumn("_hash", F.xxhash64(*raw.columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    suspects = hashed.join(repeated, "_hash", "left_semi")
    copies = suspects.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    return copies.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.col("_copies") - 1).alias("extra_rows")
    ).select(F.lit(era).alias("era"), "year", "month", "groups", "extra_rows")


def duplicate_trip_report(raw_by_era: dict[str, DataFrame]) -> DataFrame:
    out = None
    for era, raw in raw_by_era.items():
        part = duplicate_groups(raw, era)
        out = part if out is None else out.unionByName(part)
    return out


def cast_failures(raw: DataFrame, era: str) -> DataFrame:
    """Failures per checked column of one raw table, in one aggregate pass.

    Each value's cast is tested once per row; every column's failure count
    and smallest failing text are then aggregated together, and the one-row
    result is turned into one row per column.
    """
    casts = checked_casts(era)
    flags = [f"{cast_fails_sql(col, cast)} AS f{i}" for i, (col, cast) in enumerate(casts.items())]
    values = [f"{quote(col)} AS v{i}" for i, col in enumerate(casts)]
    aggs = []
    for i in range(len(casts)):
        aggs += [f"count_if(f{i}) AS n{i}", f"min(CASE WHEN f{i} THEN v{i} END) AS e{i}"]
    totals = raw.selectExpr(*flags, *values).selectExpr(*aggs)
    structs = ", ".join(
        f"named_struct('column_name', '{col}', 'failures', n{i}, 'example', e{i})" for i, col in enumerate(casts))
    return totals.selectExpr(f"'{era}' AS era", f"inline(array({structs}))").where(F.col("failures") > 0)


def cast_failure_report(raw_by_era: dict[str, DataFrame]) -> DataFrame:
    out = None
    for era, raw in raw_by_era.items():
        part = cast_failures(raw, era)
        out = part if out is None else out.unionByName(part)
    return out


def bad_columns(era: str) -> Column:
    """Sorted names of the row's checked columns whose values fail their casts."""
    names = ", ".join(f"CASE WHEN {cast_fails_sql(col, cast)} THEN '{col}' END"
                      for col, cast in checked_casts(era).items())
    return F.expr(f"array_sort(filter(array({names}), n -> n IS NOT NULL))")


def raw_row_text(raw: DataFrame) -> Column:
    """The row's values joined by ',' in table column order, NULL as empty."""
    parts = ", ".join(f"coalesce(CAST({quote(c)} AS STRING), '')" for c in raw.columns)
    return F.expr(f"concat_ws(',', {parts})")


def with_bad_columns(raw: DataFrame, era: str) -> DataFrame:
    """era, year, month, bad_columns and raw_row of every raw row."""
    return raw.select(F.lit(era).alias("era"), "year", "month", bad_columns(era).alias("bad_columns"),
                      raw_row_text(raw).alias("raw_row"))


def quarantined_rows(raw_by_era: dict[str, DataFrame]) -> DataFrame:
    """Raw rows with at least one failing value (repeats stay)."""
    out = None
    for era, raw in raw_by_era.items():
        part = with_bad_columns(raw, era).where(F.size("bad_columns") > 0)
        out = part if out is None else out.unionByName(part)
    return out


def loadable_counts(raw_by_era: dict[str, DataFrame]) -> DataFrame:
    """Rows per era whose checked values all cast."""
    out = None
    for era, raw in raw_by_era.items():
        bad = " OR ".join(cast_fails_sql(col, cast) for col, cast in checked_casts(era).items())
        part = raw.selectExpr(f"'{era}' AS era", f"count_if(NOT ({bad})) AS good_rows")
        out = part if out is None else out.unionByName(part)
    return out
