"""Reference statements, in DuckDB SQL, of what several queries compute.

Each ``sql/NAME.sql`` file, kept in the ``sql`` folder of the package that
computes NAME, states one result over the source tables (named as they are
stored: trips_legacy, trips_tpep, trips_zoned, taxi_zones, ...).
Files that read ``canonical_trips`` get the canonical-trips statement of
``sql/canonical_trips.sql`` attached as a common table expression. The
tests run these statements with DuckDB and compare them with the Spark
plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PACKAGE_DIR = Path(__file__).parent.parent


# Queries whose result is, by design, exactly the result of another statement:
# the ingest jobs read back the canonical trips they wrote, and the streams end
# with what their batch counterparts compute.
SAME_RESULT = {
    "ingest_trip_history": "unified_trips",
    "resume_trip_ingest": "unified_trips",
    "materialize_trip_dataset": "unified_trips",
    "stream_ingest_zoned_trips": "harmonize_zoned_trips",
    "stream_trips_by_month": "trips_by_month_all",
}


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE_DIR.glob("*/sql/*.sql"))}


def available() -> list[str]:
    return sorted(name for name in _files() if name != "canonical_trips")


def with_same_result() -> list[str]:
    """Every query name that has a statement, directly or through :data:`SAME_RESULT`."""
    return sorted(set(available()) | set(SAME_RESULT))


def reference_sql(name: str) -> str:
    name = SAME_RESULT.get(name, name)
    lines = _files()[name].read_text().strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    body = "\n".join(lines)
    if "canonical_trips" not in body:
        return body
    canonical = (SQL_DIR / "canonical_trips.sql").read_text().strip().rstrip(";")
    cte = f"canonical_trips AS (\n{canonical}\n)"
    if body[:4].upper() == "WITH":
        return f"WITH {cte},\n{body[4:].lstrip()}"
    return f"WITH {cte}\n{body}"
