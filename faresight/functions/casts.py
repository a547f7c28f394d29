"""Lenient text-to-type casts used when raw trip fields are conformed.

Raw trip files carry every field as text. A value becomes its type only
when, ignoring surrounding blanks, it is a valid literal of that type;
anything else becomes NULL and the row is kept. The casts are plain
column expressions, so they stay inside whole-stage code generation and
behave the same whether or not the session runs in ANSI mode.

Each cast exists as SQL text (``*_sql``) and as a Column. A projection of
many casts is best built from the SQL text with one ``selectExpr``: the
whole projection then reaches the JVM in a single call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A plain integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Zone-less wall-clock time as written in the trip files.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _blank_padded(pattern: str) -> str:
    """The pattern allowing surrounding blanks (what ``trim`` removes)."""
    return "^ *(" + pattern.lstrip("^").rstrip("$") + ") *$"


def to_double_sql(expr: str) -> str:
    """SQL text of :func:`to_double` over the SQL expression ``expr``.

    The text is tested once with a pattern that allows surrounding blanks;
    Spark's own cast then trims them, so ``trim`` is never evaluated and the
    generated code stays small.
    """
    return f"CASE WHEN {expr} RLIKE '{_blank_padded(DECIMAL_PATTERN)}' THEN try_cast({expr} AS DOUBLE) END"


def to_int_sql(expr: str) -> str:
    """SQL text of :func:`to_int`: the whole part of a decimal, NULL beyond 32 bits."""
    return f"try_cast({to_double_sql(expr)} AS INT)"


def to_ts_sql(expr: str) -> str:
    """SQL text of :func:`to_ts`."""
    return f"CASE WHEN {expr} RLIKE '{_blank_padded(TIMESTAMP_PATTERN)}' THEN try_cast({expr} AS TIMESTAMP_NTZ) END"


def to_double(c: Column | str) -> Column:
    """Text to double; NULL unless the trimmed text is a decimal number."""
    if isinstance(c, str):
        return F.expr(to_double_sql(quote(c)))
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_int(c: Column | str) -> Column:
    """Text to int, keeping the whole part of a decimal ('2.7' gives 2).

    NULL when the trimmed text is not a number or its whole part does not
    fit in 32 bits.
    """
    if isinstance(c, str):
        return F.expr(to_int_sql(quote(c)))
    # A double-to-int cast truncates toward zero; try_cast turns overflow into NULL.
    return to_double(c).try_cast("int")


def to_ts(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to a zone-less timestamp; impossible dates give NULL."""
    if isinstance(c, str):
        return F.expr(to_ts_sql(quote(c)))
    t = F.trim(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def is_cast_failure(raw: Column | str, cast: Column) -> Column:
    """True when a non-NULL raw text yields NULL under its cast."""
    return _col(raw).isNotNull() & cast.isNull()


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when either side is NULL or the divisor is 0."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, a / b)


def grid_cell(c: Column | str, digits: int = 4) -> Column:
    """Snap a coordinate to the grid, half away from zero on its decimal text.

    Spark rounds a double through its shortest decimal representation,
    which for coordinates read from text is the text itself.
    """
    return F.round(_col(c), digits)
