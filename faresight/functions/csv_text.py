"""Column expressions for raw CSV text lines.

A data line splits at commas outside double quotes; quotes are removed and
a doubled quote inside a quoted field stands for one quote. The field count
and the values come from the same split, so they always agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
# A comma, then anything up to the next comma outside double quotes; an open quote runs to the end.
FIELD = ',([^",]*+(?:"[^"]*+(?:"|$)[^",]*+)*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """Empty or only blanks."""
    return F.trim(_col(line)) == ""


def _raw_fields(line: Column | str) -> Column:
    """The text of each field, quotes included; a quoted section may begin anywhere in a field."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD), F.lit(1))


def field_count(line: Column | str) -> Column:
    """Number of fields: one more than the commas outside quoted sections."""
    return F.size(_raw_fields(line))


def _unquoted(field: Column) -> Column:
    """The field's value: a doubled quote inside a quoted section is one quote, other quotes go."""
    return F.nullif(F.regexp_replace(field, '"([^"]*)(?:"(?=(")?)|$)', "$1$2"), F.lit(""))


def fields(line: Column | str) -> Column:
    """Array of the line's field values, however many; empty fields are NULL."""
    return F.transform(_raw_fields(line), _unquoted)


def header_names(header: Column | str) -> Column:
    """Header split at commas after removing one leading byte-order mark."""
    return F.split(F.regexp_replace(_col(header), "^" + BYTE_ORDER_MARK, ""), ",", -1)
