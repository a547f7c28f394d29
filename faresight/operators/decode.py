"""Decoding raw codes into labels, and attaching zone names.

Fixed code tables decode through map lookups (no join). The zone
dimension is joined: it is data, and a location id listed twice yields
two rows, exactly as a relational left join does. The zone side is
broadcast only after its estimated size is checked; a larger dimension
falls back to a shuffled join, where adaptive execution splits the hot
pickup zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.casts import to_int, to_int_sql
from faresight.sources.lookups import PAYMENT_TYPES, RATE_CODES, UNKNOWN_LABEL, VENDORS, lookup, lookup_sql

# Largest dimension, in estimated bytes, that is shipped whole to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def payment_label(raw: Column, upper_case: bool = False) -> Column:
    """Payment label of raw text; unmatched or NULL text is 'Unknown'."""
    key = F.upper(raw) if upper_case else raw
    return F.coalesce(lookup(key, PAYMENT_TYPES), F.lit(UNKNOWN_LABEL))


def rate_label(raw: Column) -> Column:
    """Rate label of a raw rate code read as an integer; others are 'Unknown'."""
    return F.coalesce(lookup(to_int(raw), RATE_CODES), F.lit(UNKNOWN_LABEL))


def vendor_name(raw: Column) -> Column:
    """Vendor name of a raw vendor id; NULL when the id is not listed."""
    return lookup(to_int(raw), VENDORS)


def payment_label_sql(raw: str, upper_case: bool = False) -> str:
    """SQL text of :func:`payment_label` over the SQL expression ``raw``."""
    key = f"upper({raw})" if upper_case else raw
    return f"coalesce({lookup_sql(key, PAYMENT_TYPES)}, '{UNKNOWN_LABEL}')"


def rate_label_sql(raw: str) -> str:
    """SQL text of :func:`rate_label`."""
    return f"coalesce({lookup_sql(to_int_sql(raw), RATE_CODES)}, '{UNKNOWN_LABEL}')"


def vendor_name_sql(raw: str) -> str:
    """SQL text of :func:`vendor_name`."""
    return lookup_sql(to_int_sql(raw), VENDORS)


def estimated_bytes(df: DataFrame) -> int:
    """Optimizer size estimate of a DataFrame, without running a job."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is within ``limit``."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def with_zones(trips: DataFrame, zones: DataFrame, pickup_id: str = "PULocationID",
               dropoff_id: str = "DOLocationID") -> DataFrame:
    """Left-join pickup and drop-off zone names onto raw zoned trips.

    Adds PickupBorough, PickupZone, DropOffBorough and DropOffZone. A raw id
    is matched after an integer cast; an unmatched id leaves its pair NULL.
    """
    dim = broadcast_if_small(zones.select("LocationID", "Borough", "Zone"))
    pu = dim.select(F.col("LocationID").alias("_pu_id"), F.col("Borough").alias("PickupBorough"),
                    F.col("Zone").alias("PickupZone"))
    do = dim.select(F.col("LocationID").alias("_do_id"), F.col("Borough").alias("DropOffBorough"),
                    F.col("Zone").alias("DropOffZone"))
    out = trips.withColumn("_pu_key", to_int(pickup_id)).withColumn("_do_key", to_int(dropoff_id))
    out = out.join(pu, out["_pu_key"] == pu["_pu_id"], "left")
    out = out.join(do, out["_do_key"] == do["_do_id"], "left")
    return out.drop("_pu_key", "_do_key", "_pu_id", "_do_id")
