"""Conform the raw layouts into one canonical 25-column trips table.

Each era maps its raw text columns onto the canonical names with lenient
casts, decodes codes through fixed lookups, and fills the columns it
lacks with typed NULLs. Repeated raw rows stay repeated; bad values
become NULL and never drop a row. The union is by name, so a new layout
only needs a new mapping.

Everything here is a narrow projection (plus broadcast zone joins for the
zoned era): harmonising never shuffles the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.functions.casts import quote, to_double_sql, to_int_sql, to_ts_sql
from faresight.operators.decode import payment_label_sql, rate_label_sql, vendor_name_sql, with_zones

CANONICAL_SCHEMA = T.StructType([
    T.StructField("Vendor", T.StringType()),
    T.StructField("PickupDateTime", T.TimestampNTZType()),
    T.StructField("DropOffDateTime", T.TimestampNTZType()),
    T.StructField("PassengerCount", T.IntegerType()),
    T.StructField("TripDistance", T.DoubleType()),
    T.StructField("RateCode", T.StringType()),
    T.StructField("StoreAndFwdFlag", T.StringType()),
    T.StructField("PickupBorough", T.StringType()),
    T.StructField("PickupZone", T.StringType()),
    T.StructField("DropOffBorough", T.StringType()),
    T.StructField("DropOffZone", T.StringType()),
    T.StructField("PickupLongitude", T.DoubleType()),
    T.StructField("PickupLatitude", T.DoubleType()),
    T.StructField("DropOffLongitude", T.DoubleType()),
    T.StructField("DropOffLatitude", T.DoubleType()),
    T.StructField("PaymentType", T.StringType()),
    T.StructField("FareAmount", T.DoubleType()),
    T.StructField("ExtraAmount", T.DoubleType()),
    T.StructField("MTATax", T.DoubleType()),
    T.StructField("TipAmount", T.DoubleType()),
    T.StructField("TollAmount", T.DoubleType()),
    T.StructField("ImprovementSurcharge", T.DoubleType()),
    T.StructField("TotalAmount", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
CANONICAL_COLUMNS = tuple(f.name for f in CANONICAL_SCHEMA.fields)
_TYPES = {f.name: f.dataType for f in CANONICAL_SCHEMA.fields}

# Raw text column -> canonical column, for the fields cast the same way in every era.
LEGACY_CASTS = {
    "Trip_Pickup_DateTime": "PickupDateTime", "Trip_Dropoff_DateTime": "DropOffDateTime",
    "passenger_count": "PassengerCount", "trip_distance": "TripDistance",
    "Start_Lon": "PickupLongitude", "Start_Lat": "PickupLatitude",
    "End_Lon": "DropOffLongitude", "End_Lat": "DropOffLatitude",
    "fare_amt": "FareAmount", "surcharge": "ExtraAmount", "mta_tax": "MTATax",
    "tip_amt": "TipAmount", "tolls_amt": "TollAmount", "total_amt": "TotalAmount",
}
TPEP_CASTS = {
    "tpep_pickup_datetime": "PickupDateTime", "tpep_dropoff_datetime": "DropOffDateTime",
    "passenger_count": "PassengerCount", "trip_distance": "TripDistance",
    "pickup_longitude": "PickupLongitude", "pickup_latitude": "PickupLatitude",
    "dropoff_longitude": "DropOffLongitude", "dropoff_latitude": "DropOffLatitude",
    "fare_amount": "FareAmount", "extra": "ExtraAmount", "mta_tax": "MTATax",
    "tip_amount": "TipAmount", "tolls_amount": "TollAmount",
    "improvement_surcharge": "ImprovementSurcharge", "total_amount": "TotalAmount",
}
ZONED_CASTS = {k: v for k, v in TPEP_CASTS.items() if "longitude" not in k and "latitude" not in k}
CASTS_BY_ERA = {"A": LEGACY_CASTS, "B": TPEP_CASTS, "C": ZONED_CASTS}


def cast_sql(raw: str, data_type: T.DataType) -> str:
    """SQL text of the lenient cast of the raw text column ``raw`` to a canonical type."""
    if isinstance(data_type, T.TimestampNTZType):
        return to_ts_sql(quote(raw))
    if isinstance(data_type, T.IntegerType):
        return to_int_sql(quote(raw))
    return to_double_sql(quote(raw))


def cast_to(raw: str, data_type: T.DataType) -> Column:
    """The lenient cast of raw text to a canonical column type."""
    return F.expr(cast_sql(raw, data_type))


def _casts(mapping: dict[str, str]) -> dict[str, str]:
    return {dst: cast_sql(src, _TYPES[dst]) for src, dst in mapping.items()}


def conform(exprs: dict[str, str], keep: tuple[str, ...] = ()) -> list[str]:
    """Canonical projection as SQL text: mapped expressions, typed NULL for the rest, then ``keep``."""
    out = []
    for f in CANONICAL_SCHEMA.fields:
        e = exprs.get(f.name, "NULL")
        out.append(f"CAST({e} AS {f.dataType.simpleString()}) AS {quote(f.name)}")
    return out + [quote(c) for c in keep]


def legacy_columns() -> dict[str, str]:
    """SQL text of the canonical columns over era A's raw columns."""
    exprs = _casts(LEGACY_CASTS)
    exprs.update(
        Vendor=quote("vendor_name"),
        RateCode=rate_label_sql(quote("rate_code")),
        StoreAndFwdFlag=quote("store_and_forward"),
        PaymentType=payment_label_sql(quote("payment_type"), upper_case=True),
        year="year", month="month",
    )
    return exprs


def harmonize_legacy(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Era A (2009-2014): free-text vendor, text payments matched upper-cased.

    ``keep`` names extra input columns carried after the canonical ones.
    """
    return raw.selectExpr(*conform(legacy_columns(), keep))


def tpep_columns() -> dict[str, str]:
    """SQL text of the canonical columns over era B's raw columns."""
    exprs = _casts(TPEP_CASTS)
    exprs.update(
        Vendor=quote("VendorID"),
        RateCode=rate_label_sql(quote("RateCodeID")),
        StoreAndFwdFlag=quote("store_and_fwd_flag"),
        PaymentType=payment_label_sql(quote("payment_type")),
        year="year", month="month",
    )
    return exprs


def harmonize_tpep(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Era B (2015 to mid-2016): vendor id kept as text, payments matched exactly."""
    return raw.selectExpr(*conform(tpep_columns(), keep))


def zoned_columns() -> dict[str, str]:
    """SQL text of the canonical columns over those of eras C and D with their zone names."""
    exprs = _casts(ZONED_CASTS)
    exprs.update(
        Vendor=vendor_name_sql(quote("VendorID")),
        RateCode=rate_label_sql(quote("RateCodeID")),
        StoreAndFwdFlag=quote("store_and_fwd_flag"),
        PaymentType=payment_label_sql(quote("payment_type")),
        PickupBorough="PickupBorough", PickupZone="PickupZone",
        DropOffBorough="DropOffBorough", DropOffZone="DropOffZone",
        year="year", month="month",
    )
    return exprs


def harmonize_zoned(raw: DataFrame, zones: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Eras C and D (mid-2016 on): zone ids instead of coordinates, vendor decoded.

    A trip multiplies when its zone id is listed more than once in ``zones``.
    """
    return with_zones(raw, zones).selectExpr(*conform(zoned_columns(), keep))


def unified_trips(legacy: DataFrame, tpep: DataFrame, zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """All eras as one canonical table, keeping repeats (UNION ALL by name)."""
    return (
        harmonize_legacy(legacy)
        .unionByName(harmonize_tpep(tpep))
        .unionByName(harmonize_zoned(zoned, zones))
    )
