"""Code dimensions of the trip data and the zone dimension.

The vendor, payment and rate codes are small fixed tables defined by the
trip-record data dictionary, so they live here as literals. Decoding uses
them as map-lookup expressions inside the projection that conforms each
era, which costs no join and no shuffle; the same literals are written as
catalog tables by the ingest job so SQL users can join them. The zone
dimension is data (a CSV of location ids), read by the caller and joined
with a size-checked broadcast in :mod:`faresight.operators.decode`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Vendor id to vendor name.
VENDORS: dict[int, str] = {
    1: "CMT",
    2: "Verifone",
}

# Raw payment text to payment label: numeric codes of the newer files and
# the abbreviations found in the older ones (matched exactly, case-sensitive).
PAYMENT_TYPES: dict[str, str] = {
    "1": "Credit card",
    "2": "Cash",
    "3": "No charge",
    "4": "Dispute",
    "5": "Unknown",
    "6": "Voided trip",
    "CSH": "Cash",
    "CASH": "Cash",
    "CAS": "Cash",
    "DIS": "Dispute",
    "UNK": "Unknown",
    "CRE": "Credit card",
    "CREDIT": "Credit card",
    "NOC": "No charge",
    "DISPUTE": "Dispute",
    "NO": "No charge",
}

# Rate code id to rate label.
RATE_CODES: dict[int, str] = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Unknown",
}

# Label given to payment and rate codes that match no entry.
UNKNOWN_LABEL = "Unknown"


def _map_literal(mapping: dict) -> Column:
    args = []
    for key, value in mapping.items():
        args.extend([F.lit(key), F.lit(value)])
    return F.create_map(*args)


def lookup(key: Column, mapping: dict) -> Column:
    """The label of ``key`` in ``mapping``; NULL for a NULL or unlisted key."""
    return F.try_element_at(_map_literal(mapping), key)


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def lookup_sql(key: str, mapping: dict) -> str:
    """SQL text of :func:`lookup` over the SQL expression ``key``."""
    pairs = ", ".join(f"{_sql_literal(k)}, {_sql_literal(v)}" for k, v in mapping.items())
    return f"try_element_at(map({pairs}), {key})"


def vendors_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(sorted(VENDORS.items()), "VendorID int, VendorName string")


def payment_types_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(PAYMENT_TYPES.items()), "Payment_Type string, PaymentType string")


def rate_codes_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(sorted(RATE_CODES.items()), "RateCodeID int, RateCode string")


ZONE_SCHEMA = "LocationID int, Borough string, Zone string, service_zone string"


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone dimension from its CSV file (header row, declared types)."""
    return spark.read.option("header", True).schema(ZONE_SCHEMA).csv(path)
