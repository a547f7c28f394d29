"""Raw trip layouts and the readers that load them.

Yellow-taxi trip files changed layout three times. Each layout ("era") is
described here as data: its months, its raw column names in file order,
and the raw table that holds it. Every data column is text; ``year`` and
``month`` come from the ``year=YYYY/month=MM`` folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEGACY_COLUMNS = (
    "vendor_name", "Trip_Pickup_DateTime", "Trip_Dropoff_DateTime", "passenger_count",
    "trip_distance", "Start_Lon", "Start_Lat", "rate_code", "store_and_forward", "End_Lon",
    "End_Lat", "payment_type", "fare_amt", "surcharge", "mta_tax", "tip_amt", "tolls_amt",
    "total_amt",
)
TPEP_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "pickup_longitude", "pickup_latitude", "RateCodeID", "store_and_fwd_flag",
    "dropoff_longitude", "dropoff_latitude", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
)
ZONED_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RateCodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
)


@dataclass(frozen=True)
class Layout:
    """One raw file layout: the table holding it and its text columns."""

    name: str  # short era code
    table: str  # raw table name
    columns: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in self.columns]
        fields += [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
        return T.StructType(fields)


LEGACY = Layout("A", "trips_legacy", LEGACY_COLUMNS)
TPEP = Layout("B", "trips_tpep", TPEP_COLUMNS)
ZONED = Layout("C", "trips_zoned", ZONED_COLUMNS)
LAYOUTS = (LEGACY, TPEP, ZONED)

# Most headers shipped whole to every task (one per file).
MAX_BROADCAST_HEADERS = 200_000


def era_of(year: Column | str, month: Column | str) -> Column:
    """Schema era of a folder month: A to 2014-12, B to 2016-06, C to 2016-12, D after."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    ym = y * 100 + m
    return (
        F.when(ym <= 201412, F.lit("A"))
        .when(ym <= 201606, F.lit("B"))
        .when(ym <= 201612, F.lit("C"))
        .otherwise(F.lit("D"))
    )


def layout_for_era(era: str) -> Layout:
    return {"A": LEGACY, "B": TPEP, "C": ZONED, "D": ZONED}[era]


def read_raw_table(spark: SparkSession, source_dir: str, layout: Layout) -> DataFrame:
    """A raw era table stored as Parquet, read with its declared all-text schema."""
    return spark.read.schema(layout.schema).parquet(f"{source_dir.rstrip('/')}/{layout.table}.parquet")


def with_header(lines: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Lines joined to their file's header; lines are not shuffled when a count proves the headers few."""
    from faresight.operators.decode import BROADCAST_LIMIT_BYTES, estimated_bytes

    if estimated_bytes(headers) <= BROADCAST_LIMIT_BYTES or headers.count() <= MAX_BROADCAST_HEADERS:
        headers = F.broadcast(headers)
    return lines.join(headers, "file_path", how)


def read_raw_csv(spark: SparkSession, root: str, layout: Layout, paths: list[str] | None = None,
                 months: Column | None = None) -> DataFrame:
    """Monthly CSV files of one layout under ``root/year=YYYY/month=MM/``, every field as text.

    Files are read as lines, so which rows survive never depends on the
    columns a query selects. A file's header is its line whose names,
    ignoring case and a leading byte-order mark, are the layout's columns in
    any order; fields map to columns by those names. Blank lines and lines
    whose field count differs from the header's are dropped, and so is every
    line of a file without a matching header. ``year`` and ``month`` come
    from the folder names; with a condition on them in ``months``, only the
    folders that meet it are read.
    """
    from faresight.functions.csv_text import field_count, fields, header_names, is_blank

    text = spark.read.option("basePath", root).text(paths or [root]).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
    if months is not None:
        text = text.where(months)
    keys =F.transform(header_names(F.col("line")), lambda n: F.lower(n))
    expected = F.array_sort(F.array(*[F.lit(c.lower()) for c in layout.columns]))
    # Few lines hold a column's name, so only those are split to look for headers.
    is_header = F.lower("line").contains(layout.columns[0].lower()) & (F.array_sort(keys) == expected)
    headers = text.where(is_header).groupBy("file_path").agg(F.first(keys).alias("header_keys"))
    data = with_header(text.where(~is_header & ~is_blank(F.col("line"))), headers)
    data = data.where(field_count(F.col("line")) == F.size("header_keys")).withColumn("fields", fields(F.col("line")))
    cols = [
        F.element_at(F.col("fields"), F.array_position(F.col("header_keys"), c.lower()).cast("int")).alias(c)
        for c in layout.columns
    ]
    return data.select(*cols, "year", "month")


def read_era_csv(spark: SparkSession, root: str, era: str) -> DataFrame:
    """The CSV files of one era under a landing tree holding every month of every era.

    The era's months are selected on the folder columns, so other eras'
    folders are pruned before any file is opened.
    """
    return read_raw_csv(spark, root, layout_for_era(era), months=era_of("year", "month") == era)
