"""Repeated rows, re-delivered trips and late files.

Trip identity is every column except ``source_month``; NULLs are equal to
NULLs and NaN to NaN, which is how Spark's grouping already compares keys.
Identity groups are formed with hash aggregation, whose map-side partial
aggregation collapses the copies of a trip inside each scan task, so a trip
repeated many times never concentrates rows in one task.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.time import earliest_month, month_index, month_label
from ridegrid.session import run_folder
from ridegrid.sources.schema import TRIP_COLUMNS
from ridegrid.sources import tables

DEDUPED_COLUMNS = (
    "hvfhs_license_num",
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "base_passenger_fare",
    "source_month",
)


def identity_columns(df: DataFrame, delivery: str = "source_month") -> list[str]:
    """Columns that identify a trip: all but the delivery month."""
    return [c for c in df.columns if c != delivery]


def dedupe_trips(trips: DataFrame, delivery: str = "source_month") -> DataFrame:
    """One row per distinct trip, under the earliest delivery month among its copies."""
    ident = identity_columns(trips, delivery)
    return trips.groupBy(*ident).agg(earliest_month(delivery)).select(*trips.columns)


def unseen_trips(new: DataFrame, seen: DataFrame | None, identity: Sequence[str], delivery: str = "source_month") -> DataFrame:
    """The distinct trips of ``new`` that ``seen`` lacks, each under its earliest delivery month.

    Both tables meet in one hash aggregation: unlike a join on all identity
    columns, it neither sorts the trips nor shuffles the new ones twice.
    """
    rows = new.select(*identity, delivery, F.lit(0).alias("times_seen"))
    if seen is not None:
        known = seen.select(*identity, F.lit(None).cast("string").alias(delivery), F.lit(1).alias("times_seen"))
        rows = rows.unionByName(known)
    trips = rows.groupBy(*identity).agg(earliest_month(delivery), F.max("times_seen").alias("times_seen"))
    return trips.where("times_seen = 0").drop("times_seen")


def write_deduped(trips: DataFrame, path: str) -> None:
    """Write the deduplicated trips to ``path``, replacing what is there."""
    dedupe_trips(trips).write.mode("overwrite").parquet(path)


def dedupe_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated trip table and return it."""
    out = run_folder(spark, "deduped") + "/trips"
    write_deduped(tables.trip_records(spark, root), out)
    return spark.read.parquet(out).select(*DEDUPED_COLUMNS)


DEDUPE_TRIP_RECORDS_SQL = """
WITH d AS (SELECT * EXCLUDE (source_month), min(source_month) AS source_month
           FROM trip_records GROUP BY ALL)
SELECT hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID,
       DOLocationID, base_passenger_fare, source_month FROM d
"""


def redelivered_from(trips: DataFrame) -> DataFrame:
    """Per delivery month: rows, repeats within the month and trips first delivered earlier."""
    ident = identity_columns(trips)
    # One shuffle by identity serves the counts and the first month.
    per_month = trips.repartition(*ident).groupBy(*ident, "source_month").agg(F.count(F.lit(1)).alias("copies"))
    # After the aggregation an identity has at most one row per delivery month.
    first = F.min("source_month").over(Window.partitionBy(*ident))
    tagged = per_month.withColumn("first_month", first)
    return tagged.groupBy("source_month").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeat_rows"),
        F.count(F.when(F.col("first_month") < F.col("source_month"), 1)).alias("redelivered_rows"),
    )


def redelivered_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per file month: rows, exact repeats within the file and trips already delivered earlier."""
    return redelivered_from(tables.trip_records(spark, root))


REDELIVERED_TRIPS_SQL = f"""
WITH m AS (
  SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL
), f AS (
  SELECT *, min(source_month) OVER (PARTITION BY {", ".join(TRIP_COLUMNS)}) AS first_month
  FROM m
)
SELECT source_month, sum(copies)::BIGINT AS rows, sum(copies - 1)::BIGINT AS repeat_rows,
       count(CASE WHEN first_month < source_month THEN 1 END) AS redelivered_rows
FROM f GROUP BY source_month
"""


def late_arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose file month differs from their pickup month, with the distance in months."""
    t = tables.trip_records(spark, root).withColumn("pickup_month", month_label(F.col("pickup_datetime")))
    agg = (
        t.where(F.col("source_month") != F.col("pickup_month"))
        .groupBy("source_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return agg.select(
        "source_month",
        "pickup_month",
        (month_index(F.col("source_month")) - month_index(F.col("pickup_month"))).cast("int").alias("months_late"),
        "row_count",
    )


LATE_ARRIVALS_BY_MONTH_SQL = """
WITH t AS (SELECT source_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month FROM trip_records)
SELECT source_month, pickup_month,
       CAST((CAST(substr(source_month, 1, 4) AS INTEGER) * 12 + CAST(substr(source_month, 6, 2) AS INTEGER))
          - (CAST(substr(pickup_month, 1, 4) AS INTEGER) * 12 + CAST(substr(pickup_month, 6, 2) AS INTEGER))
          AS INTEGER) AS months_late,
       count(*) AS row_count
FROM t WHERE source_month <> pickup_month GROUP BY ALL
"""
