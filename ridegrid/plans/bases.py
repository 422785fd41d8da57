"""Dispatching bases: the current register and trip activity per base."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.text import normalize_code
from ridegrid.operators.lookup import checked_broadcast
from ridegrid.sources import tables

REGISTER_COLUMNS = ("base_name", "hvfhs_license_num", "brand_name", "status", "registered_on")


def current_register(bases: DataFrame, active_only: bool = False) -> DataFrame:
    """One row per normalised base number: the latest registration (NULL dates lowest),
    an active row winning a tie; the remaining columns only break exact ties."""
    b = bases.withColumn("base_num", normalize_code(F.col("base_num")))
    if active_only:
        b = b.where(F.col("status") == "active")
    order = F.struct(
        F.col("registered_on"),
        (F.col("status") == "active").alias("active"),
        *[F.col(c) for c in REGISTER_COLUMNS],
    )
    best = F.max_by(F.struct(*[F.col(c) for c in REGISTER_COLUMNS]), order).alias("r")
    return b.groupBy("base_num").agg(best).select("base_num", *[F.col(f"r.{c}").alias(c) for c in REGISTER_COLUMNS])


def current_base_register(spark: SparkSession, root: str) -> DataFrame:
    """Keep one current registration per dispatching base."""
    return current_register(tables.dispatch_bases(spark, root))


CURRENT_BASE_REGISTER_SQL = """
SELECT base_num, base_name, hvfhs_license_num, brand_name, status, registered_on FROM (
  SELECT *, row_number() OVER (
    PARTITION BY base_num
    ORDER BY registered_on DESC NULLS LAST, status = 'active' DESC, base_name DESC) AS rn
  FROM (SELECT * EXCLUDE (base_num), upper(trim(base_num)) AS base_num FROM dispatch_bases)
) WHERE rn = 1
"""


def base_activity(spark: SparkSession, root: str) -> DataFrame:
    """Trips per normalised dispatching base with its registered licence and brand."""
    trips = tables.trip_records(spark, root)
    register = checked_broadcast(
        current_register(tables.dispatch_bases(spark, root), active_only=True).select(
            "base_num", F.col("hvfhs_license_num").alias("reg_licence"), "brand_name"
        )
    )
    counts = trips.groupBy(
        normalize_code(F.col("dispatching_base_num")).alias("base_num"), "hvfhs_license_num"
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(register, "base_num", "left")
    mismatch = F.when(
        F.col("reg_licence").isNotNull() & ~F.col("hvfhs_license_num").eqNullSafe(F.col("reg_licence")), F.col("n")
    ).otherwise(0)
    agg = joined.groupBy("base_num").agg(
        F.sum("n").alias("trip_count"),
        F.max("reg_licence").alias("hvfhs_license_num"),
        F.max("brand_name").alias("brand_name"),
        F.sum(mismatch).cast("long").alias("licence_mismatch_trips"),
    )
    return agg.select(
        "base_num",
        "trip_count",
        "hvfhs_license_num",
        "brand_name",
        F.col("hvfhs_license_num").isNotNull().alias("registered"),
        "licence_mismatch_trips",
    )


BASE_ACTIVITY_SQL = """
WITH reg AS (
  SELECT base_num, hvfhs_license_num AS reg_licence, brand_name FROM (
    SELECT *, row_number() OVER (
      PARTITION BY base_num ORDER BY registered_on DESC NULLS LAST, base_name DESC) AS rn
    FROM (SELECT * EXCLUDE (base_num), upper(trim(base_num)) AS base_num FROM dispatch_bases
          WHERE status = 'active')
  ) WHERE rn = 1
), t AS (
  SELECT upper(trim(dispatching_base_num)) AS base_num, hvfhs_license_num FROM trip_records
)
SELECT t.base_num, count(*) AS trip_count, max(reg.reg_licence) AS hvfhs_license_num,
       max(reg.brand_name) AS brand_name, max(reg.reg_licence) IS NOT NULL AS registered,
       count(CASE WHEN reg.reg_licence IS NOT NULL AND t.hvfhs_license_num IS DISTINCT FROM reg.reg_licence
             THEN 1 END) AS licence_mismatch_trips
FROM t LEFT JOIN reg USING (base_num) GROUP BY t.base_num
"""
