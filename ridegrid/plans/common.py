"""Inputs and SQL fragments shared by the trip reports."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.functions.validity import valid_trip
from ridegrid.operators.lookup import clean_zones
from ridegrid.sources import tables


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips with both zone ids and a present, non-NaN fare above zero."""
    return trips.where(valid_trip())


def trips_and_clean_zones(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The trip table and the clean zone lookup (one row per id)."""
    return tables.trip_records(spark, root), clean_zones(tables.zone_lookup(spark, root))


# SQL fragments for the reference queries below; each runs unchanged on DuckDB
# over views named like the tables.
VALID_TRIPS_SQL = """valid AS (
  SELECT * FROM trip_records
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND base_passenger_fare IS NOT NULL AND NOT isnan(base_passenger_fare)
    AND base_passenger_fare > 0
)"""

CLEAN_ZONES_SQL = """clean_zones AS (
  SELECT LocationID, Borough, Zone, service_zone FROM (
    SELECT *, row_number() OVER (
      PARTITION BY LocationID ORDER BY Zone, Borough, service_zone NULLS FIRST) AS rn
    FROM zone_lookup
    WHERE LocationID IS NOT NULL AND Borough IS NOT NULL AND Zone IS NOT NULL
  ) WHERE rn = 1
)"""


def sql_round_half_up(expr: str) -> str:
    """Half-up rounding of the shortest decimal form of a double, as Spark's round."""
    return f"round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), 2)::DOUBLE"


def sql_round_half_even(expr: str) -> str:
    """Ties-to-even rounding to cents of the value times 100, as ``round_half_even``."""
    return f"(round_even(({expr}) * 100, 0) / 100)"
